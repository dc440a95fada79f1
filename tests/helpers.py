"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from pathlib import Path


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def rows_equal(a: list[tuple], b: list[tuple], rel: float = 1e-6) -> bool:
    """Multiset equality with a relative tolerance on floats."""
    if len(a) != len(b):
        return False
    key = lambda r: tuple((x is None, str(type(x).__name__) if x is not None else "", _norm(x) if x is not None else 0) for x in r)
    for x, y in zip(sorted(a, key=key), sorted(b, key=key)):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True


def duckdb_rows(sql: str, root: Path, tables: list[str] | None = None) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    names = tables or [p.name[: -len(".parquet")] for p in root.glob("*.parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]
