"""The analyses: functions from trace DataFrames to result DataFrames.

Where an analysis can be stated in plain SQL, the statement is kept beside its module as
``<analysis>.sql`` (DuckDB dialect, reading tables registered under their trace names);
the tests run both and compare. :func:`reference_sql` loads such a statement.
"""

from __future__ import annotations

import importlib.resources as _files


def reference_sql(name: str) -> str | None:
    """SQL text that states what analysis ``name`` returns, or None if it has none."""
    path = _files.files(__package__).joinpath(f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text(encoding="utf-8")


def analyses_with_sql() -> list[str]:
    return sorted(p.name[:-4] for p in _files.files(__package__).iterdir() if p.name.endswith(".sql"))
