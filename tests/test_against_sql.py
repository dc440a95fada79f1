"""Every analysis that has a reference SQL statement must return the same rows as DuckDB
running that statement over the same Parquet tables, on the regular and the odd data."""

from __future__ import annotations

import pytest

from helpers import duckdb_rows, rows_equal
from tracelens import jobs
from tracelens.plans import analyses_with_sql, reference_sql

NAMES = analyses_with_sql()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name, dataset):
    root = data_dir / dataset
    job = getattr(jobs, name)
    got = [tuple(r) for r in job(spark, str(root)).collect()]
    want = duckdb_rows(reference_sql(name), root)
    assert rows_equal(got, want), f"{name} on {dataset}: {len(got)} rows vs {len(want)}\n{sorted(got, key=str)[:5]}\n{sorted(want, key=str)[:5]}"
