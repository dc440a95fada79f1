"""Property checks of the building blocks against plain Python on generated rows."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tracelens.functions.columns import bit_length_bucket, is_integer_text
from tracelens.operators.graph import connected_components
from tracelens.operators.intervals import split_into_windows
from tracelens.operators.quantiles import exact_quantiles
from tracelens.operators.topk import top_k_per_group

FEW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
W = 300_000_000
END = 2**63 - 1

intervals = st.lists(
    st.tuples(
        st.integers(min_value=-5, max_value=3 * W),
        st.integers(min_value=-5, max_value=5 * W),
    ),
    min_size=1,
    max_size=40,
)


@FEW
@given(rows=intervals)
def test_window_pieces_cover_each_interval_exactly(spark, rows):
    rows = rows + [(0, END), (10, 10), (5, 4)]
    df = spark.createDataFrame([(i, s, e) for i, (s, e) in enumerate(rows)], "id int, start_us bigint, end_us bigint")
    pieces = split_into_windows(df).groupBy("id").agg(
        F.sum("overlap_us").alias("total"), F.count("*").alias("n"), F.min("overlap_us").alias("smallest")
    )
    got = {r.id: (r.total, r.n, r.smallest) for r in pieces.collect()}
    for i, (s, e) in enumerate(rows):
        kept = 0 <= s < e < END
        assert (i in got) == kept
        if kept:
            total, n, smallest = got[i]
            assert total == e - s and smallest > 0
            assert n == (e - 1) // W - s // W + 1


@FEW
@given(groups=st.lists(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=30), min_size=1, max_size=4))
def test_exact_quantiles_match_numpy(spark, groups):
    rows = [(g, float(v)) for g, values in enumerate(groups) for v in values] + [(0, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {(r.g, r.quantile): r.value for r in exact_quantiles(df, ["g"], "v", [0.0, 0.5, 0.9, 1.0], 3).collect()}
    for g, values in enumerate(groups):
        for q in (0.0, 0.5, 0.9, 1.0):
            want = float(np.quantile(np.array(values), q, method="linear"))
            assert abs(got[(g, q)] - want) <= 1e-9 * max(1.0, abs(want))


@FEW
@given(values=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 5), st.integers(0, 50)), min_size=1, max_size=60))
def test_top_k_per_group_matches_sorting(spark, values):
    df = spark.createDataFrame(values, "g int, v int, id int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 3).collect()
    for g in {x[0] for x in values}:
        want = sorted((x for x in values if x[0] == g), key=lambda x: (-x[1], x[2]))[:3]
        mine = sorted((r for r in got if r.g == g), key=lambda r: r["rank"])
        assert [(r.v, r.id) for r in mine] == [(x[1], x[2]) for x in want]


def test_scalar_helpers(spark):
    numbers = [0, 1, 2, 3, 4, 7, 8, 1023, 1024, 2**40]
    df = spark.createDataFrame([(n,) for n in numbers], "n bigint")
    got = [r.b for r in df.select(bit_length_bucket("n").alias("b")).collect()]
    assert got == [n.bit_length() for n in numbers]
    texts = ["12", "-7", "007", "", "1.5", " 3", "3\n", "+4", "x", "-"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.ok for r in df.select(is_integer_text("t").alias("ok")).collect()] == [
        True, True, True, False, False, False, False, False, False, False
    ]


def test_components_of_a_long_chain(spark):
    n = 1000
    order = np.random.default_rng(5).permutation(n)
    edges = [(int(order[i]), int(order[i + 1])) for i in range(n - 1)] + [(2000, 2001), (5, 5), (None, 3)]
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(n)}, 2000: 2000, 2001: 2000}
