"""Readers of raw trace shards: plain, gzip and multi-shard CSV, literal quotes, 64-bit IDs,
empty fields as nulls, and rejection of malformed lines. The rows are made up for the test."""

from __future__ import annotations

import gzip
import tempfile
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tracelens.schemas import JOB_EVENTS, MACHINE_ATTRIBUTES, MACHINE_EVENTS, TRACE_TABLES
from tracelens.sources import csv as trace_csv
from tracelens.sources.shard_lines import field_checks, parse_event_lines, plain_line

ATTRIBUTE_LINES = ["0,1,a0,3,0", '0,2,a1,"x,0', "500000000,1,a0,,1"]
JOB_LINES = ["0,,10,0,u1,2,j10,l10", "5000000,,10,1,u1,0,j10,l10", "0,,6000000000,0,u3,3,j60,l60"]


def _shards(root: Path, table: str, lines: list[str]) -> None:
    folder = root / table
    folder.mkdir(parents=True)
    (folder / "part-00000-of-00002.csv").write_text("\n".join(lines[:1]) + "\n")
    with gzip.open(folder / "part-00001-of-00002.csv.gz", "wt") as f:
        f.write("\n".join(lines[1:]) + "\n")


@pytest.fixture(scope="module")
def shard_root():
    root = Path(tempfile.mkdtemp(prefix="tracelens-shards-"))
    _shards(root, "machine_attributes", ATTRIBUTE_LINES)
    _shards(root, "job_events", JOB_LINES)
    return root


WANT_ATTRIBUTES = {(0, 1, "a0", "3", 0), (0, 2, "a1", '"x', 0), (500000000, 1, "a0", None, 1)}
WANT_JOBS = {
    (0, None, 10, 0, "u1", 2, "j10", "l10"),
    (5000000, None, 10, 1, "u1", 0, "j10", "l10"),
    (0, None, 6000000000, 0, "u3", 3, "j60", "l60"),
}


def test_scan_reads_plain_and_gzip_shards(spark, shard_root):
    got = {tuple(r) for r in trace_csv.scan_machine_attributes(spark, str(shard_root)).collect()}
    assert got == WANT_ATTRIBUTES
    assert {tuple(r) for r in trace_csv.scan_job_events(spark, str(shard_root)).collect()} == WANT_JOBS


def test_scans_read_all_six_logs(spark, data_dir):
    """Shards written from real rows, field by field, give back these rows."""
    text = lambda v: "" if v is None else repr(v) if isinstance(v, float) else str(v)
    root = Path(tempfile.mkdtemp(prefix="tracelens-shards-"))
    scans = {
        "machine_events": trace_csv.scan_machine_events,
        "machine_attributes": trace_csv.scan_machine_attributes,
        "job_events": trace_csv.scan_job_events,
        "task_events": trace_csv.scan_task_events,
        "task_constraints": trace_csv.scan_task_constraints,
        "task_usage": trace_csv.scan_task_usage,
    }
    for name, scan in scans.items():
        rows = [tuple(r.values()) for r in pq.read_table(data_dir / "odd" / f"{name}.parquet").to_pylist()]
        assert len(rows) > 20
        _shards(root, name, [",".join(map(text, r)) for r in rows])
        scanned = scan(spark, str(root))
        assert scanned.schema == TRACE_TABLES[name]
        assert Counter(tuple(r) for r in scanned.collect()) == Counter(rows)


def test_strict_reader_types_every_field(spark, shard_root):
    df = trace_csv.read_trace_csv_strict(spark, f"{shard_root}/machine_attributes/", MACHINE_ATTRIBUTES)
    assert df.schema == MACHINE_ATTRIBUTES
    assert {tuple(r) for r in df.collect()} == WANT_ATTRIBUTES
    jobs = trace_csv.read_trace_csv_strict(spark, f"{shard_root}/job_events/", JOB_EVENTS)
    assert {tuple(r) for r in jobs.collect()} == WANT_JOBS


def test_ingest_writes_typed_tables_and_refuses_existing_output(spark, shard_root):
    out = tempfile.mkdtemp(prefix="tracelens-ingested-") + "/tables"
    report = {r.table_name: r.rows for r in trace_csv.ingest_trace(spark, str(shard_root), out, ["job_events"]).collect()}
    assert report == {"job_events": 3}
    assert {tuple(r) for r in spark.read.parquet(f"{out}/job_events").collect()} == WANT_JOBS
    with pytest.raises(Exception):
        trace_csv.ingest_trace(spark, str(shard_root), out, ["job_events"])


def test_shard_line_reasons(spark):
    # Made-up raw lines, one per rule.
    lines = [
        ("job_events/part-00000-of-00001.csv", 1, "0,,10,0,u1,2,j10,l10"),
        ("job_events/part-00000-of-00001.csv", 2, ""),
        ("job_events/part-00000-of-00001.csv", 3, "0,,10,0,u1,2,j10"),
        ("job_events/part-00000-of-00001.csv", 4, ",,10,0,u1,2,j10,l10"),
        ("job_events/part-00000-of-00001.csv", 5, '0,,10,"0",u1,2,j10,l10'),
        ("job_events/part-00000-of-00001.csv", 6, "0 ,,10,0,u1,2,j10,l10"),
        ("job_events/part-00000-of-00001.csv", 7, "0,,10,0,u1,99999999999,j10,l10"),
        ("job_events/part-00000-of-00001.csv", 8, "#,truncated,éè"),
        ("task_events/part-00000-of-00001.csv", 1, "0,,10,0,,0,u1,1,0,5e-05,0.125,0.25,0"),
        ("task_events/part-00000-of-00001.csv", 2, "0,,10,0,,0,u1,1,0,0.5.1,0.125,0.25,0"),
    ]
    df = spark.createDataFrame(lines, "shard string, line_no bigint, line string")
    jobs = {r.line_no: r.reason for r in parse_event_lines(df, "job_events").collect()}
    assert jobs == {
        1: None,
        2: "empty_line",
        3: "field_count",
        4: "missing_time_us",
        5: "bad_event_type",
        6: "bad_time_us",
        7: "bad_scheduling_class",
        8: "field_count",
    }
    tasks = {r.line_no: (r.reason, r.cpu_request) for r in parse_event_lines(df, "task_events").collect()}
    assert tasks == {1: (None, 5e-05), 2: ("bad_cpu_request", None)}


def test_scan_stops_at_a_malformed_value(spark):
    folder = tempfile.mkdtemp(prefix="tracelens-malformed-")
    with open(f"{folder}/part-00000.csv", "w") as f:
        f.write("0,5,0,p,0.5,0.5\n0,x5,0,p,0.5,0.5\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        trace_csv.scan_trace_csv(spark, folder, MACHINE_EVENTS).collect()


def test_plain_lines_are_valid_and_usual(spark):
    usual = ["0,1,0,p0,0.5,5e-05", "12,-3,,,,", ",,,,,"]
    rare = ["9223372036854775807,1,0,p0,0.5,0.5"]
    bad = ["", "1,2,3", "0,1,0,p0,0.5,0.5,", "0,x1,0,p0,0.5,0.5", "0,1,0,p0,0.5x,0.5", "0,1,99999999999,p0,,", "0,1,0,p0,.,1\n", "9223372036854775808,1,0,p,,"]
    lines = spark.createDataFrame([(line,) for line in usual + rare + bad], "line string")
    reason = field_checks(F.col("line"), MACHINE_EVENTS, required=())[1]
    found = lines.select("line", F.regexp_like("line", F.lit(plain_line(MACHINE_EVENTS))), reason.isNull()).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {x: (x in usual, x not in bad) for x in usual + rare + bad}
