"""Validation and typing of raw text lines of newly delivered job and task event shards.

A shard line is split at every comma (no quoting). Each field is checked with built-in
regular expressions and typed with ``try_cast``, so the whole step runs inside
whole-stage code generation; a line that breaks a rule is kept aside with the first
reason found instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.schemas import JOB_EVENTS, TASK_EVENTS

# An optional minus sign and ASCII digits only.
INTEGER_FIELD = r"^-?[0-9]+\z"
# Optional sign, digits with an optional fraction, optional exponent (e.g. 5e-05).
DECIMAL_FIELD = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

_REQUIRED = {
    "job_events": ("time_us", "job_id", "event_type"),
    "task_events": ("time_us", "job_id", "task_index", "event_type"),
}
_SCHEMAS = {"job_events": JOB_EVENTS, "task_events": TASK_EVENTS}


# Fields that surely parse: integers too short to overflow, decimals and any text.
_PLAIN = {
    "int": "(?:-?[0-9]{1,9}+)?+",
    "bigint": "(?:-?[0-9]{1,18}+)?+",
    "double": r"(?:[+-]?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)?+",
    "string": "[^,]*+",
}


def plain_line(schema) -> str:
    """A regular expression for lines that are certainly valid if no field is required; others may be too."""
    return r"^(?!\z)" + ",".join(_PLAIN[f.dataType.simpleString()] for f in schema.fields) + r"\z"


def _typed_field(raw: F.Column, kind: str) -> tuple[F.Column, F.Column]:
    """(typed value, is-valid) for one raw field; an empty field is a valid null."""
    empty = raw == F.lit("")
    if kind in ("bigint", "int"):
        typed = raw.try_cast(kind)
        ok = empty | (F.regexp_like(raw, F.lit(INTEGER_FIELD)) & typed.isNotNull())
    elif kind == "double":
        typed = raw.try_cast("double")
        ok = empty | (F.regexp_like(raw, F.lit(DECIMAL_FIELD)) & typed.isNotNull())
    else:
        typed = raw
        ok = F.lit(True)
    return F.when(~empty, typed), ok


def field_checks(line: F.Column, schema, required: tuple[str, ...]) -> tuple[list[F.Column], F.Column]:
    """Typed columns of a comma-separated line, and the first reason it is invalid (or null).

    Reasons: 'empty_line', 'field_count', 'missing_<field>' for an empty required field,
    'bad_<field>' for a value that does not parse as the field's type.
    """
    parts = F.split(line, ",", -1)
    typed_cols, checks = [], []
    for i, field in enumerate(schema.fields):
        raw = F.coalesce(F.get(parts, i), F.lit(""))
        value, ok = _typed_field(raw, field.dataType.simpleString())
        typed_cols.append(value.cast(field.dataType).alias(field.name))
        if field.name in required:
            checks.append((raw == F.lit(""), f"missing_{field.name}"))
        checks.append((~ok, f"bad_{field.name}"))
    reason = F.when(line == F.lit(""), F.lit("empty_line")).when(F.size(parts) != len(schema.fields), F.lit("field_count"))
    for failed, name in checks:
        reason = reason.when(failed, F.lit(name))
    return typed_cols, reason


def parse_event_lines(shard_lines: DataFrame, table: str) -> DataFrame:
    """Checks every line of ``table``'s shards and types the fields of the valid ones.

    Returns the shard, line_no and line, the typed fields of the table, and ``reason``
    (null for a valid line): 'empty_line', 'field_count', 'missing_<field>' or
    'bad_<field>'.
    """
    lines = shard_lines.where(F.col("shard").startswith(f"{table}/"))
    typed, reason = field_checks(F.col("line"), _SCHEMAS[table], _REQUIRED[table])
    return lines.select("shard", "line_no", "line", *typed, reason.alias("reason"))


def valid_event_lines(shard_lines: DataFrame, table: str) -> DataFrame:
    """Typed rows of the valid lines: shard, line_no and the table's columns."""
    parsed = parse_event_lines(shard_lines, table)
    return parsed.where(F.col("reason").isNull()).select("shard", "line_no", *_SCHEMAS[table].fieldNames())


def quarantined_event_lines(shard_lines: DataFrame, table: str) -> DataFrame:
    """Invalid lines with the reason: shard, line_no, line, reason."""
    parsed = parse_event_lines(shard_lines, table)
    return parsed.where(F.col("reason").isNotNull()).select("shard", "line_no", "line", "reason")
