"""Scalar column helpers.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so that it stays
inside whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracelens.schemas import END_OF_TRACE_US, MACHINE_ADD, MACHINE_REMOVE, MICROS_PER_SECOND, WINDOW_US

# An optional minus sign followed by ASCII digits, and nothing else.
INTEGER_TEXT = r"^-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def verdict(ratio, threshold: float = 0.5) -> Column:
    """'Yes' when strictly above ``threshold``, 'No' when at or below it, null when null."""
    r = _col(ratio)
    return F.when(r > threshold, F.lit("Yes")).when(r <= threshold, F.lit("No"))


def percent(ratio, digits: int = 0) -> Column:
    """Ratio as a percentage rounded half-to-even, for display."""
    return F.bround(_col(ratio) * 100, digits)


def seconds(micros) -> Column:
    """Microseconds as seconds (double)."""
    return _col(micros) / F.lit(MICROS_PER_SECOND)


def traced_time(col="time_us", allow_zero: bool = False) -> Column:
    """True for times inside the trace: above 0 (or at it) and below the end sentinel."""
    c = _col(col)
    low = c >= 0 if allow_zero else c > 0
    return low & (c < F.lit(END_OF_TRACE_US))


def window_of(time_col, window_us: int = WINDOW_US) -> Column:
    """Index of the measurement window holding a time: ``time div window_us``."""
    return F.call_function("div", _col(time_col), F.lit(window_us))


def overlap_us(start, end, window_id, window_us: int = WINDOW_US) -> Column:
    """Length of the intersection of ``[start, end)`` with window ``window_id``."""
    w0 = _col(window_id) * F.lit(window_us)
    return F.least(_col(end), w0 + F.lit(window_us)) - F.greatest(_col(start), w0)


def bit_length_bucket(n) -> Column:
    """Number of binary digits of a non-negative integer (0 for 0, 1 for 1, 2 for 2-3, ...)."""
    c = _col(n).cast("bigint")
    return F.when(c == 0, F.lit(0)).otherwise(F.length(F.bin(c))).cast("int")


def is_integer_text(text) -> Column:
    """True when the string is an optional minus sign followed by ASCII digits only."""
    return F.regexp_like(_col(text), F.lit(INTEGER_TEXT))


def integer_order(text) -> Column:
    """A sort key for integer texts of any length: by sign, then number of digits, then digits.

    Null unless :func:`is_integer_text` holds.
    """
    c = _col(text)
    digits = F.regexp_replace(c, F.lit("^-?0*"), F.lit(""))
    sign = F.when(digits == "", 0).when(c.startswith("-"), -1).otherwise(1)
    # More digits, or larger ones, make a negative number smaller.
    ordered = F.when(sign == -1, F.translate(digits, "0123456789", "9876543210")).otherwise(digits)
    return F.when(is_integer_text(c), F.struct(sign.alias("sign"), (sign * F.length(digits)).alias("size"), ordered.alias("digits")))


def state_name(event_type) -> Column:
    """'up' after an ADD, 'down' after a REMOVE, null otherwise."""
    c = _col(event_type)
    return F.when(c == MACHINE_ADD, F.lit("up")).when(c == MACHINE_REMOVE, F.lit("down"))
