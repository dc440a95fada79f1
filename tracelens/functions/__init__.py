"""Column expressions shared by the analyses (all built-in, JVM-side)."""

from tracelens.functions.columns import (
    bit_length_bucket,
    is_integer_text,
    overlap_us,
    percent,
    seconds,
    state_name,
    traced_time,
    verdict,
    window_of,
)

__all__ = [
    "bit_length_bucket",
    "is_integer_text",
    "overlap_us",
    "percent",
    "seconds",
    "state_name",
    "traced_time",
    "verdict",
    "window_of",
]
