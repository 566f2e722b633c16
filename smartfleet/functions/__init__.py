"""Column expressions shared by the jobs; all JVM-side built-ins."""

from smartfleet.functions.columns import (
    decimal_number,
    epoch_ms,
    field,
    int_token,
    present_temperature,
    round3,
    split_fields,
    window_end_ms,
)
from smartfleet.functions.text import disks_text, q1_line, q2_line

__all__ = [
    "decimal_number",
    "epoch_ms",
    "field",
    "int_token",
    "present_temperature",
    "round3",
    "split_fields",
    "window_end_ms",
    "disks_text",
    "q1_line",
    "q2_line",
]
