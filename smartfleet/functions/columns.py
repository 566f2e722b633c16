"""Scalar column expressions: parsing guards, rounding and window labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from smartfleet.schema import DAY_MS

# ``\z`` is the very end; ``$`` would also match before a last carriage return.
_INT_PATTERN = r"^[+-]?[0-9]+\z"
#: Milliseconds that a timestamp, which counts microseconds in 64 bits, can hold.
MAX_TIME_MS = (2**63 - 1) // 1000
# A plain decimal number, optionally in exponent form, spaces around allowed.
_DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line) -> Column:
    """Split a telemetry line on every comma; empty fields, trailing ones too, are kept."""
    return F.split(_col(line), ",", -1)


def field(fields, i: int) -> Column:
    """Field ``i`` of a split line, null when the line is shorter."""
    return F.get(_col(fields), i)


def int_token(token, type_name: str = "int") -> Column:
    """An integer token: only ``^[+-]?[0-9]+$`` in the range of ``type_name``, else null.

    A space before or after the digits, a decimal point or an exponent makes
    the token invalid, unlike a plain cast.
    """
    t = _col(token)
    return F.when(t.rlike(_INT_PATTERN), t.try_cast(type_name))


def time_token(token) -> Column:
    """Epoch milliseconds that fit a timestamp, else null."""
    t = int_token(token, "bigint")
    return F.when(t.between(-MAX_TIME_MS, MAX_TIME_MS), t)


def decimal_number(token) -> Column:
    """A finite decimal number or null (empty, unparsable, NaN or infinite)."""
    t = _col(token)
    v = F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def present_temperature(temperature) -> Column:
    """The temperature when it is a reading: null and NaN are missing."""
    t = _col(temperature)
    return F.when(~F.isnan(t), t)


def round3(x) -> Column:
    """Round to three decimals, ties to even, on the exact binary value.

    ``round`` and ``bround`` work on the decimal text of the double, which
    differs at ties such as 2.6745 (binary value above the tie); the
    ``DecimalFormat`` behind ``format_number`` rounds the exact value.
    """
    return F.call_function("format_number", _col(x), F.lit("#.###")).try_cast("double")


def epoch_ms(ts) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(_col(ts))


def _floor_div(a: Column, b: int) -> Column:
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def window_end_ms(t_ms, days: int, offset_days: int = 0) -> Column:
    """End of the tumbling window of ``days`` days holding ``t_ms``, in epoch ms.

    Windows start at ``offset_days`` from the epoch modulo ``days``; the label
    is ``((t div D - o) div w * w + o + w) * D`` with floor division, done in
    exact integer arithmetic.
    """
    day = _floor_div(_col(t_ms).cast("long"), DAY_MS) - F.lit(offset_days)
    start = _floor_div(day, days) * F.lit(days) + F.lit(offset_days)
    return (start + F.lit(days)) * F.lit(DAY_MS)
