"""Parsing telemetry lines into readings and disk events.

A telemetry line has 39 comma-separated fields with no quoting.  The
temperature report needs fields 0 (time), 4 (vault) and 25 (temperature) and
accepts lines of at least 38 fields; the failure ranking needs fields 0-4 and
accepts exactly 39.  Lines that fail a check yield nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smartfleet.functions.columns import decimal_number, field, int_token, split_fields, time_token
from smartfleet.schema import (
    FIELD_FAILURE,
    FIELD_MODEL,
    FIELD_SERIAL,
    FIELD_TEMPERATURE,
    FIELD_TIME,
    FIELD_VAULT,
    MIN_READING_FIELDS,
    PROFILED_COLUMNS,
    TELEMETRY_FIELDS,
)

_F = "_fields"


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the split fields of each line, computed once per line.

    The split sits in a one-element ``explode``: Catalyst does not push
    predicates on generated columns below the generator, so the checks on
    field count, time and vault read the split array instead of splitting
    the line again for every field they look at.
    """
    return lines.select("*", F.explode(F.array(split_fields(line_col))).alias(_F))


def _fail_on_bad_keys(df: DataFrame, enough_fields: Column, keys: list[Column], line_col: str) -> DataFrame:
    """Stop the job on a line with enough fields but a time or vault that is not an integer."""
    bad = F.lit(False)
    for k in keys:
        bad = bad | k.isNull()
    message = F.concat(F.lit("malformed telemetry line: "), F.col(line_col).substr(1, 200))
    return df.where(F.when(enough_fields & bad, F.raise_error(message)).isNull())


def parse_readings(lines: DataFrame, keep: list[str], line_col: str = "line", on_malformed: str = "drop") -> DataFrame:
    """Temperature readings: keep columns, event_time, vault_id, temperature.

    A reading is a line of at least 38 fields whose time and vault are
    integers; the temperature is null when missing or not a finite number.
    With ``on_malformed="fail"`` a line with enough fields but a bad time or
    vault stops the job instead of being dropped.
    """
    f = F.col(_F)
    t = time_token(field(f, FIELD_TIME))
    v = int_token(field(f, FIELD_VAULT), "int")
    split = with_fields(lines, line_col)
    if on_malformed == "fail":
        split = _fail_on_bad_keys(split, F.size(f) >= MIN_READING_FIELDS, [t, v], line_col)
    elif on_malformed != "drop":
        raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")
    return (
        split
        .where((F.size(f) >= MIN_READING_FIELDS) & t.isNotNull() & v.isNotNull())
        .select(
            *keep,
            F.timestamp_millis(t).alias("event_time"),
            v.alias("vault_id"),
            decimal_number(field(f, FIELD_TEMPERATURE)).alias("temperature"),
        )
    )


def parse_events(
    lines: DataFrame, keep: list[str], line_col: str = "line", with_temperature: bool = False
) -> DataFrame:
    """Disk events: keep columns, event_time, serial_number, model, failure, vault_id.

    An event is a line of exactly 39 fields whose time, flag and vault are
    integers; ``failure`` is true when the flag equals 1.
    """
    f = F.col(_F)
    t = time_token(field(f, FIELD_TIME))
    flag = int_token(field(f, FIELD_FAILURE), "int")
    v = int_token(field(f, FIELD_VAULT), "int")
    cols = [
        *keep,
        F.timestamp_millis(t).alias("event_time"),
        field(f, FIELD_SERIAL).alias("serial_number"),
        field(f, FIELD_MODEL).alias("model"),
        (flag == 1).alias("failure"),
        v.alias("vault_id"),
    ]
    if with_temperature:
        cols.append(decimal_number(field(f, FIELD_TEMPERATURE)).alias("temperature"))
    return (
        with_fields(lines, line_col)
        .where(
            (F.size(f) == TELEMETRY_FIELDS) & t.isNotNull() & flag.isNotNull() & v.isNotNull()
        )
        .select(*cols)
    )


def parse_failures(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """Failure events only (flag equal to 1)."""
    return parse_events(lines, keep, line_col).where("failure").drop("failure")


def scan_telemetry(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """Typed rows of the fixed 39-column layout; the header's names are not used.

    Lines with exactly 39 fields whose time and vault are integers; the flag
    is an INT or null; every counter and the temperature is a finite double
    or null.
    """
    f = F.col(_F)
    t = time_token(field(f, FIELD_TIME))
    v = int_token(field(f, FIELD_VAULT), "int")
    numeric = [
        decimal_number(field(f, i)).alias(name)
        for i, name in enumerate(PROFILED_COLUMNS, start=5)
    ]
    return (
        with_fields(lines, line_col)
        .where((F.size(f) == TELEMETRY_FIELDS) & t.isNotNull() & v.isNotNull())
        .select(
            *keep,
            F.timestamp_millis(t).alias("event_time"),
            field(f, FIELD_SERIAL).alias("serial_number"),
            field(f, FIELD_MODEL).alias("model"),
            int_token(field(f, FIELD_FAILURE), "int").alias("failure"),
            v.alias("vault_id"),
            *numeric,
        )
    )


def validate_lines(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """Every line with ``valid`` and, for invalid ones, the first failed check.

    Checks in order: blank, field_count (exactly 39), time (field 0), flag
    (field 3), vault (field 4); each integer must match ``^[+-]?[0-9]+$`` and
    fit its type.
    """
    f = F.col(_F)
    reason = (
        F.when(F.col(line_col) == "", F.lit("blank"))
        .when(F.size(f) != TELEMETRY_FIELDS, F.lit("field_count"))
        .when(time_token(field(f, FIELD_TIME)).isNull(), F.lit("time"))
        .when(int_token(field(f, FIELD_FAILURE), "int").isNull(), F.lit("flag"))
        .when(int_token(field(f, FIELD_VAULT), "int").isNull(), F.lit("vault"))
    )
    return with_fields(lines, line_col).select(*keep, line_col, reason.alias("reason"))


def parse_reports(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """Readings with the failure-event columns beside them, from one split of each line.

    Every failure event (39 fields, integer time, flag and vault, flag 1) is
    also a reading (at least 38 fields, integer time and vault), so one pass
    serves both reports: rows are the readings; ``is_event`` marks disk events
    and ``is_failure`` failure events, whose serial_number and model are kept
    (null elsewhere).
    """
    f = F.col(_F)
    t = time_token(field(f, FIELD_TIME))
    v = int_token(field(f, FIELD_VAULT), "int")
    flag = int_token(field(f, FIELD_FAILURE), "int")
    event = (F.size(f) == TELEMETRY_FIELDS) & flag.isNotNull()
    failed = event & (flag == 1)
    return (
        with_fields(lines, line_col)
        .where((F.size(f) >= MIN_READING_FIELDS) & t.isNotNull() & v.isNotNull())
        .select(
            *keep,
            F.timestamp_millis(t).alias("event_time"),
            v.alias("vault_id"),
            decimal_number(field(f, FIELD_TEMPERATURE)).alias("temperature"),
            event.alias("is_event"),
            F.coalesce(failed, F.lit(False)).alias("is_failure"),
            F.when(failed, field(f, FIELD_SERIAL)).alias("serial_number"),
            F.when(failed, field(f, FIELD_MODEL)).alias("model"),
        )
    )


def reading_time(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """Every line with ``event_time`` when it is a reading (as in :func:`parse_readings`), else null."""
    f = F.col(_F)
    t = time_token(field(f, FIELD_TIME))
    v = int_token(field(f, FIELD_VAULT), "int")
    is_reading = (F.size(f) >= MIN_READING_FIELDS) & t.isNotNull() & v.isNotNull()
    return with_fields(lines, line_col).select(*keep, F.when(is_reading, F.timestamp_millis(t)).alias("event_time"))
