"""Line parsing: field-count guards, flags, bad keys, unpacking and validation."""

from __future__ import annotations

from smartfleet.operators.parsing import parse_events, parse_readings, validate_lines
from smartfleet.sources.feed import unpack_messages

T0 = 1680307200000


def line(fields: int = 39, t="1680307200000", vault="1000", flag="0", temp="25.0", serial="SN1", model="MODEL A"):
    """An invented telemetry line with ``fields`` comma-separated fields."""
    f = [""] * fields
    f[0], f[1], f[2], f[3], f[4] = t, serial, model, flag, vault
    if fields > 25:
        f[25] = temp
    return ",".join(f)


def _lines(spark, texts):
    """Telemetry lines made up for the test, some deliberately malformed."""
    return spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, line string")


def test_field_count_guards(spark):
    df = _lines(spark, [line(37), line(38), line(39), line(40)])
    readings = sorted(r.i for r in parse_readings(df, ["i"]).collect())
    events = sorted(r.i for r in parse_events(df, ["i"]).collect())
    assert readings == [1, 2, 3]
    assert events == [2]


def test_failure_flags(spark):
    df = _lines(spark, [line(flag=f) for f in ["0", "1", "2", "1.0", "", "01", "true", "-1"]])
    got = {r.i: r.failure for r in parse_events(df, ["i"]).collect()}
    assert got == {0: False, 1: True, 2: False, 5: True, 7: False}


def test_bad_time_or_vault_drops_the_line(spark):
    df = _lines(spark, [line(t="2023-04-01"), line(vault="x"), line(vault=" 1000"), line(vault="1.012E3"), line(t=""), line()])
    assert [r.i for r in parse_readings(df, ["i"]).collect()] == [5]
    assert [r.i for r in parse_events(df, ["i"]).collect()] == [5]


def test_bad_temperatures_are_missing(spark):
    df = _lines(spark, [line(temp=t) for t in ["", "abc", "NaN", "inf", "Infinity", "n/a", "-", " 31.5 ", "255"]])
    got = [r.temperature for r in parse_readings(df, ["i"]).orderBy("i").collect()]
    assert got == [None] * 7 + [31.5, 255.0]


def test_glued_lines_count_once_as_reading(spark):
    glued = line() + line()[13:]
    df = _lines(spark, [glued])
    assert parse_readings(df, ["i"]).count() == 1
    assert parse_events(df, ["i"]).count() == 0


def test_unpack_keeps_positions_and_skips_empty_pieces(spark):
    # Feed records made up for the test.
    records = spark.createDataFrame(
        [(0, 0, bytearray(b"a\nb\n")), (0, 1, bytearray(b"")), (0, 2, bytearray(b"c\n\nd")), (1, 0, bytearray("é,x\n".encode()))],
        "partition int, offset long, value binary",
    )
    got = sorted(tuple(r) for r in unpack_messages(records).collect())
    assert got == [(0, 0, 0, "a"), (0, 0, 1, "b"), (0, 2, 0, "c"), (0, 2, 2, "d"), (1, 0, 0, "é,x")]


def test_validation_reasons_in_order(spark):
    df = _lines(spark, ["", line(37), line(t="x"), line(flag="1.0"), line(vault=" 1"), line(), line(t="x", flag="")])
    got = {r.i: r.reason for r in validate_lines(df, ["i"]).collect()}
    assert got == {0: "blank", 1: "field_count", 2: "time", 3: "flag", 4: "vault", 5: None, 6: "time"}


def test_malformed_keys_can_stop_the_job(spark):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    good = _lines(spark, [line(), line(37, t="x")])
    assert parse_readings(good, ["i"], on_malformed="fail").count() == 1
    bad = _lines(spark, [line(), line(vault="x")])
    with pytest.raises((PySparkException, Py4JJavaError)):
        parse_readings(bad, ["i"], on_malformed="fail").collect()
