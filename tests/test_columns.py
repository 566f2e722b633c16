"""Parsing guards, rounding and window labels on hand-made values."""

from __future__ import annotations

from pyspark.sql import functions as F

from smartfleet.functions.columns import decimal_number, int_token, round3, window_end_ms
from smartfleet.functions.text import disks_text


def _one(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_round3_rounds_exact_binary_value_half_even(spark):
    got = _one(spark, [22.0625, 26.1235, 2.6745, 0.0025, 19.5833333], "double", round3)
    assert got == [22.062, 26.123, 2.675, 0.003, 19.583]


def test_integer_tokens_reject_spaces_decimals_and_overflow(spark):
    got = _one(spark, ["1", "+5", "01", " 1", "1 ", "1.0", "", "x", "2147483648", "-7", None], "string", lambda c: int_token(c, "int"))
    assert got == [1, 5, 1, None, None, None, None, None, None, -7, None]


def test_decimal_numbers_drop_non_finite_and_junk(spark):
    got = _one(spark, ["31.0", " 25 ", "", "abc", "NaN", "Infinity", "inf", "n/a", "-", "1e3", "1e999"], "string", decimal_number)
    assert got == [31.0, 25.0, None, None, None, None, None, None, None, 1000.0, None]


def test_window_labels_at_day_edges_and_offsets(spark):
    day = lambda c: window_end_ms(c, 1, 0)
    assert _one(spark, [1680393599999, 1680393600000], "bigint", day) == [1680393600000, 1680480000000]
    t = [1680307200000]
    assert _one(spark, t, "bigint", lambda c: window_end_ms(c, 3, 2)) == [1680566400000]
    assert _one(spark, t, "bigint", lambda c: window_end_ms(c, 3, 0)) == [1680393600000]
    assert _one(spark, t, "bigint", lambda c: window_end_ms(c, 23, 13)) == [1682294400000]


def test_disks_text_layout(spark):
    df = spark.createDataFrame(
        [([("MA", ["S1", "S3"]), ("MB", ["S2"])],), ([("MA", ["S1", "S1"])],), ([(None, ["S9"])],)],
        "d array<struct<model:string,serials:array<string>>>",
    )
    got = [r[0] for r in df.select(disks_text("d")).collect()]
    assert got == ["([MA, S1, S3], MB, S2])", "([MA, S1, S1])", "([null, S9])"]


def test_temperature_line_layout(spark):
    from smartfleet.functions.text import q1_line

    df = spark.createDataFrame([(1680393600000, 1000, 3, 25.0, 5.0), (1680393600000, 1001, 1, 2.81, 0.0)], "ts long, v int, n long, m double, s double")
    got = [r[0] for r in df.select(q1_line("ts", "v", "n", "m", "s")).collect()]
    assert got == ["1680393600000,1000,3,25.0,5.0", "1680393600000,1001,1,2.81,0.0"]
