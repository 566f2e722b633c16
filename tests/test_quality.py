"""Data-quality operators against brute force on small invented rows."""

from __future__ import annotations

import datetime as dt

from smartfleet.operators.quality import arrival_lag, first_delivered, repeated_reports, resent_records
from smartfleet.operators.upsert import merge

D = [dt.datetime(2023, 4, d) for d in range(1, 10)]


def test_resent_records_within_partition_only(spark):
    # Feed records made up for the test.
    rows = [(0, 0, b"k", b"v1"), (0, 1, b"k", b"v2"), (0, 2, b"k", b"v1"), (0, 3, b"k", b"v1"), (1, 0, b"k", b"v1"), (0, 4, b"x", b"v1"), (0, 5, b"k", b"")]
    df = spark.createDataFrame([(p, o, bytearray(k), bytearray(v)) for p, o, k, v in rows], "partition int, offset long, key binary, value binary")
    got = sorted(tuple(r) for r in resent_records(df).collect())
    assert got == [(0, 2, 0, 2), (0, 3, 0, 2)]


def _days(spark, rows):
    """Daily reports made up for the test."""
    return spark.createDataFrame(rows, "seq long, shard int, event_time timestamp, serial_number string, temperature double, failure int")


def test_repeated_reports_and_first_delivered(spark):
    rows = [(1, 0, D[0], "A", 30.0, 0), (1, 0, D[0], "A", 30.0, 0), (5, 0, D[0], "A", 31.0, 0), (2, 0, D[0], "B", float("nan"), 0), (2, 0, D[0], "B", float("nan"), 0), (3, 1, D[1], "A", None, 0)]
    got = {r.serial_number: (r.rows, r.distinct_seq, r.identical) for r in repeated_reports(_days(spark, rows)).collect()}
    assert got == {"A": (3, 2, False), "B": (2, 1, True)}
    kept = sorted((r.serial_number, r.seq) for r in first_delivered(_days(spark, rows)).collect())
    assert kept == [("A", 1), ("A", 3), ("B", 2)]


def brute_lag(rows):
    out = {}
    for shard in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == shard), key=lambda r: r[0])
        for seq, _, t, *_ in mine:
            prior = [r[2] for r in mine if r[0] < seq]
            lag = 0 if not prior else max(0, (max(prior) - t).days)
            out[(shard, lag)] = out.get((shard, lag), 0) + 1
    return out


def test_arrival_lag_matches_brute_force_across_chunks(spark):
    rows = [(s, s % 2, D[(s * 7) % 9], "A", None, 0) for s in range(40)] + [(3, 1, D[(3 * 7) % 9], "A", None, 0)]
    got = {(r.shard, r.lag_days): r.rows for r in arrival_lag(_days(spark, rows), chunk_seq=6).collect()}
    assert got == brute_lag(rows)


def test_latest_state_is_order_and_repeat_independent(spark):
    cols = "seq long, event_time timestamp, serial_number string, model string, vault_id int, failure int, temperature double"
    rows = [(1, D[0], "A", "M", 1000, 0, 30.0), (2, D[1], "A", "M", 1000, 1, 31.0), (3, D[2], "A", "M", 1001, 0, None), (4, D[0], "B", "N", 1002, 0, 20.0)]
    whole = merge(None, spark.createDataFrame(rows, cols))
    b1, b2 = spark.createDataFrame(rows[2:], cols), spark.createDataFrame(rows[:2], cols)
    split = merge(merge(merge(None, b1), b2), b2)
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(whole) == key(split)
    a = {r.serial_number: r for r in whole.collect()}
    assert (a["A"].seq, a["A"].vault_id, a["A"].ever_failed, a["B"].ever_failed) == (3, 1001, True, False)
