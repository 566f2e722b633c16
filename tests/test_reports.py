"""Report semantics on small invented rows: ranking ties, disks by model, range filter, imputation order."""

from __future__ import annotations

import datetime as dt


from smartfleet.operators.packing import pack_messages
from smartfleet.plans.reports import failure_ranking, failure_ranking_total, temperature_report

DAY1 = dt.datetime(2023, 4, 1)


def _events(spark, rows):
    """Failure events made up for the test: (seq, vault_id, model, serial_number) on 2023-04-01."""
    return spark.createDataFrame(
        [(s, DAY1, v, m, n) for s, v, m, n in rows],
        "seq long, event_time timestamp, vault_id int, model string, serial_number string",
    )


def test_tie_at_rank_ten_keeps_ten_by_vault_id(spark):
    rows = [(i, 1000 + i, "MA", f"S{i}") for i in range(1, 12)] + [(20, 1012, "MA", "S20"), (21, 1012, "MA", "S21")]
    ranked = failure_ranking(_events(spark, rows), ((1, 0),)).orderBy("rank").collect()
    assert [r.vault_id for r in ranked] == [1012] + list(range(1001, 1010))
    assert [r.rank for r in ranked] == list(range(1, 11))


def test_repeated_failure_and_several_models(spark):
    rows = [(1, 1000, "MA", "S1"), (2, 1000, "MA", "S1"), (3, 1001, "MA", "S1"), (4, 1001, "MB", "S2"), (5, 1001, "MA", "S3"), (6, 1001, None, "S4")]
    got = {r.vault_id: (r.failures, [(d.model, list(d.serials)) for d in r.disks]) for r in failure_ranking(_events(spark, rows), ((1, 0),)).collect()}
    assert got[1000] == (2, [("MA", ["S1", "S1"])])
    assert got[1001] == (4, [(None, ["S4"]), ("MA", ["S1", "S3"]), ("MB", ["S2"])])


def test_models_compare_exactly(spark):
    rows = [(1, 1000, "ma", "S1"), (2, 1000, "MA", "S2"), (3, 1000, "MA ", "S3")]
    (r,) = failure_ranking_total(_events(spark, rows)).collect()
    assert [d.model for d in r.disks] == ["MA", "MA ", "ma"]


def test_total_ranking_never_more_than_ten(spark):
    rows = [(i, 1000 + i, "MA", f"S{i}") for i in range(25)]
    assert failure_ranking_total(_events(spark, rows)).count() == 10


def _readings(spark, rows):
    """Readings made up for the test: (seq, vault_id, temperature) in one shard on 2023-04-01."""
    return spark.createDataFrame(
        [(0, s, DAY1, v, t) for s, v, t in rows],
        "shard int, seq long, event_time timestamp, vault_id int, temperature double",
    )


def test_imputation_case_and_statistics(spark):
    rows = [(1, 1000, None), (2, 1000, 20.0), (3, 1000, 30.0), (4, 1000, None), (5, 1000, 25.0), (6, 1000, None)]
    (r,) = temperature_report(_readings(spark, rows), "shard", ["seq"], ((1, 0),)).collect()
    assert (r["count"], r.mean_s194, r.stddev_s194, r.ts) == (6, 19.583, 10.298, 1680393600000)
    (d,) = temperature_report(_readings(spark, rows), "shard", ["seq"], ((1, 0),), impute=False).collect()
    assert (d["count"], d.mean_s194, d.stddev_s194) == (3, 25.0, 5.0)


def test_imputation_runs_before_the_vault_filter(spark):
    rows = [(1, 2000, 40.0), (2, 1000, None)]
    (r,) = temperature_report(_readings(spark, rows), "shard", ["seq"], ((1, 0),)).collect()
    assert (r.vault_id, r["count"], r.mean_s194, r.stddev_s194) == (1000, 1, 20.0, 0.0)


def test_vault_range_bounds(spark):
    rows = [(1, 999, 20.0), (2, 1000, 20.0), (3, 1020, 20.0), (4, 1021, 20.0)]
    got = sorted(r.vault_id for r in temperature_report(_readings(spark, rows), "shard", ["seq"], ((1, 0),)).collect())
    assert got == [1000, 1020]


def test_packing_round_trips_and_cuts_at_500(spark):
    # Shard lines made up for the test, with one blank line.
    lines = [("dc0", "dc0/a.csv", i + 2, f"line {i}") for i in range(700)] + [
        ("dc0", "dc0/b.csv", i + 2, "" if i == 3 else f"b {i}") for i in range(301)
    ] + [("dc1", "dc1/a.csv", 2, "only")]
    df = spark.createDataFrame(lines, "shard string, file_name string, line_no int, line string")
    packed = pack_messages(df).orderBy("shard", "batch").collect()
    assert [(r.shard, r.batch, r.lines) for r in packed] == [("dc0", 0, 500), ("dc0", 1, 500), ("dc0", 2, 1), ("dc1", 0, 1)]
    text = "".join(r.value for r in packed if r.shard == "dc0")
    assert text.split("\n")[:-1] == [l for _, _, _, l in lines[:-1]]
    assert all(r.value.endswith("\n") for r in packed)


def test_window_labels_by_start(spark):
    rows = [(1, 1000, 20.0)]
    (end,) = temperature_report(_readings(spark, rows), "shard", ["seq"], ((3, 2),)).collect()
    (start,) = temperature_report(_readings(spark, rows), "shard", ["seq"], ((3, 2),), label="start").collect()
    assert (start.ts, end.ts) == (1680307200000, 1680566400000)


def test_vault_range_is_a_parameter(spark):
    rows = [(1, 999, 20.0), (2, 1000, 20.0), (3, 1021, 20.0)]
    got = sorted(r.vault_id for r in temperature_report(_readings(spark, rows), "shard", ["seq"], ((1, 0),), vaults=(999, 1021)).collect())
    assert got == [999, 1000, 1021]
