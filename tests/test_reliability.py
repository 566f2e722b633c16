"""Failure risk, the history table, exported shard files and the audit of a report run."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from smartfleet.operators import disk_history
from smartfleet.plans import audit, history, reliability
from smartfleet.schema import PROFILED_COLUMNS
from smartfleet.sources.shard_files import read_shard_files
from smartfleet.sources.tables import drive_days
from tests.compare import duckdb_rows


def test_risk_ranks_failing_disks_and_ignores_the_future(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = reliability.predict_disk_failures(spark, tables).collect()
    failed = [r.risk for r in rows if r.failed]
    others = [r.risk for r in rows if not r.failed]
    pairs = sum((a > b) + (a == b) / 2 for a in failed for b in others)
    assert len(failed) >= 30 and pairs / (len(failed) * len(others)) >= 0.6
    assert len({r.serial_number for r in rows}) == len(rows)

    days = drive_days(spark, tables)
    until = days.agg(F.max("event_time")).first()[0] - dt.timedelta(days=7)
    changed = days.withColumn("c09", F.when(F.col("event_time") > F.lit(until), 1e6).otherwise(F.col("c09")))
    again = {r.serial_number: r.risk for r in reliability.score_failure_risk(changed, until).collect()}
    assert again == pytest.approx({r.serial_number: r.risk for r in rows})


def test_history_keeps_the_first_delivery(spark, data_root):
    tables = f"{data_root}/odd"
    got = history.build_disk_history(spark, tables)
    columns = ["serial_number", "day", "event_time", "model", "failure", "vault_id", "source"]
    want = duckdb_rows(
        tables,
        r"""
        WITH lines AS (
          SELECT modified_at AS sent, 0 AS kind, file_name, 0 AS p, line_no AS o, 0 AS i,
                 string_split(regexp_replace(line, '\r$', ''), ',') AS f
          FROM report_lines WHERE line_no > 1
          UNION ALL
          SELECT sent, 1, '', p, o, i, string_split(x[i], ',') FROM (
            SELECT "timestamp" AS sent, partition AS p, "offset" AS o, x, unnest(generate_series(1, len(x))) AS i
            FROM (SELECT *, string_split(decode(value), chr(10)) AS x FROM feed_messages WHERE decode(value) LIKE '%' || chr(10)))
        ), valid AS (
          SELECT *, make_timestamp(TRY_CAST(f[1] AS BIGINT) * 1000) AS t FROM lines
          WHERE len(f) = 39 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND abs(TRY_CAST(f[1] AS BIGINT)) <= 9223372036854
            AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
            AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
        )
        SELECT f[2], t::DATE, t, f[3], f[4]::INTEGER = 1, f[5]::INTEGER, ['files', 'feed'][kind + 1] FROM valid
        QUALIFY row_number() OVER (PARTITION BY f[2], t::DATE ORDER BY sent, kind, file_name, p, o, i) = 1
        """,
    )
    assert {tuple(r) for r in got.select(*columns).collect()} == set(want)
    assert got.count() == len(want)


def test_exported_lines_are_numbered_in_delivery_order(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    got = history.export_replay_shards(spark, tables, str(tmp_path)).collect()
    want = collections.defaultdict(list)
    for seq, shard, ms, serial, model in duckdb_rows(
        tables, "SELECT seq, shard, epoch_ms(event_time), serial_number, coalesce(model, '') FROM drive_days ORDER BY seq"
    ):
        if not set(",\n\r") & set(serial + model):
            want[f"reports-cluster{shard % 3}.csv"].append([str(ms), serial, model])
    by_file = collections.defaultdict(list)
    for r in sorted(got, key=lambda r: (r.file_name, r.line_no)):
        by_file[r.file_name].append(r.line.split(",")[:3])
        assert len(r.line.split(",")) == 5 + len(PROFILED_COLUMNS)
    assert by_file == want
    for name, lines in want.items():
        written = (tmp_path / "shards" / name).read_text().splitlines()
        assert written[0].startswith("event_time,serial_number")
        assert [line.split(",")[:3] for line in written[1:]] == lines
        assert {r.line_no for r in got if r.file_name == name} == set(range(2, len(lines) + 2))


def test_restored_reports_equal_the_exported_ones(spark, data_root, tmp_path):
    """Read in splits of 10 kB, every value and line number is as it was; NaN, infinite and empty become null."""
    tables, whole = f"{data_root}/odd", spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        got = history.restore_replay_shards(spark, tables, str(tmp_path))
        assert read_shard_files(spark, f"{tmp_path}/shards", flat=True).rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
    finite = ", ".join(f"CASE WHEN isfinite({c}) THEN {c} END" for c in PROFILED_COLUMNS)
    want = duckdb_rows(
        tables,
        f"""
        SELECT 'reports-cluster' || shard % 3 || '.csv', 1 + row_number() OVER (PARTITION BY shard % 3 ORDER BY seq),
               epoch_ms(event_time), serial_number, nullif(model, ''), failure, vault_id, {finite}
        FROM drive_days WHERE NOT regexp_matches(serial_number || coalesce(model, ''), '[,\n\r]')
        """,
    )
    rows = {tuple(r) for r in got.withColumn("event_time", F.unix_millis("event_time")).collect()}
    assert rows == set(want) and len(rows) == len(want)


def test_many_tasks_write_a_flat_file(spark, tmp_path, monkeypatch):
    """Made-up lines of two files, some empty or beyond ASCII, written ten to a task."""
    monkeypatch.setattr(history, "LINES_PER_TASK", 10)
    spread, copied = type(spark.sparkContext).parallelize, []
    monkeypatch.setattr(type(spark.sparkContext), "parallelize", lambda sc, c, n=None: copied.append(len(c)) or spread(sc, c, n))
    text = F.when(F.col("id") % 7 == 0, "").otherwise(F.repeat(F.lit("é"), (F.col("id") % 5).cast("int")))
    lines = spark.range(400).select(F.concat(F.lit("f"), F.col("id") % 2, F.lit(".csv")).alias("file_name"), F.expr("id div 2 + 1").alias("line_no"), text.alias("line"))
    history.write_flat_files(lines, str(tmp_path / "flat"))
    for k in range(2):
        want = "".join("\n" if i % 7 == 0 else "é" * (i % 5) + "\n" for i in range(k, 400, 2))
        assert (tmp_path / "flat" / f"f{k}.csv").read_text(encoding="utf-8") == want
    assert sorted(p.name for p in (tmp_path / "flat").iterdir()) == ["f0.csv", "f1.csv"]
    assert max(copied) > 20
    with pytest.raises(FileExistsError):
        history.write_flat_files(lines, str(tmp_path / "flat"))


def test_numbered_lines_are_written_in_their_ranges(spark, tmp_path, monkeypatch):
    """Made-up lines, some repeated or without a place in the order; once numbered, they are neither counted nor sampled."""
    monkeypatch.setattr(history, "LINES_PER_TASK", 10)
    rows = [(f"f{i % 2}.csv", None if i < 8 else i // 4, "" if i < 8 else f"é {i // 4}") for i in range(400)]
    lines = spark.createDataFrame(rows, "file_name string, seq long, line string")
    numbered, ranges = history.number_lines(lines, str(tmp_path / "ordered"), len(rows))
    assert ranges > 20 and "Aggregate" not in numbered._jdf.queryExecution().toString()
    for name in ("count", "repartitionByRange"):
        monkeypatch.delattr(type(lines), name)
    history.write_flat_files(numbered, str(tmp_path / "flat"), ranges)
    got = sorted((r.file_name, r.line_no, r.line) for r in numbered.collect())
    for k in range(2):
        want = [line for name, _, line in rows if name == f"f{k}.csv"]
        assert [(n, line) for name, n, line in got if name == f"f{k}.csv"] == list(enumerate(want, 1))
        assert (tmp_path / "flat" / f"f{k}.csv").read_text(encoding="utf-8") == "".join(f"{line}\n" for line in want)


def test_reports_restored_from_files_of_many_parts(spark, data_root, tmp_path, monkeypatch):
    tables = f"{data_root}/odd"
    whole = history.restore_replay_shards(spark, tables, str(tmp_path / "whole")).collect()
    monkeypatch.setattr(history, "LINES_PER_TASK", 50)
    parts = history.restore_replay_shards(spark, tables, str(tmp_path / "parts")).collect()
    assert sorted(map(str, parts)) == sorted(map(str, whole)) and len(list((tmp_path / "parts" / "ordered").glob("part-*"))) > 20


def test_tasks_sort_a_bounded_number_of_reports(spark, monkeypatch):
    monkeypatch.setattr(disk_history, "REPORTS_PER_TASK", 10)
    days = spark.range(2000).select(F.col("id").cast("string").alias("serial_number"), F.current_timestamp().alias("event_time"), F.col("id").alias("seq"), F.lit(0).alias("failure"), *[F.lit(1.0).alias(c) for c in PROFILED_COLUMNS])
    reports = disk_history.disk_reports(days)
    assert reports.count() == 2000 and reports.rdd.getNumPartitions() == 200


def test_numbers_have_the_fewest_digits_that_read_back(spark):
    values = [0.0, -0.0, 1.0, 66090.0, 1.5452484e8, 8.7449344704024416e16, 8.41e21, 2e-3, 1.1234567890123457, 9999999.999999998, 1e7, 1e-4, 0.1 + 0.2, 1.7976931348623157e308, -2.2e-310, 2.0**63, 2.0**53 - 1, -54398412345678.0, 1.2e15]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(history.number_text("v")).collect()]
    digits = lambda text: len(text.upper().split("E")[0].replace(".", "").strip("-0"))
    for value, text in zip(values, texts):
        assert float(text) == value and digits(text) == digits(repr(value)), text
        assert ("E" in text) == (value != 0 and not 1e-3 <= abs(value) < 1e7) and "." in text


def test_whole_numbers_are_not_looked_for_with_fewer_digits(spark, monkeypatch):
    monkeypatch.setattr(history.F, "call_function", lambda *_: F.raise_error(F.lit("looked for")).cast("string"))
    values = [(54398412345678.0,), (2.0**53 - 1,), (-123456789012.0,), (float("nan"),), (None,)]
    texts = [r[0] for r in spark.createDataFrame(values, "v double").select(history.number_text("v")).collect()]
    assert texts == ["5.4398412345678E13", "9.007199254740991E15", "-1.23456789012E11", "", ""]


def test_audit_counts_every_stage(spark, data_root):
    rows = {(r.query, r.window_days, r.stage): r.rows for r in audit.report_run_audit(spark, f"{data_root}/sf0.001").collect()}
    assert len(rows) == 3 * 5 + 3 * 6
    for days in (1, 3, 23):
        assert rows[1, days, "lines"] == rows[2, days, "lines"] >= rows[1, days, "parsed"] >= rows[1, days, "kept"]
        assert rows[1, days, "results"] == rows[1, days, "written"]
        assert rows[2, days, "results"] >= rows[2, days, "ranked"] >= rows[2, days, "written"] > 0
