"""Streaming forms: scripted micro-batches, lateness, restarts and agreement with batch."""

from __future__ import annotations

import os
import pathlib
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from smartfleet.operators.upsert import STATE_COLUMNS, merge
from smartfleet.sources.tables import drive_days
from smartfleet.streaming import jobs
from smartfleet.streaming.live import LiveReports
from smartfleet.streaming.upsert import latest_state, upsert_stream

DAY = 86_400_000
BASE = 19448 * DAY  # 2023-04-01


def tel(day: int, vault: int, flag: int = 1, temp: str = "30.0", serial: str = "S") -> str:
    """An invented telemetry line on epoch day 19448 + ``day`` - 1."""
    f = [""] * 39
    f[0], f[1], f[2], f[3], f[4], f[25] = str(BASE + (day - 1) * DAY), serial, "M", str(flag), str(vault), temp
    return ",".join(f) + "\n"


def write_batches(folder: str, batches) -> None:
    """One Parquet file of feed records per batch, modified in batch order."""
    os.makedirs(folder, exist_ok=True)
    offset = 0
    for i, lines in enumerate(batches):
        values = [l.encode() for l in lines]
        table = pa.table(
            {
                "key": pa.array([b"k"] * len(values), pa.binary()),
                "value": pa.array(values, pa.binary()),
                "topic": ["smart-feed"] * len(values),
                "partition": pa.array([0] * len(values), pa.int32()),
                "offset": pa.array(range(offset, offset + len(values)), pa.int64()),
                "timestamp": pa.array([0] * len(values), pa.timestamp("us", tz="UTC")),
                "timestampType": pa.array([0] * len(values), pa.int32()),
            }
        )
        offset += len(values)
        path = os.path.join(folder, f"batch-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def run_reports(spark, batches, **options) -> LiveReports:
    """The reports after the given batches, one at a time."""
    folder = tempfile.mkdtemp(prefix="feed-")
    write_batches(folder, batches)
    reports = LiveReports(tempfile.mkdtemp(prefix="reports-"), **options)
    reports.run(spark, folder, max_per_trigger=1)
    return reports


def test_closing_windows_and_top_two(spark):
    reports = run_reports(spark, [[tel(1, 1), tel(1, 2), tel(1, 2), tel(1, 3)], [tel(3, 1)]], k=2, **jobs.windows_of(2, 1))
    rows = reports.closed(spark).orderBy("ts", "rank").collect()
    assert [(r.ts, r.rank, r.vault_id, r["count"]) for r in rows] == [(BASE + DAY, 1, 2, 2), (BASE + DAY, 2, 1, 1)]
    text = "".join(part.read_text() for part in sorted(pathlib.Path(reports.table("Q2-W-1")).glob("batch=*/part-*")))
    assert text.count("\n") == 1 and text.startswith(f"{BASE + DAY},2,2,")


def test_late_rows_are_counted_and_dropped(spark):
    """Fifty late rows of one vault count as fifty; a window takes no rows once the watermark has passed it."""
    late = [tel(1, 1003)] * 50 + [tel(2, 1004), tel(5, 1003)]
    batches = [[tel(1, 1001)], [tel(1, 1002), tel(5, 1001)], [tel(5, 1002)], late, [tel(9, 1001)]]
    reports = run_reports(spark, batches, temperature=((1, 0),), failures=((1, 0),))
    for query in (1, 2):
        rows = reports.closed(spark).where(F.col("query") == query).collect()
        assert sorted(r.vault_id for r in rows if r.ts == BASE + DAY) == [1001, 1002]
        assert all(r.ts != BASE + 9 * DAY for r in rows)
        assert {r.batch: r.rows for r in reports.progress(spark).where(f"stage = 'late_q{query}_1d'").collect()} == {3: 51}
    header = [part.read_text().splitlines()[0] for part in sorted(pathlib.Path(reports.table("Q1-W-1")).glob("batch=*/part-*"))]
    assert header.count("ts,vaultid,count,means194,stddevs194") == 1


def test_other_vaults_move_the_temperature_watermark(spark):
    rows = run_reports(spark, [[tel(1, 1000, 0), tel(9, 99, 0)]], **jobs.windows_of(1, 1)).closed(spark).collect()
    assert [(r.ts, r.vault_id, r["count"]) for r in rows] == [(BASE + DAY, 1000, 1)]


def test_imputation_state_survives_restart(spark):
    staging, folder = tempfile.mkdtemp(prefix="staged-"), tempfile.mkdtemp(prefix="feed-")
    temps = ["", "20.0", "30.0", "", "25.0", "", "abc", "31.0", ""]
    lines = [tel(1 + i // 3, 1000, 0, t) for i, t in enumerate(temps)]
    write_batches(staging, [lines[:4], lines[4:]])
    out = tempfile.mkdtemp(prefix="impute-")
    for name in ("batch-000.parquet", "batch-001.parquet"):
        shutil.copy2(os.path.join(staging, name), os.path.join(folder, name))
        LiveReports(out, temperature=(), failures=()).run(spark, folder)
    got = [r.temperature for r in spark.read.parquet(f"{out}/readings").orderBy("offset").collect()]
    assert got == [0.0, 20.0, 30.0, 20.0, 25.0, 22.5, 22.5, 31.0, 26.75]


def _closed(df, m):
    return df.where(F.col("ts") <= F.lit(m - DAY))


def test_running_ranking_adds_up_over_batches_and_a_restart(spark):
    folder, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="running-")
    batches = [[tel(1, 1, serial="a"), tel(1, 2, serial="b")], [tel(2, 2, serial="c")], [tel(1, 3, serial="d")] * 3]
    write_batches(f"{out}/staged", batches)
    for arrived in ((0, 1), (2,)):
        for i in arrived:
            shutil.copy2(f"{out}/staged/batch-{i:03d}.parquet", folder)
        jobs.running_ranking_run(spark, folder, f"{out}/ranking", f"{out}/checkpoint", k=2, max_per_trigger=1)
    ranking = spark.read.parquet(f"{out}/ranking").where("batch = 2").orderBy("rank").collect()
    assert [(r.rank, r.vault_id, r.failures, r.disks[0].serials) for r in ranking] == [(1, 3, 3, ["d", "d", "d"]), (2, 2, 2, ["b", "c"])]


def test_longer_watermark_delay_keeps_windows_open(spark):
    for delay_days, expected in ((1, 1), (3, 0)):
        reports = run_reports(spark, [[tel(1, 1000, 0), tel(3, 1000, 0)]], delay_days=delay_days, **jobs.windows_of(1, 1))
        assert reports.closed(spark).count() == expected, delay_days


def test_latest_state_over_batches_repeats_and_a_restart(spark, data_root):
    """Reports in four batches, one of them sent twice, with a restart in between, give the state of one merge."""
    reports = drive_days(spark, f"{data_root}/sf0.001").persist()
    folder, out = tempfile.mkdtemp(prefix="reports-"), tempfile.mkdtemp(prefix="state-")
    for parts in ((2, 0), (3, 2, 1)):
        for part in parts:
            reports.where(F.pmod(F.xxhash64("serial_number", "seq"), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(reports.schema).option("maxFilesPerTrigger", 1).parquet(folder)
        upsert_stream(stream, f"{out}/state", f"{out}/checkpoint")
    versions = [name for name in os.listdir(f"{out}/state") if name.startswith("version=")]
    assert len(versions) == 5
    rows = lambda df: sorted(map(str, df.select(*STATE_COLUMNS).collect()))
    assert rows(latest_state(spark, f"{out}/state")) == rows(merge(None, reports))
