"""Streaming jobs over the feed or a folder of shard files.

Each job runs its query with ``availableNow`` (process what is there, then
stop) against a checkpoint, so running it again later continues where it
stopped: no lost rows, no repeated output, imputation state kept.  The
``(spark, tables_dir)`` jobs return what the sink holds after the run.  The
windowed reports are those of :mod:`smartfleet.streaming.live`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.operators.failures import disks_by_model, failure_counts, top_k
from smartfleet.operators.parsing import parse_events, parse_failures
from smartfleet.schema import FAILURE_WINDOWS, TEMPERATURE_WINDOWS, TOP_K
from smartfleet.session import work_dir
from smartfleet.sources.feed import feed_records, unpack_messages
from smartfleet.sources.tables import drive_days, stream_path, table_path
from smartfleet.streaming.live import FEED_LINES, FILE_LINES, LiveReports
from smartfleet.streaming.sinks import batch_path, earlier_batches, write_batch_table
from smartfleet.streaming.start import start
from smartfleet.streaming.upsert import latest_state, upsert_stream

Q1_ROW = ["ts", "vault_id", "count", "mean_s194", "stddev_s194"]
Q2_ROW = ["ts", "rank", "vault_id", "failures", "disks"]


def feed_stream_lines(spark: SparkSession, source, max_per_trigger: int | None = None) -> DataFrame:
    """Lines of the feed as a stream."""
    return unpack_messages(feed_records(spark, source, streaming=True, max_per_trigger=max_per_trigger))


# -- windowed reports --------------------------------------------------------


def windows_of(query: int, days: int | None = None) -> dict:
    """The windows of one report, or of both (0), as options of ``LiveReports``; ``days`` picks one length."""
    if query not in (0, 1, 2):
        raise ValueError(f"query must be 0, 1 or 2, not {query!r}")
    chosen = lambda windows, other: () if query == other else tuple(w for w in windows if days in (None, w[0]))
    return {"temperature": chosen(TEMPERATURE_WINDOWS, 2), "failures": chosen(FAILURE_WINDOWS, 1)}


def closed_feed_report(spark: SparkSession, tables_dir: str, query: int, days: int) -> DataFrame:
    """Rows of one report whose window has closed by the latest event of the feed."""
    reports = LiveReports(work_dir(spark, f"stream-q{query}-{days}d"), close_by="fastest", **windows_of(query, days))
    reports.run(spark, table_path(tables_dir, "feed_messages"))
    closed = reports.closed(spark)
    return closed.select(*Q1_ROW) if query == 1 else closed.withColumnRenamed("count", "failures").select(*Q2_ROW)


def stream_q1_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-day temperature report from the feed stream; closed windows only."""
    return closed_feed_report(spark, tables_dir, 1, 1)


def stream_q1_3d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3-day temperature report from the feed stream; closed windows only."""
    return closed_feed_report(spark, tables_dir, 1, 3)


def stream_q1_23d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """23-day temperature report from the feed stream; closed windows only."""
    return closed_feed_report(spark, tables_dir, 1, 23)


def stream_q2_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-day failure ranking from the feed stream; closed windows only."""
    return closed_feed_report(spark, tables_dir, 2, 1)


def stream_q2_3d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3-day failure ranking from the feed stream; closed windows only."""
    return closed_feed_report(spark, tables_dir, 2, 3)


def stream_q2_23d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """23-day failure ranking from the feed stream; closed windows only."""
    return closed_feed_report(spark, tables_dir, 2, 23)


def stream_q1_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Temperature reports for 1, 3 and 23 days from a folder of shard files picked up as a stream."""
    reports = LiveReports(out_dir or work_dir(spark, "stream-q1-files"), close_by="fastest", lines=FILE_LINES, **windows_of(1))
    reports.run(spark, root)
    return reports.closed(spark).select("window_days", *Q1_ROW)


def stream_q2_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Failure rankings for 1, 3 and 23 days from a folder of shard files picked up as a stream."""
    reports = LiveReports(out_dir or work_dir(spark, "stream-q2-files"), close_by="fastest", lines=FILE_LINES, **windows_of(2))
    reports.run(spark, root)
    return reports.closed(spark).withColumnRenamed("count", "failures").select("window_days", *Q2_ROW)


def run_report_streams(spark: SparkSession, source, query: int = 0, out_dir: str | None = None, max_per_trigger: int | None = None, trigger: dict | None = None, **options) -> tuple:
    """Run the temperature report (1), the ranking (2) or both (0) for 1, 3 and 23 days as one stream over the feed.

    With the default trigger the query processes the available input and stops;
    with a ``{"processingTime": ...}`` trigger it is left running.  Running it again
    with the same ``out_dir`` resumes.  ``options`` go to ``LiveReports``.
    Returns the reports and the query.
    """
    reports = LiveReports(out_dir or work_dir(spark, "report-streams"), **windows_of(query), **options)
    return reports, reports.run(spark, source, max_per_trigger, trigger)


def late_rows_runs(spark: SparkSession, feed: str, files: str, max_per_trigger: int = 1, max_files: int = 1) -> DataFrame:
    """Run all reports over a feed folder and over shard files in small batches, and count late rows.

    The fastest partition closes windows here.  One row per source, batch and
    report with late rows: source, batch, stage, rows.
    """
    parts = []
    for source, path, lines, limit in (("feed", feed, FEED_LINES, max_per_trigger), ("files", files, FILE_LINES, max_files)):
        reports = LiveReports(work_dir(spark, f"late-{source}"), close_by="fastest", lines=lines)
        reports.run(spark, path, limit)
        parts.append(reports.progress(spark).where("stage like 'late%'").select(F.lit(source).alias("source"), "batch", "stage", "rows"))
    return parts[0].unionByName(parts[1])


def stage_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and rows per second per stage and micro-batch of the six feed reports."""
    reports = LiveReports(work_dir(spark, "stage-throughput"))
    reports.run(spark, table_path(tables_dir, "feed_messages"))
    return reports.progress(spark)


def stream_impute_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed feed readings appended to a table as the feed streams in."""
    reports = LiveReports(work_dir(spark, "stream-impute"), temperature=(), failures=())
    reports.run(spark, table_path(tables_dir, "feed_messages"))
    return spark.read.parquet(reports.table("readings")).select(*FEED_LINES, "event_time", "vault_id", "temperature", "imputed")


def stream_q1_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed temperature statistics per vault since the start of the feed, after the stream drains."""
    reports = LiveReports(work_dir(spark, "stream-running-totals"), **windows_of(1, 1))
    reports.run(spark, table_path(tables_dir, "feed_messages"))
    return reports.temperature_totals(spark)


# -- row streams -------------------------------------------------------------


def append_table(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Append a row stream to a Parquet table; the file sink's log makes it exactly-once."""
    q = start(
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True})),
        df.sparkSession,
    )
    q.awaitTermination()
    return q


def stream_failure_events_run(spark: SparkSession, source, table: str, checkpoint: str, max_per_trigger: int | None = None):
    """Append every failure of the feed to an alert table, once."""
    events = parse_failures(feed_stream_lines(spark, source, max_per_trigger), FEED_LINES)
    return append_table(
        events.select(*FEED_LINES, "event_time", "serial_number", "model", "vault_id"), table, checkpoint
    )


def stream_failure_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every disk failure of the feed, emitted as it streams in."""
    out = work_dir(spark, "stream-failures")
    stream_failure_events_run(spark, table_path(tables_dir, "feed_messages"), f"{out}/alerts", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/alerts")


def stream_ingest_run(spark: SparkSession, source, table: str, checkpoint: str, max_per_trigger: int | None = None):
    """Append typed daily reports parsed from the feed to ``table``."""
    events = parse_events(feed_stream_lines(spark, source, max_per_trigger), FEED_LINES, with_temperature=True)
    return append_table(events, table, checkpoint)


def stream_ingest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed parsed into a typed table of daily disk reports."""
    out = work_dir(spark, "stream-ingest")
    stream_ingest_run(spark, table_path(tables_dir, "feed_messages"), f"{out}/reports", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/reports")


def running_ranking_run(spark: SparkSession, source, table: str, checkpoint: str, k: int = TOP_K, max_per_trigger: int | None = None):
    """Keep a failure ranking since the start of the data, written anew after each micro-batch.

    Every micro-batch appends its failures to ``<table>-events`` and adds them
    to the counts per vault in ``<table>-counts``.  The vaults are ranked by these
    counts, and only the ``k`` vaults kept have their disks read from the
    events.  A batch that runs again replaces what it wrote.
    """
    events = parse_failures(feed_stream_lines(spark, source, max_per_trigger), FEED_LINES).select(F.struct(*FEED_LINES).alias("seq"), "vault_id", "model", "serial_number")
    events_table, counts_table = f"{table}-events", f"{table}-counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch_table(batch, events_table, batch_id)
        counts = failure_counts(session.read.schema(batch.schema).parquet(batch_path(events_table, batch_id)), ["vault_id"])
        if earlier_batches(session, counts_table, batch_id):
            earlier = session.read.parquet(counts_table).where(F.col("batch") < batch_id)
            last = earlier.agg(F.max("batch")).first()[0]
            both = counts.unionByName(earlier.where(F.col("batch") == last).drop("batch"))
            counts = both.groupBy("vault_id").agg(F.sum("failures").alias("failures"))
        write_batch_table(counts, counts_table, batch_id)
        top = top_k(session.read.schema(counts.schema).parquet(batch_path(counts_table, batch_id)), [], k).select("vault_id", "rank")
        so_far = session.read.parquet(events_table).where(F.col("batch") <= batch_id)
        ranked = disks_by_model(so_far.join(top, "vault_id"), ["rank", "vault_id"])
        write_batch_table(ranked.select("rank", "vault_id", "failures", "disks"), table, batch_id)

    q = start(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True), spark)
    q.awaitTermination()
    return q


def stream_running_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The failure ranking over all events so far, after the feed drains."""
    out = work_dir(spark, "stream-running-ranking")
    running_ranking_run(spark, table_path(tables_dir, "feed_messages"), f"{out}/ranking", f"{out}/checkpoint")
    latest = spark.read.parquet(f"{out}/ranking")
    last = latest.agg(F.max("batch")).first()[0]
    return latest.where(F.col("batch") == last).drop("batch")


# -- latest state ------------------------------------------------------------

def drive_latest_state_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each disk's latest report, merged into a state table batch by batch as reports arrive."""
    out = out_dir or work_dir(spark, "latest-state")
    source = table_path(tables_dir, "drive_days")
    schema = drive_days(spark, tables_dir).schema
    reports = spark.readStream.schema(schema).parquet(stream_path(spark, source))
    upsert_stream(reports, f"{out}/state", f"{out}/checkpoint")
    return latest_state(spark, f"{out}/state")


# -- draining --------------------------------------------------------------


def flush_line(event_ms: int, vault_id: int) -> str:
    """A telemetry line that is both a reading and a failure event, at ``event_ms``."""
    fields = [""] * 39
    fields[0], fields[1], fields[2], fields[3], fields[4] = str(event_ms), "FLUSH", "FLUSH", "1", str(vault_id)
    return ",".join(fields) + "\n"


def drain_feed(spark: SparkSession, folder: str, last_event_ms: int, vault_id: int = 0, longest_days: int = 23, delay_days: int = 1) -> int:
    """Append one flush record to a feed folder so that every real window can close.

    A finite stream stops with its last windows open, because the watermark
    trails the largest event time (``close_by="fastest"``).  The flush line is dated the longest
    window plus the delay after the last real event, moves both watermarks
    (it is a reading and a failure) and lands in a window that itself never
    closes, so it is never emitted.  Its vault (0 by default) lies outside
    the temperature report's range.  Returns the flush time in epoch ms.
    """
    day = 86_400_000
    flush_ms = (last_event_ms // day + longest_days + delay_days + 1) * day
    record = spark.createDataFrame(
        [(b"flush", bytearray(flush_line(flush_ms, vault_id).encode()), "smart-feed", 0, 2**62, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestampType int",
    ).select("key", "value", "topic", "partition", "offset", F.current_timestamp().alias("timestamp"), "timestampType")
    record.coalesce(1).write.mode("append").parquet(folder)
    return flush_ms
