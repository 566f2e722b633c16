"""All six reports from one read of the feed or of shard files, kept up to date batch by batch.

Every micro-batch is parsed once and leaves its results in tables below one
folder, each batch in a folder of its own, so a batch that runs again replaces
what it wrote:

* ``readings``: imputed readings, with the running estimate after each
* ``partitions``: per feed partition or shard, that estimate and the latest times seen
* ``failures``: failure events
* ``stats`` and ``counts``: running totals per window and vault of the two reports
* ``reports``: report rows that the batch changed
* ``closed``: report rows of windows that the batch closed, written once, and as text in ``Q<n>-W-<days>``
* ``progress``: rows and seconds of every stage, late rows included

No state lives in Spark's state store: a batch starts from the tables of the
batches before it.  Totals are algebraic, the imputation runs over ranges of the
batch's rows, and rankings read the disks of ranked vaults only, so no task has
to hold a window, a vault or a feed partition.  Late rows correct ``reports``.
"""

from __future__ import annotations

import time
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from smartfleet.functions.columns import round3
from smartfleet.operators.failures import disks_by_model, failure_counts, top_k, windowed
from smartfleet.operators.impute import impute_running
from smartfleet.operators.parsing import parse_reports
from smartfleet.operators.stats import in_vault_range
from smartfleet.schema import DAY_MS, DISKS_TYPE, FAILURE_WINDOWS, TEMPERATURE_HEADER, TEMPERATURE_WINDOWS, TOP_K
from smartfleet.session import work_dir
from smartfleet.sources.feed import feed_records, unpack_messages
from smartfleet.sources.shard_files import body_lines, number_split_lines, stream_shard_text
from smartfleet.sources.sinks import folder_name, q1_lines, q2_lines
from smartfleet.sources.tables import table_path
from smartfleet.streaming.sinks import batch_path, batches_done, write_batch_lines, write_batch_table
from smartfleet.streaming.start import start

#: How lines arrive: the partition that keeps its own estimate and watermark, then the order within it.
FEED_LINES, FILE_LINES = ["partition", "offset", "line_index"], ["shard", "file_name", "line_no"]
WINDOW = ["window_days", "ts"]
REPORT_KEYS = ["query", *WINDOW, "slot"]
REPORT_COLUMNS = ["query", *WINDOW, "vault_id", "rank", "count", "mean_s194", "stddev_s194", "disks"]
REPORT_SCHEMA = f"query int, window_days int, ts bigint, vault_id int, rank int, count bigint, mean_s194 double, stddev_s194 double, disks {DISKS_TYPE.simpleString()}"
PARTITION = pa.schema({"key": pa.string(), "state": pa.float64(), "reading_ms": pa.int64(), "failure_ms": pa.int64()})
STAGE = pa.schema({"stage": pa.string(), "rows": pa.int64(), "seconds": pa.float64()})
#: Batches after which a table of changes is written whole, so that readers never go further back.
WHOLE_EVERY = 50


def newest(spark: SparkSession, folder: str, keys: list[str], end: int) -> DataFrame:
    """The newest row of every key in a table of changes, from batches before ``end`` (at least one)."""
    whole = (end - 1) // WHOLE_EVERY * WHOLE_EVERY
    rows = spark.read.option("basePath", folder).parquet(*[batch_path(folder, i) for i in range(whole, end)])
    if whole:
        rows = spark.read.parquet(batch_path(f"{folder}-whole", whole)).withColumn("batch", F.lit(whole - 1)).unionByName(rows)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("v")).select(*keys, "v.*")


def write_changes(rows: DataFrame, folder: str, keys: list[str], batch_id: int) -> DataFrame:
    """Write the rows that a batch changed and read them back; now and then, first write all earlier ones together."""
    spark = rows.sparkSession
    if batch_id and batch_id % WHOLE_EVERY == 0:
        write_batch_table(newest(spark, folder, keys, batch_id), f"{folder}-whole", batch_id)
    return written(rows, folder, batch_id)


def written(rows: DataFrame, folder: str, batch_id: int) -> DataFrame:
    write_batch_table(rows, folder, batch_id)
    return rows.sparkSession.read.schema(rows.schema).parquet(batch_path(folder, batch_id))


def merged_stats(readings: DataFrame, earlier: DataFrame | None, windows) -> DataFrame:
    """Totals of every window and vault that ``readings`` reach, ``earlier`` ones included.

    ``total`` is the exact sum, or null once a value does not fit; ``spread`` is
    the sum of squared distances from the mean.  ``added`` counts the new rows.
    """
    keys = [*WINDOW, "vault_id"]
    exact = F.col("temperature").try_cast("decimal(38,10)")
    new = windowed(in_vault_range(readings), windows).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("added"),
        F.when(F.count(exact) == F.count(F.lit(1)), F.try_sum(exact)).alias("total"),
        F.avg("temperature").alias("mean"),
        (F.var_pop("temperature") * F.count(F.lit(1))).alias("spread"),
    )
    if earlier is None:
        return new.withColumn("count", F.col("added"))
    old = earlier.select(*keys, *[F.col(c).alias(f"_{c}") for c in ("count", "total", "mean", "spread")])
    n, before = F.col("added"), F.col("_count")
    apart = F.col("mean") - F.col("_mean")
    both = {
        "total": F.try_add("total", "_total").cast("decimal(38,10)"),
        "mean": F.col("_mean") + apart * n / (n + before),
        "spread": F.col("spread") + F.col("_spread") + apart * apart * n * before / (n + before),
    }
    seen = before.isNotNull()
    joined = new.join(old, keys, "left")
    return joined.select(*keys, "added", *[F.when(seen, c).otherwise(F.col(name)).alias(name) for name, c in both.items()], (n + F.coalesce(before, F.lit(0))).alias("count"))


def temperature_rows(stats: DataFrame) -> DataFrame:
    """Report rows of the temperature totals."""
    mean = F.coalesce(F.col("total").cast("double") / F.col("count"), F.col("mean"))
    deviation = F.when(F.col("count") > 1, F.sqrt(F.col("spread") / (F.col("count") - 1))).otherwise(0.0)
    return stats.select(
        F.lit(1).alias("query"), *WINDOW, "vault_id", F.lit(None).cast("int").alias("rank"), "count",
        round3(mean).alias("mean_s194"), round3(deviation).alias("stddev_s194"), F.lit(None).cast(DISKS_TYPE).alias("disks"), F.col("vault_id").alias("slot"),
    )


def merged_counts(events: DataFrame, earlier: DataFrame | None, windows) -> DataFrame:
    """Failures of every window and vault that ``events`` reach, ``earlier`` ones included; ``added`` counts the new."""
    keys = [*WINDOW, "vault_id"]
    new = failure_counts(windowed(events, windows), keys).withColumnRenamed("failures", "added")
    if earlier is None:
        return new.withColumn("failures", F.col("added"))
    old = earlier.select(*keys, F.col("failures").alias("_failures"))
    return new.join(old, keys, "left").select(*keys, "added", (F.col("added") + F.coalesce("_failures", F.lit(0))).alias("failures"))


def ranked_rows(counts: DataFrame, events: DataFrame, windows, k: int) -> DataFrame:
    """Report rows of the ``k`` vaults with most failures in each window of ``counts``; only their disks are gathered."""
    ranked = top_k(counts, WINDOW, k).select(*WINDOW, "vault_id", "rank")
    disks = disks_by_model(windowed(events, windows).join(ranked, [*WINDOW, "vault_id"]), [*WINDOW, "vault_id", "rank"])
    nothing = F.lit(None).cast("double")
    return disks.select(F.lit(2).alias("query"), *WINDOW, "vault_id", "rank", F.col("failures").alias("count"), nothing.alias("mean_s194"), nothing.alias("stddev_s194"), "disks", F.col("rank").alias("slot"))


class LiveReports:
    """The tables below ``out`` and the step that brings them up to date with a batch.

    A window is closed once the watermark passes its end.  Every partition has a
    watermark of its own, ``delay_days`` behind its latest event.  With
    ``close_by="slowest"`` the smallest counts, so that a partition that lags
    loses no row, however small the batches; ``partitions`` names those that have
    to be waited for even before their first row.  With ``"fastest"`` the largest
    counts, and only failures move that of the ranking.

    ``temperature`` and ``failures`` are the windows of the two reports, as
    (days, offset); with none, a report is left out.
    """

    def __init__(
        self, out: str, close_by: str = "slowest", partitions: tuple = (), delay_days: int = 1, k: int = TOP_K,
        temperature=TEMPERATURE_WINDOWS, failures=FAILURE_WINDOWS, lines: list[str] = FEED_LINES,
    ) -> None:
        if close_by not in ("slowest", "fastest"):
            raise ValueError(f"close_by must be 'slowest' or 'fastest', not {close_by!r}")
        self.out, self.close_by, self.partitions, self.delay_days, self.k = out.rstrip("/"), close_by, set(map(str, partitions)), delay_days, k
        self.temperature, self.failures, self.lines = temperature, failures, lines

    def table(self, name: str) -> str:
        return f"{self.out}/{name}"

    def watermarks(self, partitions: dict[str, dict]) -> dict[int, int | None]:
        """For each report, the time in epoch ms up to which windows are closed; None before there is one."""
        readings = [p["reading_ms"] for p in partitions.values()]
        failures = [p["failure_ms"] for p in partitions.values() if p["failure_ms"] is not None]
        if self.close_by == "slowest":
            found = [min(readings, default=None)] * 2 if self.partitions <= set(partitions) else [None, None]
        else:
            found = [max(readings, default=None), max(failures, default=None)]
        return {query: t if t is None else t - self.delay_days * DAY_MS for query, t in enumerate(found, 1)}

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Bring all tables up to date with one batch of feed records.

        A file or topic partition comes as one task however many records it
        holds, so they are dealt out before their lines are parsed.
        """
        tasks = max(batch.sparkSession.sparkContext.defaultParallelism, batch.rdd.getNumPartitions())
        self.update_lines(unpack_messages(batch.repartition(tasks, "partition", "offset")), batch_id)

    def update_files(self, batch: DataFrame, batch_id: int) -> None:
        """Bring all tables up to date with one batch of shard files, as rows of Spark's text source."""
        self.update_lines(body_lines(number_split_lines(batch)), batch_id)

    def update_lines(self, lines: DataFrame, batch_id: int) -> None:
        spark, began, seen = lines.sparkSession, time.monotonic(), Observation()
        parsed = parse_reports(lines.observe(seen, F.count(F.lit(1)).alias("rows")), self.lines).drop("is_event")
        parsed = written(parsed, self.table("parsed"), batch_id)
        known = {r.key: r.asDict() for r in spark.read.parquet(batch_path(self.table("partitions"), batch_id - 1)).collect()} if batch_id else {}
        before = self.watermarks(known)
        readings = self.imputed(parsed, known, batch_id)
        n_readings = self.note_partitions(readings, known, batch_id)
        changed = {}
        if self.temperature:
            changed[1] = self.changed_totals("stats", merged_stats, readings, self.temperature, batch_id)
        if self.failures:
            events = parsed.where("is_failure").drop("is_failure", "temperature").withColumn("seq", F.struct(*self.lines))
            events = written(events, self.table("failures"), batch_id)
            changed[2] = self.changed_totals("counts", merged_counts, events, self.failures, batch_id)
        counted = [("lines", seen.get["rows"]), ("readings", n_readings)]
        for query, totals in changed.items():
            late = totals.where(F.col("ts") <= before[query]).groupBy("window_days").agg(F.sum("added")).collect() if before[query] is not None else []
            counted += [(f"late_q{query}_{days}d", rows) for days, rows in late]
        if changed:
            counted += self.publish(changed, before, self.watermarks(known), batch_id)
        seconds = time.monotonic() - began
        self.write_small(spark, "progress", [{"stage": stage, "rows": n, "seconds": seconds} for stage, n in counted], STAGE, batch_id)

    def write_small(self, spark: SparkSession, name: str, rows: list[dict], schema: pa.Schema, batch_id: int) -> None:
        write_batch_table(spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1), self.table(name), batch_id)

    def imputed(self, parsed: DataFrame, known: dict[str, dict], batch_id: int) -> DataFrame:
        """The batch's readings; where only failures are reported, temperatures stay as they are."""
        key, *order = self.lines
        rows = parsed.drop("serial_number", "model")
        if self.failures and not self.temperature:
            return rows.withColumn("state", F.lit(0.0))
        states = {k: r["state"] for k, r in known.items()}
        return written(impute_running(rows, key, order, initial=states, state="state"), self.table("readings"), batch_id)

    def note_partitions(self, readings: DataFrame, known: dict[str, dict], batch_id: int) -> int:
        """Bring ``known``, one entry for each partition, up to date and write it; count the readings."""
        key, *order = self.lines
        t = F.unix_millis("event_time")
        reached = readings.groupBy(F.col(key).cast("string").alias("key")).agg(
            F.max_by("state", F.struct(*order)).alias("state"), F.max(t).alias("reading_ms"), F.max(F.when(F.col("is_failure"), t)).alias("failure_ms"), F.count(F.lit(1)).alias("rows")
        ).collect()
        for row in reached:
            old = known.get(row.key, {})
            latest = [max((t for t in (row[c], old.get(c)) if t is not None), default=None) for c in ("reading_ms", "failure_ms")]
            known[row.key] = dict(zip(PARTITION.names, (row.key, row.state, *latest)))
        self.write_small(readings.sparkSession, "partitions", list(known.values()), PARTITION, batch_id)
        return sum(row.rows for row in reached)

    def changed_totals(self, name: str, merge, rows: DataFrame, windows, batch_id: int) -> DataFrame:
        """Totals of the windows and vaults that ``rows`` reach."""
        keys = [*WINDOW, "vault_id"]
        earlier = newest(rows.sparkSession, self.table(name), keys, batch_id) if batch_id else None
        return write_changes(merge(rows, earlier, windows), self.table(name), keys, batch_id)

    def publish(self, changed: dict[int, DataFrame], before: dict, after: dict, batch_id: int) -> list[tuple[str, int]]:
        """Write the report rows that the batch changed and those that it closed; count both."""
        parts = []
        if 1 in changed:
            parts.append(temperature_rows(changed[1]))
        if 2 in changed:
            parts.append(self.rankings(changed[2], batch_id))
        spark, n_changed = parts[0].sparkSession, Observation()
        reports = reduce(DataFrame.unionByName, parts).observe(n_changed, F.count(F.lit(1)).alias("rows"))
        write_changes(reports, self.table("reports"), REPORT_KEYS, batch_id)
        closes = F.lit(False)
        for query, until in after.items():
            if until is not None:
                since = F.lit(True) if before[query] is None else F.col("ts") > before[query]
                closes = closes | ((F.col("query") == query) & (F.col("ts") <= until) & since)
        closed = newest(spark, self.table("reports"), REPORT_KEYS, batch_id + 1).where(closes).select(*REPORT_COLUMNS)
        closed = written(closed, self.table("closed"), batch_id)
        n_closed = closed.groupBy("query", "window_days").count().collect()
        for query, days, _ in n_closed:
            rows = closed.where((F.col("query") == query) & (F.col("window_days") == days))
            lines = q1_lines(rows) if query == 1 else q2_lines(rows.withColumnRenamed("count", "failures"))
            order, header = (["ts", "vault_id"], TEMPERATURE_HEADER) if query == 1 else (["ts"], None)
            write_batch_lines(lines, self.table(folder_name(query, days)), batch_id, order, header)
        return [("changed", n_changed.get["rows"]), ("closed", sum(row["count"] for row in n_closed))]

    def rankings(self, counts: DataFrame, batch_id: int) -> DataFrame:
        """The rankings of all windows in ``counts``; of earlier failures, only those near these windows are read."""
        spark, keys = counts.sparkSession, [*WINDOW, "vault_id"]
        rivals = newest(spark, self.table("counts"), keys, batch_id + 1).join(counts.select(*WINDOW).distinct(), WINDOW, "left_semi")
        first, last = counts.agg(F.min("ts"), F.max("ts")).first()
        longest = max(days for days, _ in self.failures) * DAY_MS
        near = F.unix_millis("event_time").between((first or 0) - longest, last or 0)
        failures = spark.read.parquet(*[batch_path(self.table("failures"), i) for i in range(batch_id + 1)]).where(near)
        return ranked_rows(rivals, failures, self.failures, self.k)

    def run(self, spark: SparkSession, source, max_per_trigger: int | None = None, trigger: dict | None = None):
        """Start the stream over a feed folder or topic, or over a folder of shard files.

        By default it stops once all input is used.  Run again with the same
        ``out``, it goes on where it stopped.
        """
        if self.lines == FILE_LINES:
            stream, update = stream_shard_text(spark, source, max_per_trigger), self.update_files
        else:
            stream, update = feed_records(spark, source, streaming=True, max_per_trigger=max_per_trigger), self.update
        writer = stream.writeStream.option("checkpointLocation", self.table("checkpoint")).foreachBatch(update)
        query = start(writer.trigger(**(trigger or {"availableNow": True})), spark)
        if not trigger:
            query.awaitTermination()
        return query

    def end(self, spark: SparkSession) -> int:
        """Number of batches that are finished: their progress is written last."""
        return batches_done(spark, self.table("progress"))

    def current(self, spark: SparkSession) -> DataFrame:
        """All report rows as they stand, open windows included."""
        end = self.end(spark)
        return newest(spark, self.table("reports"), REPORT_KEYS, end).select(*REPORT_COLUMNS) if end else spark.createDataFrame([], REPORT_SCHEMA)

    def closed(self, spark: SparkSession) -> DataFrame:
        """The report rows of closed windows, as they were when their window closed."""
        end = self.end(spark)
        return spark.read.parquet(*[batch_path(self.table("closed"), i) for i in range(end)]) if end else spark.createDataFrame([], REPORT_SCHEMA)

    def temperature_totals(self, spark: SparkSession) -> DataFrame:
        """Temperature statistics per vault since the start, added up from the shortest windows."""
        days = min(days for days, _ in self.temperature)
        windows = newest(spark, self.table("stats"), [*WINDOW, "vault_id"], self.end(spark)).where(F.col("window_days") == days)
        mean = F.sum(F.col("mean") * F.col("count")) / F.sum("count")
        middle = windows.groupBy("vault_id").agg(mean.alias("middle"))
        apart = F.col("mean") - F.col("middle")
        totals = windows.join(middle, "vault_id").groupBy("vault_id").agg(
            F.sum("count").alias("count"),
            F.when(F.count("total") == F.count(F.lit(1)), F.try_sum("total")).alias("total"),
            F.first("middle").alias("mean"),
            F.sum(F.col("spread") + F.col("count") * apart * apart).alias("spread"),
        )
        return temperature_rows(totals.select(F.lit(0).alias("window_days"), F.lit(0).alias("ts"), "*")).select("vault_id", "count", "mean_s194", "stddev_s194")

    def progress(self, spark: SparkSession) -> DataFrame:
        """Rows and rows per second of every stage and batch: batch, stage, rows, seconds, rows_per_sec."""
        return spark.read.parquet(self.table("progress")).select("batch", "stage", "rows", "seconds", (F.col("rows") / F.col("seconds")).alias("rows_per_sec"))


def stream_live_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six reports as they stand once the feed is drained, from one read of it."""
    reports = LiveReports(work_dir(spark, "live-reports"))
    reports.run(spark, table_path(tables_dir, "feed_messages"))
    return reports.current(spark)
