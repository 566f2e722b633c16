"""Fleet analytics over the typed daily reports: inventory, health and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smartfleet.functions.columns import present_temperature
from smartfleet.operators.failures import windowed
from smartfleet.operators.parsing import reading_time
from smartfleet.operators.quality import arrival_lag, first_delivered, prior_max_time, repeated_reports, resent_records
from smartfleet.operators.stats import with_window
from smartfleet.schema import DAY_MS, FAILURE_WINDOWS, PROFILED_COLUMNS, TEMPERATURE_WINDOWS
from smartfleet.session import work_dir
from smartfleet.sources.feed import feed_records, unpack_messages
from smartfleet.sources.tables import drive_days, table_path



def vault_model_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct disks of each model per vault and their share of the vault's disks."""
    days = drive_days(spark, tables_dir).where(F.col("vault_id").isNotNull())
    pairs = days.select("vault_id", "model", "serial_number").distinct()
    per_model = pairs.groupBy("vault_id", "model").agg(F.count("serial_number").alias("disks"))
    per_vault = (
        pairs.select("vault_id", "serial_number").distinct().groupBy("vault_id").agg(F.count("serial_number").alias("_all"))
    )
    return per_model.join(per_vault, "vault_id").select(
        "vault_id", "model", "disks", (F.col("disks") / F.col("_all")).alias("share")
    )


def vault_temperature_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Daily p50, p90 and p99 of present temperatures per vault (approximate, mergeable sketch).

    With ``accuracy`` a the rank error is at most n / a; the default keeps it
    far inside 1% of n while the sketch stays a fixed size per group.
    """
    days = drive_days(spark, tables_dir).where(F.col("vault_id").isNotNull())
    readings = with_window(days.select("event_time", "vault_id", present_temperature("temperature").alias("t")).where(F.col("t").isNotNull()), 1, 0)
    q = F.percentile_approx("t", [0.5, 0.9, 0.99], accuracy)
    return readings.groupBy("ts", "vault_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "ts", "vault_id", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_distinct_drives(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Reports and an HyperLogLog++ estimate of distinct disks per vault and day."""
    days = with_window(drive_days(spark, tables_dir).where(F.col("vault_id").isNotNull()), 1, 0)
    return days.groupBy("ts", "vault_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct("serial_number", rsd).cast("double").alias("disks_estimate"),
    )


def vault_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vault and UTC day: reports, distinct disks, failures, missing temperatures, mean temperature."""
    days = drive_days(spark, tables_dir).where(F.col("vault_id").isNotNull())
    t = present_temperature("temperature")
    return days.groupBy("vault_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("serial_number").alias("disks"),
        F.count(F.when(F.col("failure") == 1, 1)).alias("failures"),
        F.count(F.when(t.isNull(), 1)).alias("temp_missing"),
        F.avg(t).alias("mean_temperature"),
    )


def model_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualized failure rate per model: failed disks / disk-days * 365 * 100."""
    days = drive_days(spark, tables_dir)
    disk_days = days.select("model", "serial_number", "event_time").distinct().groupBy("model").agg(
        F.count(F.lit(1)).alias("drive_days")
    )
    failed = (
        days.where(F.col("failure") == 1)
        .select("model", "serial_number")
        .distinct()
        .groupBy("model")
        .agg(F.count(F.lit(1)).alias("failed_disks"))
    )
    joined = disk_days.join(failed, disk_days["model"].eqNullSafe(failed["model"]), "left").select(
        disk_days["model"], "drive_days", F.coalesce("failed_disks", F.lit(0)).alias("failed_disks")
    )
    return joined.withColumn("afr_percent", F.col("failed_disks") / F.col("drive_days") * 365 * 100)


def distinct_failed_disks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure events against distinct failed disks per window length, window and vault."""
    days = drive_days(spark, tables_dir).where((F.col("failure") == 1) & F.col("vault_id").isNotNull())
    tagged = windowed(days.select("event_time", "vault_id", "serial_number"), FAILURE_WINDOWS)
    return tagged.groupBy("window_days", "ts", "vault_id").agg(
        F.count(F.lit(1)).alias("failure_events"),
        F.count_distinct("serial_number").alias("failed_disks"),
    )


def missing_temperature_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of reports without a usable temperature per model and UTC day."""
    days = drive_days(spark, tables_dir)
    return (
        days.groupBy("model", F.to_date("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("reports"), F.count(F.when(present_temperature("temperature").isNull(), 1)).alias("missing"))
        .withColumn("missing_share", F.col("missing") / F.col("reports"))
    )


def duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disks reported more than once for one report time, with whether the copies are identical."""
    return repeated_reports(drive_days(spark, tables_dir))


def dedupe_drive_days(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return drive_days with one row per disk and report time (first delivered)."""
    out = out_dir or work_dir(spark, "dedupe")
    first_delivered(drive_days(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/drive_days")
    return spark.read.parquet(f"{out}/drive_days")


def drive_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per disk: first and last report, days reported, failure and vaults seen."""
    days = drive_days(spark, tables_dir)
    failed_at = F.when(F.col("failure") == 1, F.col("event_time"))
    return days.groupBy("serial_number").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count_distinct("event_time").alias("days_reported"),
        F.coalesce(F.bool_or(F.col("failure") == 1), F.lit(False)).alias("failed"),
        F.min(failed_at).alias("first_failure"),
        F.count_distinct("vault_id").alias("vaults"),
    )


def model_temperature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of present temperatures per model."""
    days = drive_days(spark, tables_dir).select("model", present_temperature("temperature").alias("t")).where(F.col("t").isNotNull())
    return days.groupBy("model").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("t").alias("mean_temperature"),
        F.stddev_samp("t").alias("stddev_temperature"),
        F.min("t").alias("min_temperature"),
        F.max("t").alias("max_temperature"),
    )


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per delivery shard and days of lateness, to choose a watermark delay."""
    return arrival_lag(drive_days(spark, tables_dir))


def counter_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and raw counter: rows, filled, zeros, min and max (NaN counts as null).

    All counters are aggregated in one pass over the table; only the small
    per-model result is unpivoted into one row per counter.
    """
    days = drive_days(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in PROFILED_COLUMNS:
        v = F.when(~F.isnan(c), F.col(c))
        aggs += [
            F.count(v).alias(f"{c}__filled"),
            F.count(F.when(v == 0, 1)).alias(f"{c}__zeros"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = days.groupBy("model").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("counter"),
                F.col(f"{c}__filled").alias("filled"),
                F.col(f"{c}__zeros").alias("zeros"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
            )
            for c in PROFILED_COLUMNS
        ]
    )
    return wide.select("model", "rows", F.explode(entries).alias("e")).select(
        "model", "e.counter", "rows", "e.filled", "e.zeros", "e.min_value", "e.max_value"
    )


def duplicate_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records re-sent by the producer, with the offset of the first copy."""
    return resent_records(feed_records(spark, table_path(tables_dir, "feed_messages")))


def feed_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed partition: records, empty and re-sent records, lines, readings and time ranges."""
    records = feed_records(spark, table_path(tables_dir, "feed_messages"))
    per_record = records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.octet_length("value") == 0, 1)).alias("empty_records"),
        F.min("timestamp").alias("first_sent"),
        F.max("timestamp").alias("last_sent"),
    )
    resent = resent_records(records).groupBy("partition").agg(F.count(F.lit(1)).alias("resent_records"))
    # One pass over the lines counts lines and readings together.
    line_stats = reading_time(unpack_messages(records), ["partition"]).groupBy("partition").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("event_time").alias("readings"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    return (
        per_record.join(resent, "partition", "left")
        .join(line_stats, "partition", "left")
        .select(
            "partition",
            "records",
            "empty_records",
            F.coalesce("resent_records", F.lit(0)).alias("resent_records"),
            F.coalesce("lines", F.lit(0)).alias("lines"),
            F.coalesce("readings", F.lit(0)).alias("readings"),
            "first_event",
            "last_event",
            "first_sent",
            "last_sent",
        )
    )


def watermark_losses(spark: SparkSession, tables_dir: str, delay_days: int = 1) -> DataFrame:
    """Readings per vault and window length that a watermark would drop, given delivery order.

    ``seq`` is the global delivery order.  A streaming report whose watermark
    trails the largest event time seen by ``delay_days`` drops a reading when
    the rows delivered before it have already moved the watermark to its
    window's end.  This takes the finest micro-batching (the watermark moves
    after every row), so it counts the most rows such a stream can lose;
    coarser batches lose fewer.  Readings of every vault move the watermark.
    Output: window_days, vault_id, readings, lost, lost_share.
    """
    days = drive_days(spark, tables_dir).where(F.col("vault_id").isNotNull())
    per_seq = days.groupBy("seq", "vault_id").agg(
        F.max(F.unix_millis("event_time")).alias("t"), F.count(F.lit(1)).alias("copies")
    )
    prior = prior_max_time(per_seq.withColumn("_all", F.lit(0)), ["_all"]).drop("_all")
    spec = F.array(*[F.struct(F.lit(w).alias("w"), F.lit(o).alias("o")) for w, o in TEMPERATURE_WINDOWS])
    tagged = prior.select("vault_id", "t", "copies", "prior_max", F.explode(spec).alias("_win"))
    day = ((F.col("t") - F.pmod("t", F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("long") - F.col("_win.o")
    end = ((day - F.pmod(day, F.col("_win.w"))) + F.col("_win.o") + F.col("_win.w")) * F.lit(DAY_MS)
    lost = F.col("prior_max").isNotNull() & (F.col("prior_max") - F.lit(delay_days * DAY_MS) >= end)
    return (
        tagged.groupBy(F.col("_win.w").cast("int").alias("window_days"), "vault_id")
        .agg(
            F.sum("copies").cast("long").alias("readings"),
            F.sum(F.when(lost, F.col("copies")).otherwise(0)).cast("long").alias("lost"),
        )
        .withColumn("lost_share", F.col("lost") / F.col("readings"))
    )


def distinct_disk_ranking(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top-k vaults per window by distinct failed disks, a disk failing twice counted once.

    The failure ranking counts failure rows, so a disk that reports its
    failure on two days weighs twice; this ranking counts disks.  Ranked by
    failed_disks descending, then vault_id; windows as in the failure ranking.
    """
    per_vault = distinct_failed_disks(spark, tables_dir)
    w = Window.partitionBy("window_days", "ts").orderBy(F.col("failed_disks").desc(), F.col("vault_id").asc())
    ranked = per_vault.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("window_days", "ts", "rank", "vault_id", "failed_disks", "failure_events")
