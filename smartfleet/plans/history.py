"""The fleet's history table, and the typed reports turned back into shard files."""

from __future__ import annotations

import os
import shutil
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from smartfleet.functions.columns import epoch_ms
from smartfleet.operators.disk_history import finite
from smartfleet.operators.parsing import scan_telemetry, validate_lines, with_fields
from smartfleet.plans.feed import feed_source
from smartfleet.schema import PROFILED_COLUMNS
from smartfleet.session import work_dir
from smartfleet.sources.feed import feed_records, unpack_messages
from smartfleet.sources.shard_files import read_shard_files, strip_cr
from smartfleet.sources.tables import drive_days, partitions_for, report_lines

# Where a line came from and when, in the order in which deliveries count.
ORIGIN = ["delivered_at", "from_feed", "file_name", "partition", "position", "line_index"]


def delivered_lines(files: DataFrame, records: DataFrame) -> DataFrame:
    """Lines of shard files and feed records with their origin; end-of-replay records are left out."""
    from_files = files.where(F.col("line_no") > 1).select(
        F.col("modified_at").alias("delivered_at"),
        F.lit(False).alias("from_feed"),
        "file_name",
        F.lit(None).cast("int").alias("partition"),
        F.col("line_no").cast("long").alias("position"),
        F.lit(0).alias("line_index"),
        strip_cr("line").alias("line"),
    )
    packed = records.where(F.col("value").cast("string").endswith("\n"))
    from_feed = unpack_messages(packed, keep=["timestamp"]).select(
        F.col("timestamp").alias("delivered_at"),
        F.lit(True).alias("from_feed"),
        F.lit(None).cast("string").alias("file_name"),
        "partition",
        F.col("offset").alias("position"),
        "line_index",
        "line",
    )
    return from_files.where(F.col("line") != "").unionByName(from_feed)


def build_disk_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One report per disk and UTC day, from the line delivered first by shard file or feed.

    Writes ``history``, partitioned by day, and ``invalid_lines`` with each
    line's origin and the first check it failed; returns the history.
    """
    out = out_dir or work_dir(spark, "disk-history")
    lines = delivered_lines(report_lines(spark, tables_dir), feed_records(spark, feed_source(tables_dir)))
    validate_lines(lines, ORIGIN).where("reason is not null").write.mode("overwrite").parquet(f"{out}/invalid_lines")

    reports = scan_telemetry(lines, ORIGIN).where("failure is not null")
    values = ["event_time", "model", "failure", "vault_id", *PROFILED_COLUMNS]
    first = (
        reports.groupBy("serial_number", F.to_date("event_time").alias("day"))
        .agg(F.min_by(F.struct(*values, "from_feed"), F.struct(*ORIGIN)).alias("r"))
        .select(
            "serial_number",
            "day",
            "r.event_time",
            "r.model",
            (F.col("r.failure") == 1).alias("failure"),
            "r.vault_id",
            *[f"r.{c}" for c in PROFILED_COLUMNS],
            F.when(F.col("r.from_feed"), "feed").otherwise("files").alias("source"),
        )
    )
    # Rows of a day come together, so a day is a few large files; a large day is split.
    first.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{out}/history")
    return spark.read.schema(first.schema).parquet(f"{out}/history").select(*first.columns)


REPLAY_SHARDS = 3
#: Lines of shard files that one task sorts and writes, some 50 MB.
LINES_PER_TASK = 200_000


def _shard_file(shard: Column) -> Column:
    return F.concat(F.lit("reports-cluster"), shard.cast("string"), F.lit(".csv"))


def number_text(name: str) -> Column:
    """Shortest text of a finite double that reads back to it, such as ``66090.0`` or ``1.5452484E8``; else empty.

    Some Java versions print a few values with more digits than needed; texts
    that long are looked for again with fewer.  Whole numbers below 2^53 are
    printed exactly, and no shorter text reads back to them.
    """
    value = finite(name)
    text = value.cast("string")
    whole = (F.abs(value) < F.lit(2.0**53)) & (value == F.rint(value))
    printed = F.transform(F.sequence(F.lit(1), F.lit(15)), lambda d: F.call_function("format_string", F.concat(F.lit("%."), d.cast("string"), F.lit("E")), value))
    shortest = F.get(F.filter(printed, lambda t: t.cast("double") == value), F.lit(0))
    scientific = F.regexp_replace(shortest, "E(-?)[+]?0*", "E$1")
    plain = F.regexp_replace(shortest.cast("decimal(38,20)").cast("string"), "([.][0-9]+?)0+$", "$1")
    return F.coalesce(F.when(~whole & (F.length(text) >= 16), F.when(text.contains("E"), scientific).otherwise(plain)), text, F.lit(""))


def export_replay_shards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed reports as CSV lines of three shard files, in delivery order.

    Writes the files side by side in ``shards``, each with a header line, and
    ``rejected`` (reports whose serial number or model would break a line);
    returns the lines with their numbers, the header being line 1.
    """
    out = out_dir or work_dir(spark, "replay-shards")
    days = drive_days(spark, tables_dir)
    breaks = F.coalesce(F.col("serial_number").rlike("[,\n\r]"), F.lit(False)) | F.coalesce(F.col("model").rlike("[,\n\r]"), F.lit(False))
    counted = Observation()
    days.observe(counted, F.count(F.lit(1)).alias("reports")).where(breaks).write.mode("overwrite").parquet(f"{out}/rejected")

    names = ["event_time", "serial_number", "model", "failure", "vault_id"]
    text = [epoch_ms("event_time").cast("string"), *[F.col(c).cast("string") for c in names[1:]]]
    fields = [*[F.coalesce(c, F.lit("")) for c in text], *[number_text(c) for c in PROFILED_COLUMNS]]
    body = days.where(~breaks).select(
        _shard_file(F.pmod("shard", F.lit(REPLAY_SHARDS))).alias("file_name"), "seq", F.concat_ws(",", *fields).alias("line")
    )
    headers = spark.range(REPLAY_SHARDS).select(
        _shard_file(F.col("id")).alias("file_name"), F.lit(None).cast("long").alias("seq"), F.lit(",".join([*names, *PROFILED_COLUMNS])).alias("line")
    )
    numbered, ranges = number_lines(headers.unionByName(body), f"{out}/ordered", counted.get["reports"] + REPLAY_SHARDS)
    write_flat_files(numbered, f"{out}/shards", ranges)
    return numbered.where("line_no > 1").drop("range")


def write_flat_files(lines: DataFrame, folder: str, ranges: int | None = None) -> None:
    """Write ``lines`` (file_name, line_no, line) as one text file each in ``folder``.

    Lines that :func:`number_lines` has put in ``ranges`` keep these; others are
    counted and sampled to find ranges.

    Tasks write ranges of lines as parts, which are then joined: on a file system
    that can do so by its own means, on a local or mounted one by tasks that each
    copy a part to its place in the file.  Other stores have no way to join parts,
    so there one task writes a file, from a sort that spills to disk.
    """
    spark = lines.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path(folder))
    mounted = files.getUri().getScheme() == "file"
    if not mounted and not files.hasPathCapability(path(folder), "fs.capability.paths.concat"):
        dealt = lines.repartition("file_name")
    elif ranges:
        dealt = lines.repartitionById(ranges, "range").drop("range")
    else:
        dealt = lines.repartitionByRange(partitions_for(lines, LINES_PER_TASK), "file_name", "line_no")
    parts = f"{folder}-parts-{uuid.uuid4().hex[:12]}"
    dealt.sortWithinPartitions("file_name", "line_no").select("file_name", "line").write.partitionBy("file_name").text(parts)

    copies = []
    for group in files.listStatus(path(parts)):
        if not group.isDirectory():
            continue
        target = path(f"{folder}/{group.getPath().getName().removeprefix('file_name=')}")
        if files.exists(target):
            raise FileExistsError(str(target))
        found = [part for part in files.listStatus(group.getPath()) if part.getPath().getName().startswith("part-")]
        # A part's name begins with the number of its range.
        found.sort(key=lambda part: (int(part.getPath().getName().split("-")[1]), part.getPath().getName()))
        first, *rest = [part.getPath() for part in found]
        if rest and mounted:
            start = 0
            for part in found:
                copies.append((part.getPath().toUri().getPath(), target.toUri().getPath(), start))
                start += part.getLen()
            continue
        if rest:
            others = spark._sc._gateway.new_array(path, len(rest))
            for i, part in enumerate(rest):
                others[i] = part
            files.concat(first, others)
        if not files.rename(first, target):
            raise FileExistsError(str(target))
    if copies:
        spark.sparkContext.parallelize(copies, len(copies)).foreach(_copy_part)
        for part, _, _ in copies:
            files.delete(path(part), False)


def _copy_part(copy: tuple[str, str, int]) -> None:
    """Copy a file to its place in another, which other tasks may be writing too."""
    source, target, start = copy
    with open(source, "rb") as part, open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as whole:
        whole.seek(start)
        shutil.copyfileobj(part, whole, 1 << 20)


def typed_replay_lines(lines: DataFrame) -> DataFrame:
    """Typed reports of numbered shard lines as the export writes them; empty fields are null."""
    field = lambda i: F.nullif(F.get("_fields", F.lit(i)), F.lit(""))
    return with_fields(lines.where("line_no > 1")).select(
        "file_name",
        "line_no",
        F.timestamp_millis(field(0).cast("long")).alias("event_time"),
        F.get("_fields", F.lit(1)).alias("serial_number"),
        field(2).alias("model"),
        field(3).cast("int").alias("failure"),
        field(4).cast("int").alias("vault_id"),
        *[field(i).cast("double").alias(name) for i, name in enumerate(PROFILED_COLUMNS, 5)],
    )


def restore_replay_shards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed reports as three shard files, and load these back into a table of typed reports.

    The files are read in splits; every line keeps its number in its file.
    """
    out = out_dir or work_dir(spark, "restored-shards")
    export_replay_shards(spark, tables_dir, out)
    restored = typed_replay_lines(read_shard_files(spark, f"{out}/shards", flat=True))
    restored.write.mode("overwrite").parquet(f"{out}/restored")
    return spark.read.schema(restored.schema).parquet(f"{out}/restored")


def number_lines(lines: DataFrame, table: str, rows: int) -> tuple[DataFrame, int]:
    """Number each file's lines from 1 by ``seq``, nulls first, without gathering a file in one task.

    The ``rows`` lines are sorted in ranges and written to ``table`` with their place in
    the range; a line's number adds what earlier ranges hold of its file.  Returns
    the lines (file_name, range, line_no, line) and the number of ranges.
    """
    spark, place = lines.sparkSession, F.monotonically_increasing_id()
    (
        lines.repartitionByRange(partitions_for(lines, LINES_PER_TASK, rows), "file_name", "seq")
        .sortWithinPartitions("file_name", "seq")
        .select("file_name", "line", F.shiftright(place, 33).cast("int").alias("range"), place.alias("_place"))
        .write.mode("overwrite")
        .parquet(table)
    )
    placed = spark.read.parquet(table)
    found = placed.groupBy("file_name", "range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # Kept, since each use of the numbered lines would count all of them again.
    found.select("file_name", "range", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")).write.mode("overwrite").parquet(f"{table}-ranges")
    starts = spark.read.parquet(f"{table}-ranges")
    # One row per range and file: small whatever the number of lines.
    numbered = placed.join(F.broadcast(starts), ["file_name", "range"]).select(
        "file_name", "range", (F.col("_before") + F.col("_place") - F.col("_first") + 1).alias("line_no"), "line"
    )
    return numbered, starts.agg(F.max("range")).first()[0] + 1
