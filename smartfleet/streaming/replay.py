"""Forwarding shard files into the feed as they arrive.

Messages are always full: the lines that do not fill one wait for those of later
files, over batches and restarts, until the replay is ended.  Each micro-batch
leaves two small tables, in a folder of its own, so a batch that runs again
replaces what it wrote:

* ``packed``: its full messages, and for every shard at most one that still waits for lines
* ``totals``: lines forwarded so far per shard, which give the next line its place
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smartfleet.operators.packing import MESSAGE_LINES, as_feed_records, pack_positioned
from smartfleet.session import work_dir
from smartfleet.sources.feed import KafkaFeed, feed_records
from smartfleet.sources.kafka_sink import publish
from smartfleet.sources.shard_files import body_lines, number_split_lines, shard_of, split_sizes, stream_shard_text
from smartfleet.streaming.sinks import batch_path, batches_done, write_batch_table
from smartfleet.streaming.start import start

MESSAGE = "shard string, batch long, lines int, value string"


def placed_lines(lines: DataFrame, files: DataFrame, totals: DataFrame) -> DataFrame:
    """Each line's place in its shard, after the lines of earlier batches (``totals``) and files: shard, line, pos."""
    earlier = Window.partitionBy("shard").orderBy("modified_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce("total", F.lit(0)) + F.coalesce(F.sum("n").over(earlier), F.lit(0))
    starts = files.join(totals, "shard", "left").select("file_name", first.alias("first"))
    # One row per file is sent to all tasks; left to Spark, it would be the lines of every small batch.
    return lines.join(F.broadcast(starts), "file_name").select("shard", "line", (F.col("first") + F.col("line_no") - 2).alias("pos"))


class ShardReplay:
    """The tables below ``out`` and the step that forwards a batch of files to ``target``.

    ``target`` is a topic or a folder (default: ``out``/feed).  The lines of a
    shard keep the order of modification time, file name and line number, and any
    split of the files into batches in that order gives the same messages.
    """

    def __init__(self, out: str, target: KafkaFeed | str | None = None, size: int = MESSAGE_LINES) -> None:
        self.out, self.size = out.rstrip("/"), size
        self.target = target or f"{self.out}/feed"

    def table(self, name: str) -> str:
        return f"{self.out}/{name}"

    def before(self, spark: SparkSession, name: str, schema: str, batch_id: int) -> DataFrame:
        """What the batch before ``batch_id`` left in a table."""
        return spark.read.schema(schema).parquet(batch_path(self.table(name), batch_id - 1)) if batch_id else spark.createDataFrame([], schema)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Forward one batch of shard files, given as rows of Spark's text source."""
        spark = batch.sparkSession
        again = batches_done(spark, self.table("packed")) > batch_id
        # A few rows, kept since they number the lines and place the files: the text is read once for them and once for the messages.
        sizes = split_sizes(batch).persist()
        lines = body_lines(number_split_lines(batch, sizes=sizes))
        files = sizes.groupBy(shard_of("file_name").alias("shard"), "file_name").agg(F.max("modified_at").alias("modified_at"), (F.sum("_lines") - 1).alias("n"))
        totals = self.before(spark, "totals", "shard string, total long", batch_id)
        placed = placed_lines(lines, files, totals)

        waiting = self.before(spark, "packed", MESSAGE, batch_id).where(F.col("lines") < self.size)
        waiting = waiting.select("shard", "batch", F.col("lines").alias("_lines"), F.col("value").alias("_value"))
        packed = pack_positioned(placed, self.size).join(waiting, ["shard", "batch"], "full").select(
            "shard",
            "batch",
            (F.coalesce("_lines", F.lit(0)) + F.coalesce("lines", F.lit(0))).alias("lines"),
            F.concat(F.coalesce("_value", F.lit("")), F.coalesce("value", F.lit(""))).alias("value"),
        )
        try:
            write_batch_table(packed, self.table("packed"), batch_id)
        finally:
            sizes.unpersist()
        messages = self.before(spark, "packed", MESSAGE, batch_id + 1)
        # The last message of a shard ends with the last of its lines.
        ends = messages.select("shard", (F.col("batch") * self.size + F.col("lines")).alias("total"))
        so_far = totals.unionByName(ends).groupBy("shard").agg(F.max("total").alias("total"))
        write_batch_table(so_far, self.table("totals"), batch_id)
        self.send(messages.where(F.col("lines") == self.size), batch_id, again)

    def send(self, messages: DataFrame, batch_id: int, again: bool) -> None:
        """Publish messages; a batch that runs ``again`` leaves out those that the topic has already."""
        records = as_feed_records(messages)
        if isinstance(self.target, KafkaFeed):
            if again:
                records = records.join(feed_records(messages.sparkSession, self.target).select("key"), "key", "left_anti")
            publish(records, self.target)
        else:
            publish(records, batch_path(self.target, batch_id))

    def run(self, spark: SparkSession, root: str, max_files_per_trigger: int | None = None, trigger: dict | None = None):
        """Forward the files below ``root``; run again with the same ``out``, it goes on where it stopped."""
        if batches_done(spark, self.table("rest")):
            raise ValueError(f"the replay in {self.out} has ended: its last messages were sent short")
        stream = stream_shard_text(spark, root, max_files_per_trigger)
        writer = stream.writeStream.option("checkpointLocation", self.table("checkpoint")).foreachBatch(self.update)
        query = start(writer.trigger(**(trigger or {"availableNow": True})), spark)
        if not trigger:
            query.awaitTermination()
        return query

    def end(self, spark: SparkSession) -> None:
        """Send the lines that still wait as short messages.  No files can follow."""
        last, again = batches_done(spark, self.table("packed")), batches_done(spark, self.table("rest")) > 0
        write_batch_table(self.before(spark, "packed", MESSAGE, last).where(F.col("lines") < self.size), self.table("rest"), last)
        self.send(self.before(spark, "rest", MESSAGE, last + 1), last, again)

    def messages(self, spark: SparkSession) -> DataFrame:
        """All messages sent so far: shard, batch (their number in the shard), lines, value."""
        parts = [spark.createDataFrame([], MESSAGE)]
        if n := batches_done(spark, self.table("packed")):
            parts.append(spark.read.schema(MESSAGE).parquet(*[batch_path(self.table("packed"), i) for i in range(n)]).where(F.col("lines") == self.size))
            if batches_done(spark, self.table("rest")):
                parts.append(self.before(spark, "rest", MESSAGE, n + 1))
        return parts[0] if len(parts) == 1 else parts[1] if len(parts) == 2 else parts[1].unionByName(parts[2])


def replay_arriving_files(spark: SparkSession, root: str, out_dir: str | None = None, target: KafkaFeed | str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Forward all shard files below ``root`` into the feed, end the replay and return its messages."""
    replay = ShardReplay(out_dir or work_dir(spark, "stream-replay"), target)
    replay.run(spark, root, max_files_per_trigger)
    replay.end(spark)
    return replay.messages(spark)
