"""A web archive that stores every payload once, under its digest.

``payloads`` holds each distinct payload by its SHA-256; ``records`` holds the
exact header block of every WARC record with the digest of its payload.  Joining
the two gives back the original records.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _digests(pages: DataFrame) -> DataFrame:
    """``pages`` with payload (binary), its SHA-256 and its SHA-1 in base 32."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = batch["payload"].to_pylist()
            strong = pa.array([hashlib.sha256(p).hexdigest() for p in payloads], pa.string())
            short = pa.array([base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, strong, short], [*batch.schema.names, "sha256", "sha1"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema)
    return pages.mapInArrow(digest, f"{fields}, sha256 string, sha1 string")


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) below ``folder``.

    Of the records with equal payloads, the one with the smallest page_id is a
    response and the others revisit it; rows that repeat that page_id are told
    apart by their url, and only the first is the response.  A null html is an
    empty payload, a null url an empty address.  Other columns are not kept.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = _digests(pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload")))
    hashed.groupBy("sha256", "sha1").agg(F.min("page_id").alias("owner"), F.any_value("payload").alias("payload")).write.parquet(f"{folder}/payloads")
    owners = pages.sparkSession.read.parquet(f"{folder}/payloads").select("sha256", "owner")
    copy = F.row_number().over(Window.partitionBy("page_id", "sha256").orderBy("url"))
    records = hashed.select("page_id", "url", "sha256", "sha1", F.length("payload").alias("length")).withColumn("copy", copy).join(owners, "sha256")
    response = F.col("page_id").eqNullSafe(F.col("owner")) & (F.col("copy") == 1)
    name = lambda page, copy: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), copy.cast("string"), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    headers = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(response, "response").otherwise("revisit")),
        line("WARC-Record-ID", name(F.col("page_id"), F.col("copy"))),
        line("WARC-Date", F.lit(captured_at)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(response, "").otherwise(line("WARC-Refers-To", name(F.col("owner"), F.lit(1)))),
        line("Content-Length", F.col("length").cast("string")),
        F.lit("\r\n"),
    )
    records.select("page_id", headers.alias("headers"), "sha256").write.parquet(f"{folder}/records")


def header(headers: Column, key: str) -> Column:
    """Value of one header line, null where the record has none."""
    return F.nullif(F.regexp_extract(headers, rf"\n{key}: ([^\r\n]*)", 1), F.lit(""))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of every record, with size and digest computed anew from its stored payload.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest
    and intact: whether the stored bytes still have the digests they are filed
    under.
    """
    stored = spark.read.parquet(f"{folder}/payloads").select("payload", F.col("sha256").alias("key"))
    checked = _digests(stored).select("key", (F.col("key") == F.col("sha256")).alias("_same"), "sha1", F.length("payload").cast("long").alias("payload_bytes"))
    records = spark.read.parquet(f"{folder}/records").join(checked, F.col("sha256") == F.col("key"))
    value = lambda key: header(F.col("headers"), key)
    return records.select(
        "page_id",
        value("WARC-Target-URI").alias("url"),
        value("WARC-Type").alias("record_type"),
        F.regexp_extract(value("WARC-Refers-To"), r"<urn:page:(-?\d+):", 1).try_cast("long").alias("refers_to"),
        "payload_bytes",
        F.col("sha1").alias("payload_digest"),
        (F.col("_same") & (value("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), F.col("sha1")))).alias("intact"),
    )


def original_records(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, record): every record as one block of bytes, headers and payload."""
    payloads = spark.read.parquet(f"{folder}/payloads").select("sha256", "payload")
    record = F.concat(F.col("headers").cast("binary"), F.col("payload"), F.lit("\r\n\r\n").cast("binary"))
    return spark.read.parquet(f"{folder}/records").join(payloads, "sha256").select("page_id", record.alias("record"))
