"""Report sinks: one folder per report and window length (``Q<n>-W-<days>``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smartfleet.functions.text import q1_line, q2_line
from smartfleet.operators.failures import ranking_rows
from smartfleet.schema import TEMPERATURE_HEADER


def folder_name(query: int, days: int) -> str:
    return f"Q{query}-W-{days}"


def q1_lines(stats: DataFrame) -> DataFrame:
    """Temperature report lines: window_days, ts, vault_id, line."""
    return stats.select(
        "window_days",
        "ts",
        "vault_id",
        q1_line("ts", "vault_id", "count", "mean_s194", "stddev_s194").alias("line"),
    )


def q2_lines(ranked: DataFrame) -> DataFrame:
    """Ranking report lines, one per window: window_days, ts, line."""
    rows = ranking_rows(ranked, ["window_days", "ts"])
    return rows.select("window_days", "ts", q2_line("ts", "ranking").alias("line"))


def write_lines(lines: DataFrame, path: str, sort_cols: list[str], header: str | None = None) -> None:
    """Write report lines in order as one text file, with an optional header line.

    Report outputs are small (one row per window and vault or per window), so
    one ordered file per folder is cheap and readable.
    """
    body = lines.select(F.lit(1).alias("_part"), *sort_cols, "line")
    if header is not None:
        spark = lines.sparkSession
        head = spark.range(1).select(
            F.lit(0).alias("_part"), *[F.lit(None).alias(c) for c in sort_cols], F.lit(header).alias("line")
        )
        body = head.unionByName(body, allowMissingColumns=False)
    # One partition sorted in place: no sampling pass for a global sort.
    ordered = body.coalesce(1).sortWithinPartitions("_part", *sort_cols)
    ordered.select("line").write.mode("overwrite").text(path)


def write_q1_folders(stats: DataFrame, out_dir: str, days_list) -> list[str]:
    """Write the temperature report, one folder per window length, each with a header."""
    lines = q1_lines(stats)
    paths = []
    for days in days_list:
        path = f"{out_dir.rstrip('/')}/{folder_name(1, days)}"
        write_lines(lines.where(F.col("window_days") == days), path, ["ts", "vault_id"], TEMPERATURE_HEADER)
        paths.append(path)
    return paths


def write_q2_folders(ranked: DataFrame, out_dir: str, days_list) -> list[str]:
    """Write the ranking, one folder per window length, one line per window, no header."""
    lines = q2_lines(ranked)
    paths = []
    for days in days_list:
        path = f"{out_dir.rstrip('/')}/{folder_name(2, days)}"
        write_lines(lines.where(F.col("window_days") == days), path, ["ts"])
        paths.append(path)
    return paths
