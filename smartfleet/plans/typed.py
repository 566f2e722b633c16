"""Report jobs over the typed daily reports (``drive_days``).

``seq`` is the delivery order and ``shard`` the delivery shard; rows equal in
``seq`` are identical copies and all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.operators.failures import disks_by_model, failure_counts as count_failures, top_k, windowed
from smartfleet.operators.impute import impute_running
from smartfleet.operators.stats import in_vault_range, temperature_stats as stats_1d
from smartfleet.plans.reports import (
    failure_ranking,
    failure_ranking_total,
    ranking_lines,
    temperature_report,
    temperature_totals,
)
from smartfleet.schema import FAILURE_WINDOWS, TEMPERATURE_WINDOWS, TOP_K
from smartfleet.sources.tables import drive_days, typed_failures, typed_readings

DAILY = ((1, 0),)
IMPUTED_COLUMNS = ["seq", "shard", "serial_number", "event_time", "vault_id", "temperature", "imputed"]


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_readings(drive_days(spark, tables_dir))


def _failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_failures(drive_days(spark, tables_dir)).select(
        "seq", "event_time", "vault_id", "model", "serial_number"
    )


def temperature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics per vault 1000-1020, missing readings dropped (no imputation)."""
    readings = in_vault_range(_readings(spark, tables_dir)).where(F.col("temperature").isNotNull())
    return stats_1d(readings.select("event_time", "vault_id", "temperature"), 1, 0)


def impute_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with missing temperatures filled per delivery shard in seq order."""
    readings = _readings(spark, tables_dir).select(*IMPUTED_COLUMNS[:-1])
    return impute_running(readings, "shard", ["seq"]).select(*IMPUTED_COLUMNS)


def impute_temperature_per_disk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading filled by a running estimate kept per disk (serial_number) in seq order."""
    readings = _readings(spark, tables_dir).select(*IMPUTED_COLUMNS[:-1])
    return impute_running(readings, "serial_number", ["seq"]).select(*IMPUTED_COLUMNS)


def q1_all_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed temperature statistics for 1-, 3- and 23-day windows in one result."""
    return temperature_report(_readings(spark, tables_dir), "shard", ["seq"], TEMPERATURE_WINDOWS)


def q1_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed temperature statistics per vault over the whole span."""
    return temperature_totals(_readings(spark, tables_dir), "shard", ["seq"])


def failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rows per day and vault, every vault."""
    tagged = windowed(_failures(spark, tables_dir), DAILY)
    return count_failures(tagged, ["ts", "vault_id"]).select("ts", "vault_id", "failures")


def failed_disks_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and vault, failed serials grouped by model (code-point order)."""
    tagged = windowed(_failures(spark, tables_dir), DAILY)
    return disks_by_model(tagged, ["ts", "vault_id"]).select("ts", "vault_id", "disks")


def top_failing_vaults(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k vaults with most failures per day, ties broken by vault id."""
    tagged = windowed(_failures(spark, tables_dir), DAILY)
    per_vault = count_failures(tagged, ["ts", "vault_id"])
    return top_k(per_vault, ["ts"], k).select("ts", "rank", "vault_id", "failures")


def ranking_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's top-ten ranking collapsed into one row, vaults in rank order."""
    ranked = failure_ranking(_failures(spark, tables_dir), DAILY)
    return ranking_lines(ranked).select("ts", "ranking")


def q2_all_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-ten rankings for 1-, 3- and 23-day windows in one result."""
    return failure_ranking(_failures(spark, tables_dir), FAILURE_WINDOWS)


def q2_running_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-ten ranking over the whole span."""
    return failure_ranking_total(_failures(spark, tables_dir))
