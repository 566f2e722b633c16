"""The two reports, built from any source once it is parsed.

* Temperature report: readings (key, order, event_time, vault_id,
  temperature) are imputed per key in order, cut to the vault range and
  aggregated per window length, window and vault.
* Failure ranking: failure events (seq, event_time, vault_id, model,
  serial_number) are counted per window length, window and vault with their
  failed disks by model, and the top k vaults of each window are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smartfleet.operators.failures import disks_by_model, failure_counts, ranking_rows, top_k, windowed
from smartfleet.operators.impute import impute_running
from smartfleet.operators.stats import in_vault_range, running_stats, temperature_stats_all
from smartfleet.schema import FAILURE_WINDOWS, TEMPERATURE_WINDOWS, TOP_K, VAULT_HI, VAULT_LO

Q1_COLUMNS = ["window_days", "ts", "vault_id", "count", "mean_s194", "stddev_s194"]
Q2_COLUMNS = ["window_days", "ts", "rank", "vault_id", "failures", "disks"]


def imputed_readings(readings: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Readings of every vault with missing temperatures filled per key in order."""
    cols = [key, *[c for c in order if c != key], "event_time", "vault_id", "temperature"]
    return impute_running(readings.select(*cols), key, order)


def temperature_report(
    readings: DataFrame,
    key: str,
    order: list[str],
    windows=TEMPERATURE_WINDOWS,
    impute: bool = True,
    label: str = "end",
    vaults: tuple[int, int] = (VAULT_LO, VAULT_HI),
) -> DataFrame:
    """Temperature statistics for each window length, window and vault in range.

    With ``impute=False`` missing readings are dropped instead of filled.
    The vault filter runs after imputation, because readings of every vault
    move the running estimate.  ``label="start"`` labels windows by their start;
    ``vaults`` is the inclusive vault range reported.
    """
    if impute:
        filled = imputed_readings(readings, key, order)
    else:
        filled = readings.where(F.col("temperature").isNotNull())
    return temperature_stats_all(in_vault_range(filled, *vaults), windows, label).select(*Q1_COLUMNS)


def temperature_totals(
    readings: DataFrame, key: str, order: list[str], vaults: tuple[int, int] = (VAULT_LO, VAULT_HI)
) -> DataFrame:
    """Statistics per vault in range since the start of the data (imputed)."""
    filled = imputed_readings(readings, key, order)
    return running_stats(in_vault_range(filled, *vaults)).select(
        "vault_id", "count", "mean_s194", "stddev_s194"
    )


def _ranked_with_disks(events: DataFrame, window: list[str], k: int) -> DataFrame:
    """Count failures first and collect the disks of the k vaults kept only."""
    vault = [*window, "vault_id"]
    top = top_k(failure_counts(events, vault), window, k).select(*vault, "rank")
    return disks_by_model(events.join(top, vault), [*vault, "rank"])


def failure_ranking(events: DataFrame, windows=FAILURE_WINDOWS, k: int = TOP_K) -> DataFrame:
    """Top-k vaults by failures for each window length and window, with failed disks."""
    tagged = windowed(events.select("seq", "event_time", "vault_id", "model", "serial_number"), windows)
    return _ranked_with_disks(tagged, ["window_days", "ts"], k).select(*Q2_COLUMNS)


def failure_ranking_total(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k vaults by failures over all events, with failed disks."""
    return _ranked_with_disks(events.select("seq", "vault_id", "model", "serial_number"), [], k).select("rank", "vault_id", "failures", "disks")


def ranking_lines(ranked: DataFrame) -> DataFrame:
    """One row per window length and window with the ranked vaults in order."""
    return ranking_rows(ranked, ["window_days", "ts"])
