"""DuckDB SQL stating the expected result of the queries that SQL can state.

Each ``sql/*.sql`` file is one query over views named after the tables
(``drive_days``, ``report_lines``, ``feed_messages``); tests run it next to
the Spark job and compare the rows.  Queries whose output depends on
streaming, approximation or side effects beyond a fixed result have none.
"""

from __future__ import annotations

from importlib import resources

# Query name -> file under sql/ holding the SQL that states its result.
ORACLE_FILES = {
    "temperature_stats": "daily_vault_temperature_without_imputation.sql",
    "impute_temperature_per_disk": "disk_imputed_readings.sql",
    "q1_running_totals": "imputed_vault_temperature_totals.sql",
    "failure_counts": "daily_vault_failures.sql",
    "failed_disks_by_model": "daily_failed_disks_by_model.sql",
    "top_failing_vaults": "daily_top_failing_vaults.sql",
    "ranking_rows": "daily_ranking_rows.sql",
    "q2_all_windows": "failure_rankings_by_window.sql",
    "q2_running_ranking": "failure_ranking_since_start.sql",
    "silent_disks": "disk_silences.sql",
    "failure_outbreaks": "vault_failure_outbreaks.sql",
    "vault_model_mix": "vault_model_inventory.sql",
    "vault_daily_summary": "vault_daily_health.sql",
    "model_failure_rate": "model_annualized_failure_rate.sql",
    "distinct_failed_disks": "failure_events_and_disks_by_window.sql",
    "missing_temperature_rate": "model_daily_missing_temperature.sql",
    "duplicate_reports": "repeated_disk_reports.sql",
    "dedupe_drive_days": "first_delivered_reports.sql",
    "drive_lifetime": "disk_lifetimes.sql",
    "model_temperature_profile": "model_temperature_summary.sql",
    "arrival_lateness": "shard_arrival_lag.sql",
    "counter_profile": "model_counter_profile.sql",
    "watermark_losses": "watermark_losses_by_vault.sql",
    "distinct_disk_ranking": "distinct_disk_rankings_by_window.sql",
    "duplicate_feed_records": "resent_feed_records.sql",
    "feed_partition_summary": "feed_partition_health.sql",
    "failure_warning_counters": "counter_rises_before_failures.sql",
    "model_survival_curves": "model_survival_by_age.sql",
    "stream_error_counter_alerts": "new_counter_highs.sql",
}


def sql_text(file_name: str) -> str:
    return resources.files("smartfleet.plans").joinpath("sql", file_name).read_text(encoding="utf-8")


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {name: sql_text(f) for name, f in ORACLE_FILES.items()}
