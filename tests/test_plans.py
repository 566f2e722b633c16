"""Physical plans: filters and pruning reach the scan, Python only where the recurrence needs it."""

from __future__ import annotations

import contextlib
import io

from smartfleet.plans import fleet, typed


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_statistics_prune_columns_and_push_filters(spark, data_root):
    plan = _plan(typed.temperature_stats(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(vault_id), GreaterThanOrEqual(vault_id,1000), LessThanOrEqual(vault_id,1020)" in plan
    assert "ReadSchema: struct<event_time:timestamp,vault_id:int,temperature:double>" in plan
    assert "Python" not in plan and "MapInPandas" not in plan


def test_ranking_limits_per_task_before_the_shuffle(spark, data_root):
    plan = _plan(typed.q2_all_windows(spark, f"{data_root}/sf0.01"))
    assert plan.count("+- WindowGroupLimit (") == 2
    assert "EqualTo(failure,1)" in plan
    assert "Python" not in plan and "MapInPandas" not in plan


def test_fleet_queries_stay_in_the_jvm(spark, data_root):
    tables = f"{data_root}/sf0.01"
    for job in (fleet.vault_daily_summary, fleet.model_failure_rate, fleet.counter_profile, fleet.duplicate_reports):
        plan = _plan(job(spark, tables))
        assert "Python" not in plan and "MapInPandas" not in plan, job.__name__
