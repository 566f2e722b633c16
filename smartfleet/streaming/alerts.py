"""Alerts from the feed when an error counter of a disk reaches a new high.

The highest value seen of each counter is kept per feed partition and disk in
the stream's checkpoint.  A record sent again holds no new high, so it raises no
second alert, and neither a restart nor another split into micro-batches changes
the alerts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from smartfleet.operators.parsing import scan_telemetry
from smartfleet.session import work_dir
from smartfleet.sources.tables import table_path
from smartfleet.streaming.jobs import append_table, feed_stream_lines
from smartfleet.streaming.live import FEED_LINES

ERROR_COUNTERS = ("c09", "c22", "c23", "c28", "c29")

_ALERTS = (
    "partition int, offset long, line_index int, counter string, serial_number string, "
    "event_ms long, vault_id int, previous double, value double"
)
_HIGHS = ", ".join(f"{c} double" for c in ERROR_COUNTERS)


def new_highs(key, batches, state):
    """Alerts of one disk's new reports; its reports of one micro-batch are few."""
    reports = pd.concat(list(batches)).sort_values(FEED_LINES[1:])
    highs = list(state.get) if state.exists else [0.0] * len(ERROR_COUNTERS)
    for i, counter in enumerate(ERROR_COUNTERS):
        values = reports[counter].fillna(-np.inf).to_numpy()
        seen = np.maximum.accumulate(np.append(highs[i], values))
        above = values > seen[:-1]
        highs[i] = float(seen[-1])
        if above.any():
            alerts = reports.loc[above, [*FEED_LINES, "serial_number", "event_ms", "vault_id"]]
            alerts.insert(3, "counter", counter)
            yield alerts.assign(previous=seen[:-1][above], value=values[above])
    state.update(tuple(highs))


def counter_alerts(lines: DataFrame) -> DataFrame:
    """Streaming feed lines to alerts: the line, counter, disk, high before and new value."""
    reports = scan_telemetry(lines, FEED_LINES).where(F.col("failure").isNotNull() & (F.greatest(*ERROR_COUNTERS) > 0))
    # Times travel as milliseconds: pandas timestamps end in 2262.
    rows = reports.select(*FEED_LINES, "serial_number", F.unix_millis("event_time").alias("event_ms"), "vault_id", *ERROR_COUNTERS)
    alerts = rows.groupBy("partition", "serial_number").applyInPandasWithState(
        new_highs, _ALERTS, _HIGHS, "append", GroupStateTimeout.NoTimeout
    )
    return alerts.select(
        *FEED_LINES, "counter", "serial_number", F.timestamp_millis("event_ms").alias("event_time"), "vault_id", "previous", "value"
    )


def run_counter_alerts(spark: SparkSession, source, table: str, checkpoint: str, max_per_trigger: int | None = None):
    """Append the alerts of what the feed holds to ``table``, each once; run again to go on."""
    return append_table(counter_alerts(feed_stream_lines(spark, source, max_per_trigger)), table, checkpoint)


def stream_error_counter_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every new high of a disk's error counters, as the feed streams in."""
    out = work_dir(spark, "counter-alerts")
    run_counter_alerts(spark, table_path(tables_dir, "feed_messages"), f"{out}/alerts", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/alerts")
