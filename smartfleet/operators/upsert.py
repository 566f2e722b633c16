"""Latest state per disk, merged batch by batch.

The state row of a disk is its report with the greatest (event_time, seq)
plus ``ever_failed``.  Folding a batch into the state is ``max_by`` and
``bool_or`` over the union of the two, which is associative, commutative and
idempotent: any split of the reports into batches, in any order, merged any
number of times, yields the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE_COLUMNS = ["serial_number", "last_seen", "seq", "model", "vault_id", "failure", "temperature", "ever_failed"]


def as_state(reports: DataFrame) -> DataFrame:
    """Reports (drive_days columns) in the state's shape, one row per report."""
    return reports.select(
        "serial_number",
        F.col("event_time").alias("last_seen"),
        "seq",
        "model",
        "vault_id",
        "failure",
        "temperature",
        F.coalesce(F.col("failure") == 1, F.lit(False)).alias("ever_failed"),
    )


def fold(state_rows: DataFrame) -> DataFrame:
    """One row per serial_number: the winning row and whether any row failed."""
    payload = F.struct("last_seen", "seq", "model", "vault_id", "failure", "temperature")
    folded = state_rows.groupBy("serial_number").agg(
        F.max_by(payload, F.struct("last_seen", "seq")).alias("_w"),
        F.bool_or("ever_failed").alias("ever_failed"),
    )
    return folded.select(
        "serial_number",
        *[F.col(f"_w.{c}").alias(c) for c in ["last_seen", "seq", "model", "vault_id", "failure", "temperature"]],
        "ever_failed",
    )


def merge(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold a batch of reports into the state table."""
    incoming = as_state(batch)
    return fold(incoming if state is None else state.select(*STATE_COLUMNS).unionByName(incoming))
