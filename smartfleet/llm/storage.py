"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from smartfleet.session import checkpoint_root

import uuid


def shared_folder(df: DataFrame, name: str) -> str:
    """A path not used before below the shared folder of the DataFrame's session."""
    return f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files, so a lost executor costs only the
    tasks that ran on it, and nothing upstream runs twice.
    """
    path = shared_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
