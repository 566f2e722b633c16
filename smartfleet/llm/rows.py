"""Carry a table's own columns through an operator without any clash of names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def texts_with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as text and ``_row``, a struct of all other columns."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"], F.lit(0).alias("_")).alias("_row"))


def rows_again(result: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that ``texts_with_rows`` packed, with the text as it is now."""
    return result.select(*[F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in columns])
