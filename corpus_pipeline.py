"""Prepare a training corpus from the ``documents`` table, stage by stage.

Every stage is written as Parquet and read again before the next one starts, so
a failed run can be followed up from its last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.llm.curriculum import plan_curriculum
from smartfleet.llm.decontamination import find_benchmark_passages
from smartfleet.llm.pseudonyms import pseudonymize
from smartfleet.llm.quality_rules import fit_quality_model, score_quality
from smartfleet.llm.queries import pseudonym_key
from smartfleet.llm.rows import rows_again, texts_with_rows
from smartfleet.llm.similar_documents import drop_similar_documents
from smartfleet.llm.storage import written
from smartfleet.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    model = fit_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return rows_again(score_quality(texts_with_rows(docs), model).where("kept"), docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group that shares four fifths of its runs of five words."""
    return drop_similar_documents(docs, percent=80, width=5)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that benchmark passages contaminate."""
    found = find_benchmark_passages(texts_with_rows(docs), read_table(spark, tables_dir, "benchmark"))
    return rows_again(found.where("not contaminated"), docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data, and count n_chars anew."""
    hidden = rows_again(pseudonymize(texts_with_rows(docs), pseudonym_key(spark)), docs.columns)
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its share of the mixture and its training positions, in training order."""
    return plan_curriculum(docs)


STAGES = [
    ("quality rules", keep_good),
    ("similar documents", keep_one_of_similar),
    ("benchmark contamination", drop_contaminated),
    ("pseudonyms", hide_personal_data),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of ``tables_dir`` after all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
