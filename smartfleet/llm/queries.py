"""Corpus jobs over the tables of one folder, with production parameters.

Each job takes ``(spark, tables_dir)`` and reports one row per document, page
or conversation; digests stand for texts, so that results stay small.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.llm.chat_trees import as_reply_chains, format_conversations, loss_text, parsed_turns
from smartfleet.llm.curriculum import plan_curriculum, word_count
from smartfleet.llm.decontamination import find_benchmark_passages
from smartfleet.llm.main_text import extract_main_text
from smartfleet.llm.piece_encoding import decode_pieces, encode_pieces
from smartfleet.llm.passage_attention import fit_attention_model, score_by_attention
from smartfleet.llm.pseudonyms import pseudonymize
from smartfleet.llm.quality_rules import fit_quality_model, score_quality
from smartfleet.llm.repeated_passages import remove_repeats
from smartfleet.llm.similar_documents import similar_components
from smartfleet.llm.storage import shared_folder, written
from smartfleet.llm.text_frames import fill_in_middle, frame_digests
from smartfleet.llm.web_archive import read_records, write_archive
from smartfleet.sources.tables import read_table


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret key of the pseudonyms, from the setting ``smartfleet.pseudonyms.key``.

    Without the setting a public value is used, which is good for trials only.
    """
    return spark.conf.get("smartfleet.pseudonyms.key", "not a secret: for trials").encode()


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics, calibrated quality and verdict of every document."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return score_quality(docs.select("doc_id", "text"), fit_quality_model(docs, labels)).drop("text")


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with format-preserving pseudonyms in place of personal data."""
    return pseudonymize(read_table(spark, tables_dir, "documents").select("doc_id", "text"), pseudonym_key(spark))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document, and its positions in the training curriculum."""
    docs = read_table(spark, tables_dir, "documents")
    return plan_curriculum(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")), size=F.col("words")).drop("words")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in every document, and whether they contaminate it."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by attention over its passages; a fifth of the ids is held out of training."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = score_by_attention(docs.select("doc_id", "text"), fit_attention_model(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its formatted form."""
    chats = written(format_conversations(as_reply_chains(conversations)), "formatted-conversations")
    turns = F.transform(parsed_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    chats = chats.withColumn("_turns", turns).withColumn("_loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    return chats.select(
        F.col("tree_id").alias("conv_id"),
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("_turns", ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to a content-addressed archive and report the records read back from it."""
    pages = read_table(spark, tables_dir, "pages")
    folder = shared_folder(pages, "web-archive")
    write_archive(pages, folder)
    return read_records(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of nearly equal documents that every document belongs to."""
    return similar_components(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere too."""
    left = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut and rearranged for fill-in-middle training, read back from its frames."""
    found = frame_digests(fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text")))
    return found.withColumnRenamed("n_units", "n")


def piece_ids(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them.

    ``model_path`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model_path)
    digested = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), "ids")
    return decode_pieces(digested, model_path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
