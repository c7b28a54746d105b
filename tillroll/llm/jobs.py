"""The corpus operations as jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (contamination, credentials, packing, private_data, repeated_text, similar_documents,
                          similar_lines, source_quality, target_resampling, token_totals, toxicity)
from tillroll.llm.tables import read_corpus_table
from tillroll.session import scratch_path


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain texts of the benchmark, and how much of them."""
    return contamination.contamination_report(read_corpus_table(spark, root, "documents"),
                                              read_corpus_table(spark, root, "benchmark"))


def document_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return credentials.credentials_report(read_corpus_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return source_quality.quality_report(read_corpus_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a classifier trained on the labels."""
    return toxicity.toxicity_report(read_corpus_table(spark, root, "documents"),
                                    read_corpus_table(spark, root, "labels"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into token sequences for training."""
    return packing.pack_documents(read_corpus_table(spark, root, "documents"))


def corpus_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of all documents per source and language, kept current over several batches.

    A tenth of the documents first arrives as drafts of half the text and is
    revised later; another tenth is withdrawn, in a batch that is committed
    twice, and then comes back.  The totals are those of the whole table.
    """
    log = scratch_path(spark, "token-log")
    documents = read_corpus_table(spark, root, "documents").select("source", "lang", "text", F.pmod(
        F.xxhash64("doc_id"), F.lit(10)).alias("share"))
    draft = F.expr("left(text, char_length(text) div 2)")
    first = documents.withColumn("text", F.when(F.col("share") == 0, draft).otherwise(F.col("text")))
    revised = documents.where("share = 0").select("source", "lang", "text", F.col("source").alias("old_source"),
                                                  F.col("lang").alias("old_lang"), draft.alias("old_text"))
    withdrawn = documents.where("share = 1")
    for batch_id, changes in (("initial load", {"inserted": first}), ("revisions", {"revised": revised}),
                              ("withdrawals", {"deleted": withdrawn}), ("withdrawals", {"deleted": withdrawn}),
                              ("returns", {"inserted": withdrawn})):
        token_totals.commit_changes(log, batch_id, token_totals.signed_rows(**changes), "word_bpe_49k")
    return token_totals.current_totals(spark, log)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document that repeat or nearly repeat an earlier line."""
    return similar_lines.line_report(read_corpus_table(spark, root, "documents"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents: three-word shingles, 90 percent in common."""
    return similar_documents.document_groups(read_corpus_table(spark, root, "documents"), words=3, percent=90)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return repeated_text.repeats_report(read_corpus_table(spark, root, "documents"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark texts."""
    return target_resampling.resampling_report(read_corpus_table(spark, root, "documents"),
                                               read_corpus_table(spark, root, "benchmark"))


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return private_data.private_data_report(read_corpus_table(spark, root, "documents"))
