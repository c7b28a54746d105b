"""Turn raw documents into packed training sequences.

Five steps, each a function of (spark, docs, folder of tables): drop
documents of poor quality, drop lines that repeat earlier ones, keep one of
each group of near copies, drop documents that contain benchmark texts, and
pack what is left.  Every step's result is written before the next one reads
it, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import contamination, packing, similar_documents, similar_lines, source_quality
from tillroll.llm.tables import drop_tables, owned_tables, read_corpus_table
from tillroll.session import scratch_path


#: Intermediate tables of the step before.
_earlier: list[str] = []


def _step(function: Callable) -> Callable:
    """A step that first removes what the step before it stored, since that one's result is written by now."""
    @wraps(function)
    def run_step(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        drop_tables(spark, _earlier)
        with owned_tables(_earlier):
            return function(spark, docs, sf_dir)
    return run_step


@_step
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their source."""
    return source_quality.keep_good(docs)


@_step
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that match an earlier one; ``n_chars`` follows the text."""
    kept = similar_lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else kept


@_step
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group that shares most five-word shingles."""
    return similar_documents.keep_first_of_groups(docs)


@_step
def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't contain texts of the ``benchmark`` table."""
    return contamination.drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


@_step
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in token sequences of fixed length."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark texts", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the ``documents`` table under ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        step(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
