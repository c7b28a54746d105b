"""Token counts per source, language and tokenizer, kept current by changes.

Counts are never recomputed over the whole corpus.  A batch of changes
(inserted, deleted and revised documents) becomes a few signed rows, which
are appended to a log; totals are the sums over the log.  A batch that is
committed again, after a failure or by mistake, counts once.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import text_slices
from tillroll.llm.word_tokens import WordEncoder, tokenizer_json

KEYS = ["source", "lang", "tokenizer_version"]
LOG_SCHEMA = ("source string, lang string, tokenizer_version string, documents long, tokens long, "
              "batch_id string, attempt string")


def count_tokens(rows: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``rows`` (source, lang, sign, text) with ``tokens`` in place of the text.

    A missing or empty text has no tokens.
    """
    definition = rows.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))

    def count(batches):
        import pyarrow as pa
        encoder = WordEncoder.shared(definition.value)
        for batch in batches:
            for start, end in text_slices(batch.column(3)):
                part = batch.slice(start, end - start)
                _, tokens = encoder.encode(part.column(3))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(tokens, pa.int64())],
                                                 names=["source", "lang", "sign", "tokens"])

    texts = rows.select(F.col("source").cast("string"), F.col("lang").cast("string"), F.col("sign").cast("int"),
                        F.col("text").cast("string"))
    return texts.mapInArrow(count, "source string, lang string, sign int, tokens long")


def signed_rows(inserted: DataFrame | None = None, deleted: DataFrame | None = None,
                revised: DataFrame | None = None) -> DataFrame:
    """One row per text to add (sign 1) or to take away (sign -1).

    ``revised`` holds documents before and after: ``old_source``,
    ``old_lang``, ``old_text`` beside ``source``, ``lang``, ``text``.
    """
    parts = []
    for rows, sign, prefix in ((inserted, 1, ""), (deleted, -1, ""), (revised, -1, "old_"), (revised, 1, "")):
        if rows is not None:
            parts.append(rows.select(F.col(f"{prefix}source").alias("source"), F.col(f"{prefix}lang").alias("lang"),
                                     F.lit(sign).alias("sign"), F.col(f"{prefix}text").alias("text")))
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionAll(part)
    return changes


def commit_changes(log: str, batch_id: str, changes: DataFrame, tokenizer_version: str,
                   tokenizer_path: str | None = None) -> None:
    """Append the signed totals of one batch to ``log``.

    The few rows are written as one file, so a batch is there whole or not at
    all.  A batch id names its content: repeated commits are ignored by
    :func:`current_totals`.
    """
    sums = count_tokens(changes, tokenizer_path).groupBy("source", "lang").agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    sums.select("source", "lang", F.lit(tokenizer_version).alias("tokenizer_version"), "documents", "tokens",
                F.lit(batch_id).alias("batch_id"), F.lit(f"{time.time_ns():020d}-{uuid.uuid4().hex}").alias("attempt")
                ).coalesce(1).write.mode("append").parquet(log)


def current_totals(spark: SparkSession, log: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version.

    Of each batch only the first commit counts.  Groups whose documents have
    all been deleted are left out; a missing source or language is a group.
    """
    rows = spark.read.schema(LOG_SCHEMA).parquet(log)
    first = F.min("attempt").over(Window.partitionBy("batch_id"))
    totals = rows.withColumn("first", first).where("attempt = first").groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents != 0 or tokens != 0")
