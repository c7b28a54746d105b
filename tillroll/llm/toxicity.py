"""Score documents for toxic language.

A linear classifier over character n-grams.  Each n-gram is scaled by the
log-ratio of its naive Bayes probabilities in toxic and other documents, so
telling n-grams start with a large say, and logistic regression fits the
weights of the scaled features.  Scoring is one pass over the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import WORD_BYTES, annotate
from tillroll.llm.tables import stored
from tillroll.llm.word_hashes import BUCKET_BITS as BITS
from tillroll.llm.word_hashes import bucket_counts

#: Sizes of n-grams over the text as written, where case and marks count, and
#: over its lower-case words.
WRITTEN_SIZE, WORD_SIZE = 4, 6
#: Training takes at most this many labelled documents of each class.
TRAINING_ROWS_PER_CLASS = 2000
#: N-grams count only if their log-ratio differs from zero by so many standard errors.
STANDARD_ERRORS = 3.0


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    intercept: float

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability of toxicity for each text."""
        doc, gram = ngrams(texts)
        sums = np.bincount(doc, self.weights[gram], len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def ngrams(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text as (text number, hash bucket).

    Short ones keep case and marks, so shouting shows; long ones are taken
    from lower-case words.  A missing or empty text has none.
    """
    padded = [b" " + text + b" " if text else b"" for text in texts]
    written = b"".join(padded)
    doc = np.repeat(np.arange(len(texts), dtype=np.int64), [len(p) for p in padded])
    keys = []
    for size, source in ((WRITTEN_SIZE, written), (WORD_SIZE, written.translate(WORD_BYTES))):
        data = np.frombuffer(source, np.uint8).astype(np.uint64)
        if len(data) < size:
            continue
        count = len(data) - size + 1
        gram = np.full(count, size, np.uint64)
        for i in range(size):
            gram = (gram << np.uint64(8)) | data[i:i + count]
        gram = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
        whole = doc[:count] == doc[size - 1:]
        keys.append((doc[:count][whole] << BITS) | gram[whole].astype(np.int64))
    keys = np.sort(np.concatenate(keys)) if keys else np.empty(0, np.int64)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys >> BITS, keys & ((1 << BITS) - 1)


def telling_ratios(with_toxic: np.ndarray, without: np.ndarray, positive: int, negative: int) -> np.ndarray:
    """Log-ratio of every bucket's share in ``positive`` toxic and ``negative`` other documents.

    The first two arrays say in how many documents of each class a bucket
    occurs.  Ratios within the noise of such counts are 0.
    """
    with_toxic, without = with_toxic + 1.0, without + 1.0
    ratio = np.log((with_toxic / (positive + 2)) / (without / (negative + 2)))
    ratio[np.abs(ratio) < STANDARD_ERRORS * np.sqrt(1 / with_toxic + 1 / without)] = 0
    return ratio


def fit(doc: np.ndarray, gram: np.ndarray, toxic: np.ndarray, ratio: np.ndarray, share: float,
        rounds: int = 80, penalty: float = 1.0) -> Model:
    """Fit on (document number, bucket) pairs of telling buckets and one label per document.

    There must be labels of both kinds.  ``share`` is the share of toxic
    documents among all labelled ones; the intercept is moved to it from the
    sample's own.
    """
    positive = float(toxic.sum())
    scale = ratio[gram]
    weights, bias = np.zeros(1 << BITS), 0.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        margin = np.bincount(doc, weights[gram] * scale, len(toxic)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) / len(toxic)
        slope = np.bincount(gram, error[doc] * scale, 1 << BITS) + penalty * weights / len(toxic)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope * slope
        weights -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
        bias -= error.sum()
    return Model((weights * ratio).astype(np.float32),
                 float(bias + _log_odds(share) - np.log(positive / (len(toxic) - positive))))


def _log_odds(share: float) -> float:
    return float(np.log((share + 1e-6) / (1 - share + 1e-6)))


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS_PER_CLASS) -> Model:
    """Fit the classifier on labelled documents (``labels``: doc_id, toxic).

    At most ``rows_per_class`` documents of each class are read, chosen by a
    hash of their id.  Rows without a label are ignored.  With labels of one
    kind only, every text gets the share of toxic ones as its score.

    N-grams are counted where the texts are; only those that tell the classes
    apart, a small part, are gathered for the fit.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    counts = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = None
    for value in counts:
        part = known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        chosen = part if chosen is None else chosen.unionAll(part)
    if chosen is None:
        return Model(np.zeros(1 << BITS, np.float32), 0.0)
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"),
                   "training-texts")
    rows = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
    if not rows:
        return Model(np.zeros(1 << BITS, np.float32), 0.0)
    share = counts.get(1, 0) / sum(counts.values())
    if not rows.get(1) or not rows.get(0):
        return Model(np.zeros(1 << BITS, np.float32), _log_odds(share))
    with_toxic, without = (bucket_counts(texts.where(F.col("toxic") == value), _gram_hashes) for value in (1, 0))
    ratio = telling_ratios(with_toxic, without, rows[1], rows[0])
    telling = docs.sparkSession.sparkContext.broadcast(ratio != 0)

    def grams_of(part):
        found = (ngrams([text])[1] for text in part.to_pylist())
        return [{"grams": grams[telling.value[grams]].astype(np.int32).tobytes()} for grams in found]

    schema = T.StructType([T.StructField("grams", T.BinaryType())])
    sample = annotate(texts, schema, grams_of).select("document.toxic", "result.grams").collect()
    grams = [np.frombuffer(row.grams, np.int32) for row in sample]
    return fit(np.repeat(np.arange(len(grams)), [len(g) for g in grams]), np.concatenate(grams),
               np.array([row.toxic for row in sample], np.float32), ratio, share)


def _gram_hashes(texts: list[bytes | None]) -> np.ndarray:
    return ngrams(texts)[1].astype(np.uint64) << np.uint64(64 - BITS)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``document`` and ``result.score``, the probability of toxicity."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(texts):
        return [{"score": s} for s in shared.value.score(texts.to_pylist()).tolist()]

    return annotate(docs, T.StructType([T.StructField("score", T.DoubleType())]), scores)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and prediction per document, with a fifth of the ids held out.

    Documents whose ``crc32`` of the id is divisible by five never train the
    classifier, so their labels measure it.
    """
    def held_out(doc_id):
        return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0

    model = train(docs, labels.where(~held_out("doc_id")))
    return score_documents(docs.select("doc_id", "text"), model).select(
        "document.doc_id", held_out("document.doc_id").alias("held_out"), "result.score",
        (F.col("result.score") >= 0.5).cast("int").alias("predicted"))
