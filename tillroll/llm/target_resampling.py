"""Draw documents that resemble a target corpus.

A document's word n-grams fall into hash buckets.  How much more frequent a
bucket is in the target than in the documents is its gain; a document's weight
is the mean gain of its n-grams.  Adding a reproducible random number (of the
Gumbel distribution) to every weight and taking the highest sums draws
documents without replacement, with odds that follow the weights.

N-grams are counted and scored slice by slice: a slice's n-grams are interned
in a hash table held in arrays, so each different one is put into its bucket
only once however often it occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import WORD_BYTES, text_slices
from tillroll.llm.tables import stored

#: Texts are interned in slices of about this many bytes.
SLICE_BYTES = 4 << 20
#: N-grams of fewer bytes are hashed and compared many at a time.
SHORT = 32

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _rotated(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))


def _lanes(data: bytes, kind: str) -> np.ndarray:
    """The integer that starts at each byte; ``data`` must end in 8 spare bytes."""
    return np.ndarray((len(data) - 7,), kind, data, 0, (1,))


def short_hashes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """xxhash64 of stretches of ``data`` that are all shorter than 32 bytes."""
    eights, fours, ones = _lanes(data, "<u8"), _lanes(data, "<u4"), np.frombuffer(data, np.uint8)
    found = sizes.astype(np.uint64) + _P5
    at = starts.copy()
    for lane in range(3):
        some = np.flatnonzero(sizes >= 8 * (lane + 1))
        if not len(some):
            break
        part = _rotated(eights[at[some]] * _P2, 31) * _P1
        found[some] = _rotated(found[some] ^ part, 27) * _P1 + _P4
        at[some] += 8
    some = np.flatnonzero(sizes & 4)
    found[some] = _rotated(found[some] ^ fours[at[some]].astype(np.uint64) * _P1, 23) * _P2 + _P3
    at[some] += 4
    for byte in range(3):
        some = np.flatnonzero((sizes & 3) > byte)
        found[some] = _rotated(found[some] ^ ones[at[some]].astype(np.uint64) * _P5, 11) * _P1
        at[some] += 1
    found = (found ^ (found >> np.uint64(33))) * _P2
    found = (found ^ (found >> np.uint64(29))) * _P3
    return found ^ (found >> np.uint64(32))


def _same_bytes(data: bytes, lanes: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the stretches from ``a`` and from ``b``, of equal sizes, hold the same bytes."""
    same = np.ones(len(a), bool)
    for lane in range(SHORT // 8):
        some = np.flatnonzero((sizes > 8 * lane) & (sizes < SHORT))
        if not len(some):
            break
        spare = np.maximum(8 * (lane + 1) - sizes[some], 0).astype(np.uint64) * np.uint64(8)
        same[some] &= (lanes[a[some] + 8 * lane] ^ lanes[b[some] + 8 * lane]) << spare == 0
    for i in np.flatnonzero(sizes >= SHORT):
        same[i] = data[a[i]:a[i] + sizes[i]] == data[b[i]:b[i] + sizes[i]]
    return same


def _intern(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every stretch of ``data``, equal ones in the same, and which stretch holds each slot (or -1).

    Open addressing: a stretch takes the first slot from its hash on that is
    free or holds its like, which a comparison of the bytes confirms.
    """
    sizes = ends - starts
    if len(sizes) and sizes.max() < SHORT:
        keys = short_hashes(data, starts, sizes)
    else:
        keys, short = np.empty(len(starts), np.uint64), sizes < SHORT
        keys[short] = short_hashes(data, starts[short], sizes[short])
        for i in np.flatnonzero(~short):
            keys[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]])
    size = 1 << max(4, int(1.5 * len(starts)).bit_length())
    holders = np.full(size, -1, np.int32)
    lanes = _lanes(data, "<u8")
    slots = np.empty(len(starts), np.int32)
    waiting = np.arange(len(starts), dtype=np.int32)
    at = (keys & np.uint64(size - 1)).astype(np.int32)
    while len(waiting):
        free = np.flatnonzero(holders[at] < 0)
        holders[at[free]] = waiting[free]
        holder = holders[at]
        same = keys[holder] == keys[waiting]
        likely = np.flatnonzero(same & (holder != waiting))
        a, b = holder[likely], waiting[likely]
        same[likely] = (sizes[a] == sizes[b]) & _same_bytes(data, lanes, starts[a], starts[b], sizes[b])
        slots[waiting[same]] = at[same]
        waiting, at = waiting[~same], (at[~same] + 1) & (size - 1)
    return slots, holders


def _zero_byte_tables() -> np.ndarray:
    """What a CRC-32 turns into when up to 31 bytes follow it, for each of its four bytes."""
    step = np.empty(256, np.uint32)
    step[np.arange(256) ^ 255] = [crc32(bytes([b])) ^ 0xFF000000 for b in range(256)]
    tables = [np.arange(256, dtype=np.uint32) << np.uint32([[0], [8], [16], [24]])]
    for _ in range(SHORT - 1):
        tables.append(step[tables[-1] & np.uint32(255)] ^ (tables[-1] >> np.uint32(8)))
    return np.stack(tables).reshape(-1)


_FOLLOWED = _zero_byte_tables()


def _joined_crc(first: np.ndarray, second: np.ndarray | int, sizes: np.ndarray | int) -> np.ndarray:
    """CRC-32 of two joined strings from those of both and the size (below 32) of the second."""
    table = np.asarray(sizes) * 1024
    for byte in range(4):
        second = second ^ _FOLLOWED[table + (first >> np.uint32(8 * byte) & np.uint32(255)) + 256 * byte]
    return second


class InternedNgrams:
    """All word n-grams of some texts, each different one in a slot of its own.

    ``n_words`` counts the words of each text.  For n-grams of every length
    there are the slot and the text's number of each occurrence, and the
    bucket and the count of each slot.
    """

    def __init__(self, texts: list[bytes | None], most_words: int, n_buckets: int):
        raw = b" ".join(text or b"" for text in texts).translate(WORD_BYTES) + b" "
        letters = np.frombuffer(raw, np.uint8)
        inside = letters != 32
        before = np.concatenate([[False], inside[:-1]])
        self.n_words = np.diff(np.searchsorted(
            np.flatnonzero(inside & ~before), np.cumsum([len(text or b"") + 1 for text in texts])), prepend=0)
        # One space after every word, so that an n-gram is one stretch of bytes.
        kept = letters[inside | before]
        data = kept.tobytes() + b" " * 8
        ends = np.flatnonzero(kept == 32)
        starts = np.concatenate([[0], ends + 1])[:len(ends)]
        owners = np.repeat(np.arange(len(texts)), self.n_words)
        self.parts = []
        slots, holders = _intern(data, starts, ends)
        used = np.flatnonzero(holders >= 0)
        crcs = np.zeros(len(holders), np.uint32)
        crcs[used] = [crc32(data[a:b]) for a, b in zip(starts[holders[used]].tolist(), ends[holders[used]].tolist())]
        words = ngrams = crcs[slots]
        self._add(slots, holders, ngrams, owners, n_buckets)
        for n in range(1, most_words):
            ngrams = _joined_crc(ngrams[:-1], np.uint32(crc32(b" ")), 1)
            sizes = (ends - starts)[n:]
            long = np.flatnonzero(sizes >= SHORT)
            ngrams = _joined_crc(ngrams, words[n:], np.minimum(sizes, SHORT - 1))
            for i in long:
                ngrams[i] = crc32(data[starts[i]:ends[i + n]])
            whole = np.flatnonzero(owners[:-n] == owners[n:])
            slots, holders = _intern(data, starts[whole], ends[whole + n])
            self._add(slots, holders, ngrams[whole], owners[whole], n_buckets)

    def _add(self, slots, holders, crcs, owners, n_buckets) -> None:
        buckets = np.zeros(len(holders), np.int64)
        used = np.flatnonzero(holders >= 0)
        buckets[used] = crcs[holders[used]] % n_buckets
        self.parts.append((slots, owners, buckets, np.bincount(slots, minlength=len(holders))))

    def per_bucket(self, n_buckets: int) -> np.ndarray:
        """Occurrences in each bucket."""
        return sum(np.bincount(buckets, counts, n_buckets).astype(np.int64) for _, _, buckets, counts in self.parts)

    def per_document(self, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of n-grams of each text, and the sum of their gains."""
        size = len(self.n_words)
        return (sum(np.bincount(owners, minlength=size) for _, owners, _, _ in self.parts),
                sum(np.bincount(owners, gains[buckets][slots], size).astype(np.int64)
                    for slots, owners, buckets, _ in self.parts))


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        for start, end in text_slices(batch.column(0), SLICE_BYTES):
            part = batch.slice(start, end - start)
            yield part, part.column(0).to_pylist()


def _with_bytes(docs: DataFrame, *others: Column) -> DataFrame:
    return docs.select(docs["text"].cast("string").cast("binary").alias("text"), *others)


def bucket_totals(docs: DataFrame, words: int, n_buckets: int) -> np.ndarray:
    """Occurrences of n-grams per bucket over all ``docs``; the result's size doesn't depend on them."""
    def count(batches):
        totals = np.zeros(n_buckets, np.int64)
        for _, texts in _in_slices(batches):
            totals += InternedNgrams(texts, words, n_buckets).per_bucket(n_buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    rows = _with_bytes(docs).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(n_buckets, np.int64)
    for bucket, n in rows.collect():
        totals[bucket] = n
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the documents, rounded down."""
    size = len(documents)
    return np.floor(1000 * np.log((target + 1) * float(documents.sum() + size)
                                  / ((documents + 1) * float(target.sum() + size)))).astype(np.int64)


def random_gain(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel number fixed by seed and id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(share))).cast("long")


def weigh_documents(docs: DataFrame, target: DataFrame, words: int = 2, n_buckets: int = 10_000,
                    seed: int = 7) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every row of ``docs``.

    A missing text has no words, and without words the weight is 0.  Rows with
    the same id keep their own weights but share the random number; one
    without an id has no score.
    """
    gains = bucket_gains(bucket_totals(docs, words, n_buckets), bucket_totals(target, words, n_buckets))

    def weigh(batches):
        for rows, texts in _in_slices(batches):
            ngrams = InternedNgrams(texts, words, n_buckets)
            n, total = ngrams.per_document(gains)
            yield pa.RecordBatch.from_arrays(
                [rows.column(1), pa.array(ngrams.n_words.astype(np.int64)), pa.array(n.astype(np.int64)),
                 pa.array(total // np.maximum(n, 1))], names=["doc_id", "n_words", "n_features", "weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    weighed = _with_bytes(docs, docs["doc_id"]).mapInArrow(
        weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
    return weighed.withColumn("score", F.col("weight") + random_gain(F.col("doc_id"), seed))


def rank_drawn(weighed: DataFrame, percent: int = 25, least_words: int = 20) -> DataFrame:
    """Adds ``rank`` (from 1) to the rows drawn: the highest scores, ties to the smaller id.

    Of the rows with at least ``least_words`` words and a score, ``percent``
    percent are drawn, rounded down.  No sort of all rows is needed: scores are
    whole numbers from a range that the buckets and the random numbers bound,
    so a small table says how many rows lie ahead of each score, and only rows
    of equal score are put in order.
    """
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    per_score = weighed.where(able).groupBy("score").agg(F.count("*").alias("n"))
    order = Window.orderBy(F.desc("score"))
    ahead = per_score.select(
        F.col("score").alias("at"), (F.sum("n").over(order) - F.col("n")).alias("ahead"),
        F.call_function("div", F.sum("n").over(Window.partitionBy()) * percent, F.lit(100)).alias("quota")).where(
        "ahead < quota")
    placed = weighed.withColumn("able", able).join(
        F.broadcast(ahead), F.col("able") & (F.col("score") == F.col("at")), "left")
    within = F.row_number().over(Window.partitionBy("score", "at").orderBy("doc_id"))
    rank = F.when(F.col("at").isNotNull(), F.col("ahead") + within)
    return placed.select(*weighed.columns, F.when(rank <= F.col("quota"), rank).cast("long").alias("rank"))


def resampling_report(docs: DataFrame, target: DataFrame, percent: int = 25) -> DataFrame:
    """Weight, score and rank of every document; ``rank`` is NULL where it wasn't drawn."""
    weighed = stored(weigh_documents(docs, target), "weighed")
    return rank_drawn(weighed, percent).select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 25) -> DataFrame:
    """The rows of ``docs`` that were drawn, with their columns; ids must be unique."""
    drawn = resampling_report(docs, target, percent).where("rank is not null").select(F.col("doc_id").alias("drawn"))
    return docs.join(drawn, docs["doc_id"] == drawn["drawn"], "left_semi")
