"""Hash all words of many texts at once, and count them for a rarity order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.batches import text_slices

#: Words are counted in so many hash buckets, whatever the corpus size.
BUCKET_BITS = 20
_CHUNK = 1 << 14

#: Lower-cases A-Z and makes every white-space byte a space.
PLAIN_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))

_BASE = 0x9E3779B97F4A7C17
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_LETTERS = _LETTERS.copy()
_WORD_LETTERS[32] = 0
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def _grow_powers(size: int) -> None:
    global _powers, _inverses
    if len(_powers) < size:
        base = np.full(size, _BASE, np.uint64)
        inverse = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        base[0] = inverse[0] = 1
        _powers, _inverses = np.cumprod(base), np.cumprod(inverse)


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of each word of ``data``; spaces separate words.

    A word's hash is a polynomial over its bytes, summed with the powers of
    absolute positions and then divided by that of its start.
    """
    letters = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], letters != 32])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    _grow_powers(len(letters))
    sums = np.add.reduceat(_WORD_LETTERS[letters] * _powers[:len(letters)], starts)
    return starts, mix(sums * _inverses[starts])


def polynomial_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and inverse powers that hash any stretch of ``data``.

    ``(sums[e] - sums[s]) * inverses[s]`` depends only on the bytes from
    ``s`` to ``e``.
    """
    _grow_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _powers[:len(data)], out=sums[1:])
    return sums, _inverses[:len(data) + 1]


def bucket_counts(docs: DataFrame, hashes: Callable[[list], np.ndarray]) -> np.ndarray:
    """How often hashes fall in each of ``2**BUCKET_BITS`` buckets, over all ``docs``.

    ``hashes`` gives the hashes to count for a list of texts (bytes or None).
    Every task counts its own rows; the counts are added up in parts, and the
    result has a fixed size.
    """
    chunks = (1 << BUCKET_BITS) // _CHUNK
    schema = "chunk int, counts binary"

    def batch(found: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array(list(found), pa.int32()), pa.array([c.tobytes() for c in found.values()], pa.binary())],
            names=["chunk", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for rows in batches:
            for start, end in text_slices(rows.column(0)):
                buckets = hashes(rows.column(0).slice(start, end - start).to_pylist()) >> np.uint64(64 - BUCKET_BITS)
                total += np.bincount(buckets.astype(np.int64), minlength=len(total))
        yield batch(dict(enumerate(np.minimum(total, 0xFFFFFFFF).astype(np.uint32).reshape(chunks, _CHUNK))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for rows in batches:
            for chunk, counts in zip(rows.column(0).to_pylist(), rows.column(1)):
                part = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
                sums[chunk] = sums[chunk] + part if chunk in sums else part
        yield batch({chunk: np.minimum(s, 0xFFFFFFFF).astype(np.uint32) for chunk, s in sums.items()})

    parts = docs.selectExpr("cast(cast(text as string) as binary) as text").mapInArrow(count, schema)
    result = np.zeros((chunks, _CHUNK), np.uint32)
    for row in parts.repartition("chunk").mapInArrow(add, schema).collect():
        result[row.chunk] = np.frombuffer(row.counts, np.uint32)
    return result.reshape(-1)


def by_rarity(group: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One sort key per hash: its group's number, then how often its bucket occurs."""
    return group.astype(np.uint64) << np.uint64(32) | counts[hashes >> np.uint64(64 - BUCKET_BITS)]
