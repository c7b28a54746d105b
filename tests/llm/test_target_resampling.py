"""Drawing documents by likeness to a target, against plain dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pytest
import xxhash

from tillroll.llm import target_resampling
from tillroll.llm.target_resampling import draw_documents, resampling_report, short_hashes

SCHEMA = "doc_id long, text string, score string, rank string"


def _words(text: str | None) -> list[str]:
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _buckets(text: str | None) -> list[int]:
    words = _words(text)
    return [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def _expected(texts: dict[int, str | None], target: list[str | None], percent: int = 25) -> dict[int, tuple]:
    ours, theirs = Counter(), Counter()
    for text in texts.values():
        ours.update(_buckets(text))
    for text in target:
        theirs.update(_buckets(text))
    s, t = sum(ours.values()), sum(theirs.values())
    rows = {}
    for i, text in texts.items():
        found = _buckets(text)
        gains = [floor(1000 * log((theirs[b] + 1) * (s + 10_000) / ((ours[b] + 1) * (t + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))))
    able = sorted((i for i in texts if len(_words(texts[i])) >= 20), key=lambda i: (-rows[i][2], i))
    ranks = {i: n for n, i in enumerate(able[:percent * len(able) // 100], 1)}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(3)
    found: dict[int, str | None] = {
        i: " ".join(f"w{draw.randrange(40 + i)}{draw.choice(['', '.', ' É', chr(10)])}" for _ in range(draw.randrange(60)))
        for i in range(150)}
    return found | {200: None, 201: "", 202: ".,", 203: "é" * 40 + " A b " + "é" * 40 + " a B", 204: "x" * 100_000,
                    205: "\0one\0two", 206: found[5], 207: found[5]}


def test_weights_and_ranks_equal_those_from_dictionaries(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in texts.items()], SCHEMA).repartition(3)
    target = [texts[3], "w1 w2 w3 w4", None, ""]
    goal = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    expected = _expected(texts, target)
    for size in (target_resampling.SLICE_BYTES, 100):
        monkeypatch.setattr(target_resampling, "SLICE_BYTES", size)
        rows = resampling_report(docs, goal).collect()
        assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in rows} == expected
    drawn = draw_documents(docs, goal)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {i for i, row in expected.items() if row[3]}


def test_ties_go_to_the_smaller_id(spark):
    rows = [(i, 20 + i % 2, 1, 0, 5 if i < 6 else 4) for i in range(8)] + [(8, 19, 1, 0, 9), (None, 30, 1, 0, None)]
    weighed = spark.createDataFrame(rows, "doc_id long, n_words long, n_features long, weight long, score long")
    ranks = {r.doc_id: r["rank"] for r in target_resampling.rank_drawn(weighed, 50).collect()}
    assert ranks == {0: 1, 1: 2, 2: 3, 3: 4} | dict.fromkeys([4, 5, 6, 7, 8, None])


def test_empty_tables_draw_nothing(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, "a " * 30, "", "")], SCHEMA)
    assert resampling_report(none, none).count() == 0
    assert [r["rank"] for r in resampling_report(one, none, percent=100).collect()] == [1]


def test_short_hashes_are_xxhash64():
    data = np.random.default_rng(1).integers(0, 256, 500, np.uint8).tobytes() + bytes(8)
    starts = np.arange(400)
    sizes = starts % 32
    assert short_hashes(data, starts, sizes).tolist() == [
        xxhash.xxh64_intdigest(data[a:a + n]) for a, n in zip(starts.tolist(), sizes.tolist())]
