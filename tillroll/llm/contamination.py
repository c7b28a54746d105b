"""Find evaluation texts inside training documents.

An evaluation item is cut into windows of consecutive words, and every
document is searched for all windows at once with the Wu-Manber method: a
table of word pairs says how far the search may jump, pairs that end a
window select the few windows that can match there, and a direct comparison
confirms them.  Documents are scanned where they lie, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import WORD_BYTES, annotate

WINDOW = 13
MIN_SHARE_PERCENT = 5
#: Evaluation texts are sent to the workers in blocks of at most this size.
BLOCK_BYTES = 32 << 20

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_words", T.ArrayType(T.IntegerType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text; none for a missing one."""
    return text.translate(WORD_BYTES).split() if text else []


class WindowSearch:
    """Wu-Manber search for word windows of one common length.

    ``windows`` maps each window (a tuple of words) to the ids of the items
    that contain it.
    """

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length = length
        self.block = min(2, length)
        self.jump = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], list] = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                pair = window[end - self.block:end]
                self.shifts[pair] = min(self.shifts.get(pair, self.jump), length - end)
            self.ending[window[-self.block:]].append((list(window), items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start of each occurrence, with the items it belongs to."""
        length, block, jump, shifts = self.length, self.block, self.jump, self.shifts
        end, n = length, len(words)
        while end <= n:
            pair = tuple(words[end - block:end])
            shift = shifts.get(pair, jump)
            if shift:
                end += shift
                continue
            start = end - length
            for window, items in self.ending[pair]:
                if words[start:end] == window:
                    yield start, items
            end += 1


def item_windows(text: bytes | None, window: int) -> Iterator[tuple[bytes, ...]]:
    """All windows of an item; a shorter item is one window, an empty one has none."""
    words = split_words(text)
    if words:
        for start in range(max(1, len(words) - window + 1)):
            yield tuple(words[start:start + window])


def _searches(items: list[tuple[str, bytes]], window: int) -> list[WindowSearch]:
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        for found in item_windows(text, window):
            by_length[len(found)][found].add(item_id)
    return [WindowSearch(length, windows) for length, windows in sorted(by_length.items())]


def _item_blocks(items: DataFrame, limit: int) -> Iterator[list[tuple[str, bytes]]]:
    block, size = [], 0
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")),
                        F.col("text").cast("string").cast("binary")).dropna()
    for item_id, text in rows.toLocalIterator():
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(text)
    yield block


def find_windows(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``document`` and ``result`` (word count, hit word positions, item ids).

    Items larger than ``block_bytes`` together are searched for block by
    block, one pass over the documents after the other.  Missing and empty
    texts have no words and no hits; items without text are never found.
    """
    context = docs.sparkSession.sparkContext
    rows = None
    for block in _item_blocks(items, block_bytes):
        scan = _scanner(context.broadcast(block), window)
        if rows is None:
            rows = annotate(docs, FOUND, scan)
            continue
        both = annotate(rows.withColumn("text", F.col("document.text")), FOUND, scan)
        rows = both.select("document.document", F.struct(
            "result.n_words",
            F.array_union("document.result.hit_words", "result.hit_words").alias("hit_words"),
            F.array_union("document.result.items", "result.items").alias("items")).alias("result"))
    return rows


def _scanner(items: Broadcast, window: int):
    searches: list[WindowSearch] = []  # built once per task

    def scan(texts):
        if not searches:
            searches.extend(_searches(items.value, window))
        rows = []
        for text in texts.to_pylist():
            words = split_words(text)
            hit, found = set(), set()
            for search in searches:
                for start, ids in search.find(words):
                    hit.update(range(start, start + search.length))
                    found |= ids
            rows.append({"n_words": len(words), "hit_words": sorted(hit), "items": sorted(found)})
        return rows

    return scan


def is_contaminated(min_share_percent: int = MIN_SHARE_PERCENT):
    """True where hit words make up at least the given share of a document."""
    hits = F.size("result.hit_words")
    return (hits > 0) & (100 * hits >= min_share_percent * F.col("result.n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                      min_share_percent: int = MIN_SHARE_PERCENT) -> DataFrame:
    """The documents that don't contain evaluation texts, unchanged."""
    return find_windows(docs, items, window).where(~is_contaminated(min_share_percent)).select("document.*")


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, hit words, evaluation items found and the verdict.

    ``items_sha256`` is the SHA-256 of the item ids found, sorted as strings
    and joined by commas.
    """
    return find_windows(docs.select("doc_id", "text"), items).select(
        "document.doc_id", "result.n_words",
        F.size("result.hit_words").cast("long").alias("n_hit"),
        F.size("result.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("result.items"), ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
