"""Remove lines that repeat or nearly repeat an earlier line of the corpus.

Two lines match when the Jaccard similarity of their word sets is high
enough.  All matches are found without comparing all lines: the words of a
line are ordered from rare to frequent, and matching lines must share one of
their first few words.  Lines that share such a word are compared by length,
by the word's positions and by a 128-bit parity of their words, none of which
can lose a match; what is left is verified on the texts themselves.  Lines of
any length take part; only those without a word, such as empty ones, stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import WORD_BYTES, let, text_slices, whole_groups
from tillroll.llm.tables import broadcast_if_small, stored
from tillroll.llm.word_hashes import bucket_counts, by_rarity, hash_words, mix

SIMILARITY_PERCENT = 80
#: Lines that share a word are compared in blocks of about this many, each
#: pair of blocks in a group of its own.
BLOCK_LINES = 20_000
#: Candidates are handed on when so many have been found.
HELD_PAIRS = 1 << 20
#: In each group a line first takes so many possible matches.  Only a line for
#: which they all fail and that may have more is searched again.
FIRST_MATCHES = 4

LINES = "doc_id {id_type}, line int, set_id long, n int, even long, odd long, first_words array<int>"
CANDIDATES = "doc_id {id_type}, line int, earlier_doc {id_type}, earlier_line int, more boolean"


def _line_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every line, and line number and hash of every word."""
    data = b"\n".join(text or b"" for text in texts)
    starts, hashes = hash_words(data.translate(WORD_BYTES))
    lines = np.concatenate([[0], np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1])
    return lines, np.searchsorted(lines, starts, "right") - 1, hashes


def _signatures(doc_ids: pa.Array, texts: list[bytes | None], counts: np.ndarray, percent: int) -> pa.RecordBatch:
    lines, line, word = _line_words(texts)
    order = np.lexsort((word, by_rarity(line, word, counts)))
    line, word = line[order], word[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (word[1:] != word[:-1])
    line, word = line[new], word[new]
    first = np.flatnonzero(np.diff(line, prepend=-1))
    size = np.diff(first, append=len(line))
    if len(first):
        set_id = np.add.reduceat(mix(word + np.uint64(1)), first)
        bit, half = np.uint64(1) << (word & np.uint64(63)), word >> np.uint64(6) & np.uint64(1)
        even, odd = (np.bitwise_xor.reduceat(bit * (half == i), first) for i in (0, 1))
    else:
        set_id = even = odd = np.empty(0, np.uint64)
    prefix = size + 1 + -percent * size // 100  # size - ceil(size * percent / 100) + 1
    prefix[size * 100 < (size + 1) * percent] = 0  # so small a set matches equal sets only
    ends = np.cumsum(prefix)
    taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + prefix, prefix)
    first_line = np.cumsum([0] + [(text or b"").count(b"\n") + 1 for text in texts])
    doc = np.searchsorted(first_line, line[first], "right") - 1
    return pa.RecordBatch.from_arrays([
        doc_ids.take(pa.array(doc)), pa.array((line[first] - first_line[doc]).astype(np.int32)),
        pa.array(set_id.view(np.int64)), pa.array(size.astype(np.int32)), pa.array(even.view(np.int64)),
        pa.array(odd.view(np.int64)),
        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                 pa.array((word[taken] >> np.uint64(32)).astype(np.uint32).view(np.int32)))],
        names=["doc_id", "line", "set_id", "n", "even", "odd", "first_words"])


def line_signatures(docs: DataFrame, percent: int) -> DataFrame:
    """One row per line of words with its word set's id, size, parity and rarest words."""
    counts = docs.sparkSession.sparkContext.broadcast(bucket_counts(docs, lambda texts: _line_words(texts)[2]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch.column(1)):
                part = batch.slice(start, end - start)
                yield _signatures(part.column(0), part.column(1).to_pylist(), counts.value, percent)

    rows = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(run, LINES.format(id_type=rows.schema["doc_id"].dataType.simpleString()))


def _earlier_matches(table: pa.Table, percent: int, most: int | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row pairs (later, earlier) of equal groups that may match, and whether the later one may have more.

    Rows are sorted by group, then by place.  Each ``searching`` row is held
    against the first ``offered`` row of its group, then the second, and so
    on, until it has ``most`` possible matches (None: all of them).
    """
    group, n, at = (table[c].to_numpy() for c in ("group", "n", "at"))
    even, odd = (table[c].to_numpy().view(np.uint64) for c in ("even", "odd"))
    searching, offered = (table[c].to_numpy(zero_copy_only=False) for c in ("searching", "offered"))
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    offers = np.flatnonzero(offered)
    before = np.cumsum(offered) - offered
    first_offer = np.repeat(before[first], np.diff(first, append=len(group)))
    later = np.flatnonzero(searching)
    taken = np.zeros(len(group), np.int32)
    found, held, k = [], 0, 0
    while True:
        later = later[before[later] > first_offer[later] + k]
        if not len(later):
            break
        earlier = offers[first_offer[later] + k]
        total = n[later] + n[earlier]
        differing = total * (100 - percent) // (100 + percent)
        match = ((np.minimum(n[later], n[earlier]) * 100 >= np.maximum(n[later], n[earlier]) * percent)
                 & (at[later] + at[earlier] <= differing)
                 & (np.bitwise_count(even[later] ^ even[earlier]).astype(np.int64)
                    + np.bitwise_count(odd[later] ^ odd[earlier]) <= differing))
        matched = later[match]
        taken[matched] += 1
        full = taken[matched] == most if most else np.zeros(len(matched), bool)
        found.append((matched, earlier[match], full))
        held += len(matched)
        if held >= HELD_PAIRS:
            yield tuple(map(np.concatenate, zip(*found)))
            found, held = [], 0
        if most:
            later = later[taken[later] < most]
        k += 1
    if held:
        yield tuple(map(np.concatenate, zip(*found)))


def _grouped(words: DataFrame) -> DataFrame:
    """``words`` with ``group``, and whether a row is ``searching`` or ``offered`` in it.

    The rows of a word are one group.  Those of a frequent word are dealt
    into blocks, and every block of searching rows meets every block of all
    rows in a group of its own, so no group grows with the corpus.
    """
    whole = F.col("word").cast("long") * (1 << 32)
    frequent = stored(words.groupBy("word").agg(F.count("*").alias("rows"), F.count_if("searching").alias("searchers")).where(
        F.col("rows") > BLOCK_LINES).select("word", F.ceil(F.col("rows") / BLOCK_LINES).alias("blocks"), F.greatest(
            F.ceil(F.col("searchers") / BLOCK_LINES), F.lit(1)).alias("search_blocks")), "frequent-words")
    if frequent.isEmpty():
        return words.withColumn("group", whole).withColumn("offered", F.lit(True))
    blocks, search_blocks = F.col("blocks"), F.col("search_blocks")
    own, own_search = (F.pmod(F.xxhash64("doc_id", "line"), n) for n in (blocks, search_blocks))

    def place(searcher, offerer, searching, offered):
        return F.struct((whole + searcher * blocks + offerer).alias("group"), searching.alias("searching"),
                        offered.alias("offered"))

    as_searcher = F.transform(
        F.when(F.col("searching"), F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array().cast("array<bigint>")),
        lambda i: place(own_search, i, F.lit(True), i == own))
    as_offer = F.transform(F.filter(F.sequence(F.lit(0).cast("long"), search_blocks - 1),
                                    lambda i: (i != own_search) | ~F.col("searching")),
                           lambda i: place(i, own, F.lit(False), F.lit(True)))
    dealt = words.join(frequent, "word").withColumn("place", F.explode(F.concat(as_searcher, as_offer)))
    rest = words.join(frequent, "word", "left_anti").withColumn("group", whole).withColumn("offered", F.lit(True))
    return rest.unionByName(dealt.drop("searching", "blocks", "search_blocks").select("*", "place.*").drop("place"))


def _candidates(words: DataFrame, percent: int, most: int | None) -> DataFrame:
    """Lines that may match an earlier one, by the words they share; up to ``most`` pairs a line and group.

    The column ``searching`` says which lines look for earlier ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group"):
            table = table.take(pc.sort_indices(table.to_batches()[0], null_placement="at_start", sort_keys=[
                (key, "ascending") for key in ("group", "doc_id", "line")]))
            for *pair, more in _earlier_matches(table, percent, most):
                later, earlier = (pa.array(i) for i in pair)
                yield from pa.table({
                    "doc_id": table["doc_id"].take(later), "line": table["line"].take(later),
                    "earlier_doc": table["doc_id"].take(earlier), "earlier_line": table["line"].take(earlier),
                    "more": more,
                }).combine_chunks().to_batches()

    id_type = words.schema["doc_id"].dataType.simpleString()
    # Spark sorts by a single number much faster than by three columns; each group is put in order above.
    return _grouped(words).drop("word").repartition("group").sortWithinPartitions("group").mapInArrow(
        run, CANDIDATES.format(id_type=id_type))


def _verified(candidates: DataFrame, docs: DataFrame, percent: int, few: bool = False) -> DataFrame:
    """``candidates`` with ``matches``, judged on the word sets of both lines.

    Where only ``few`` lines are expected, texts stay in place if that holds.
    """
    wanted = candidates.select("doc_id", "line").unionAll(candidates.select("earlier_doc", "earlier_line")).distinct()
    documents = docs.select("doc_id", "text")
    if few:
        wanted = stored(wanted, "wanted-lines")
        documents = documents.join(broadcast_if_small(wanted.select("doc_id").distinct()), "doc_id", "left_semi")
    texts = documents.join(wanted.groupBy("doc_id").agg(F.collect_set("line").alias("lines")), "doc_id").select("doc_id", F.explode(let(
        F.split("text", "\n"), lambda parts: F.transform("lines", lambda i: F.struct(
            i.alias("line"), F.get(parts, i).alias("text"))))).alias("row"))
    texts = stored(texts.select("doc_id", "row.line", "row.text"), "compared-lines")
    both = candidates.join(texts, ["doc_id", "line"]).join(texts.select(
        F.col("doc_id").alias("earlier_doc"), F.col("line").alias("earlier_line"), F.col("text").alias("earlier_text")),
        ["earlier_doc", "earlier_line"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                a, b = set(a.translate(WORD_BYTES).split()), set(b.translate(WORD_BYTES).split())
                common = len(a & b)
                matches.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(matches, pa.bool_())],
                                             names=["doc_id", "line", "matches"])

    rows = both.select("doc_id", "line", F.col("text").cast("binary"), F.col("earlier_text").cast("binary"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(verify, f"doc_id {id_type}, line int, matches boolean")


def _searched_again(words: DataFrame, lines: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of ``lines`` that match any earlier line.

    Of the lines that share a word with them, only those that come before one
    of them and aren't too long or short for all of them are held against them.
    """
    lines = broadcast_if_small(lines)
    searching = stored(words.join(lines, ["doc_id", "line"], "left_semi"), "words-to-search")
    place = F.struct("doc_id", "line")
    reach = broadcast_if_small(stored(searching.groupBy("word").agg(
        F.max(place).alias("last"), F.min("n").alias("least"), F.max("n").alias("most")), "reach-of-words"))
    offered = words.join(reach, "word").where(
        (place < F.col("last")) & (F.col("n") * 100 >= F.col("least") * percent)
        & (F.col("n") * percent <= F.col("most") * 100)).select(*words.columns).join(lines, ["doc_id", "line"], "left_anti")
    rows = stored(searching.withColumn("searching", F.lit(True)).unionByName(
        offered.withColumn("searching", F.lit(False))), "words-in-reach")
    pairs = stored(_candidates(rows, percent, None).drop("more").distinct(), "later-matches")
    return _verified(pairs, docs, percent, few=True).where("matches").select("doc_id", "line").distinct()


def removable_lines(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, lines``: numbers of the lines that match an earlier line.

    Earlier means a smaller ``doc_id``, or the same document further up.
    Lines are judged on the input, not on what is left.  Lines with equal
    word sets are compared once.  Each line first meets its earliest possible
    match, then a few others, and only if all of these fail every one.
    """
    lines = stored(line_signatures(docs, percent), "lines")
    sets = lines.groupBy("set_id").agg(F.min(F.struct("doc_id", "line", "n", "even", "odd", "first_words")).alias("first"))
    sets = stored(sets.select("set_id", "first.*"), "line-sets")
    words = sets.select("doc_id", "line", "n", "even", "odd", F.posexplode("first_words").alias("at", "word"))
    place, earlier = ["doc_id", "line"], ["earlier_doc", "earlier_line"]
    possible = stored(_candidates(words.withColumn("searching", F.lit(True)), percent, FIRST_MATCHES), "possible-matches")
    earliest = possible.groupBy(*place).agg(F.min(F.struct(*earlier)).alias("earlier")).select(*place, "earlier.*")
    checked = stored(_verified(earliest, docs, percent), "checked-lines")
    matched = checked.where("matches").select(*place)
    failed = stored(possible.join(checked.where("not matches").select(*place), place), "failed-lines")
    if not failed.isEmpty():
        others = stored(_verified(failed.select(*place, *earlier).distinct(), docs, percent, few=True).where("matches").select(
            *place).distinct(), "other-matches")
        matched = matched.unionAll(others)
        searching = stored(failed.where("more").select(*place).distinct().join(others, place, "left_anti"), "lines-to-search")
        if not searching.isEmpty():
            matched = matched.unionAll(_searched_again(words, searching, docs, percent))
    firsts = sets.select("set_id", F.col("doc_id").alias("first_doc"), F.col("line").alias("first_line"))
    fate = firsts.join(matched.select(F.col("doc_id").alias("first_doc"), F.col("line").alias("first_line"),
                                      F.lit(True).alias("matched")), ["first_doc", "first_line"], "left")
    removed = lines.select("doc_id", "line", "set_id").join(fate, "set_id").where(
        "matched or doc_id != first_doc or line != first_line")
    return removed.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: its lines, how many go, and their numbers from 0.

    A missing text has no lines; an empty one has one empty line.
    """
    counted = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    return counted.join(removable_lines(docs), "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("lines", F.array().cast("array<int>")).alias("removed_lines"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that match earlier ones.

    A document stays even if all its lines go; its text is then empty.
    """
    removed = removable_lines(docs).select(F.col("doc_id").alias("removed_doc"), F.col("lines").alias("removed_lines"))
    # One flag per line up to the last removed one, so that each line is looked up at once.
    flags = F.flatten(F.transform("removed_lines", lambda line, i: F.concat(
        F.array_repeat(F.lit(False), line - F.when(i > 0, F.get("removed_lines", i - 1)).otherwise(-1) - 1),
        F.array(F.lit(True)))))
    kept = let(flags, lambda gone: F.array_join(F.filter(
        F.split(docs["text"], "\n"), lambda _, i: ~F.coalesce(F.get(gone, i), F.lit(False))), "\n"))
    joined = docs.join(removed, docs["doc_id"] == removed["removed_doc"], "left")
    return joined.select(*[F.when(F.col("removed_lines").isNull(), docs[c]).otherwise(kept).alias(c)
                           if c == "text" else docs[f"`{c}`"] for c in docs.columns])
