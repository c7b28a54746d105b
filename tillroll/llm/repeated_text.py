"""Remove passages that occur earlier in the corpus, byte by byte.

Every string of a given length is compared with every other, without storing
them all.  From each such window the n-gram with the smallest hash is its
anchor; equal windows have equal anchors, so neighbouring windows with one
anchor travel together as a span.  Most spans settle by their hashes: an
anchor that occurs once repeats nothing, and a span that occurred before is
repeated as a whole.  Only where spans differ but agree on one side of their
anchor are the texts themselves compared, with suffix arrays: strings that
start alike become neighbours, and their common prefixes show the repeated
windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.llm.batches import text_slices, whole_groups
from tillroll.llm.suffixes import DEPTH, encode, sort_suffixes
from tillroll.llm.tables import stored
from tillroll.llm.word_hashes import mix, polynomial_sums

WINDOW = 100
ANCHOR = 24
#: Every window holds its anchor and so many bytes before or after it.
SIDE = (WINDOW - ANCHOR) // 2
#: Suffix arrays are built over about this many bytes at a time.
COMPARED_BYTES = 2 << 20

assert WINDOW <= min(DEPTH, 126)


def _spans(texts: list[bytes | None]) -> tuple[np.ndarray, ...]:
    """Text number, start, windows, anchor, content and side hashes of all spans.

    The side hashes are 11 bits each for the bytes before and after the
    anchor, or 0 where the span has no window that holds them.
    """
    sizes = np.array([len(text or b"") for text in texts], np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(text or b"" for text in texts), np.uint8)
    long = sizes >= WINDOW
    edges = np.zeros(len(data) + 1, np.int8)
    np.add.at(edges, (ends - sizes)[long], 1)
    np.add.at(edges, (ends - WINDOW + 1)[long], -1)
    valid = np.cumsum(edges[:-1], dtype=np.int8) > 0
    if not valid.any():
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.int64, np.int64))
    sums, inverses = polynomial_sums(data)
    grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverses[:len(data) - ANCHOR + 1])
    place_bits = np.uint64(max(24, len(data).bit_length()))
    least = (grams >> place_bits << place_bits) | np.arange(len(grams), dtype=np.uint64)
    reach, width = 1, WINDOW - ANCHOR + 1
    while reach < width:
        shift = min(reach, width - reach)
        least = np.minimum(least[:-shift], least[shift:])
        reach += shift
    valid = valid[:len(least)]
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (least[1:] != least[:-1])
    start = np.flatnonzero(new)
    before = np.cumsum(valid)
    windows = np.diff(before[start], append=before[-1] + 1)
    anchor = (least[start] & np.uint64((1 << int(place_bits)) - 1)).astype(np.int64)
    content = mix((sums[start + windows + WINDOW - 1] - sums[start]) * inverses[start] + windows.astype(np.uint64))
    doc = np.searchsorted(ends, start, "right")

    def side(begin: np.ndarray, present: np.ndarray) -> np.ndarray:
        begin = np.where(present, begin, 0)
        value = mix((sums[begin + ANCHOR + SIDE] - sums[begin]) * inverses[begin]) >> np.uint64(53)
        return np.where(present, value.astype(np.int64) + 1, 0)

    before_anchor = side(anchor - SIDE, start <= anchor - SIDE)
    after_anchor = side(anchor, start + windows > anchor - SIDE + 1)
    return doc, start - (ends - sizes)[doc], windows, grams[anchor], content, before_anchor, after_anchor


def _find_spans(docs: DataFrame) -> DataFrame:
    """All spans, packed to be shuffled.

    ``anchor`` ends in the two side hashes of 12 bits, ``content`` in the
    number of windows and a flag for spans already repeated within a task's
    slice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_slices(batch.column(1)):
                part = batch.slice(begin, end - begin)
                ids = part.column(0)
                # Documents in id order, so that the first of equal spans is the earliest.
                rank = np.array(sorted(range(len(ids)), key=ids.to_pylist().__getitem__), np.int64)
                part = part.take(pa.array(rank))
                doc, start, windows, anchor, content, left, right = _spans(part.column(1).to_pylist())
                order = np.lexsort((np.arange(len(doc)), content, anchor))
                known = np.zeros(len(doc), bool)
                a, b = order[1:], order[:-1]
                known[a] = (anchor[a] == anchor[b]) & (content[a] == content[b])
                # Known ones need no company; they are dealt out evenly.
                anchor[known] = mix(content[known] + doc[known].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(doc)), pa.array(start),
                    pa.array((anchor >> np.uint64(24) << np.uint64(24)).view(np.int64) | left << 12 | right),
                    pa.array((content >> np.uint64(8) << np.uint64(8)).view(np.int64) | windows << 1 | known)],
                    names=["doc_id", "start", "anchor", "content"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        run, f"doc_id {id_type}, start long, anchor long, content long")


def _settle(spans: DataFrame) -> DataFrame:
    """Spans that are repeated (``anchor`` NULL) or must be compared by text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group"):
            anchor, sides, content = (table[c].to_numpy() for c in ("group", "anchor", "content"))
            known = content & 1 > 0
            new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
            new = new_anchor | np.concatenate([[True], content[1:] != content[:-1]]) | known
            first = np.flatnonzero(new & ~known)
            group = np.cumsum(new_anchor)[first]
            shared = np.zeros(len(first), bool)
            for shift in (0, 12):
                side = sides[first] >> shift & 0xFFF
                _, member, count = np.unique(group << 16 | side, return_inverse=True, return_counts=True)
                shared |= (side > 0) & (count[member] > 1)
            compared = np.zeros(len(table), bool)
            compared[first[shared]] = True
            repeated = known | ~new
            rows = np.flatnonzero(repeated | compared)
            yield from pa.table({
                "doc_id": table["doc_id"].take(pa.array(rows)), "start": table["start"].take(pa.array(rows)),
                "windows": pa.array((content[rows] >> 1 & 0x7F).astype(np.int32)),
                "anchor": pa.array(anchor[rows], pa.int64(), mask=repeated[rows])}).to_batches()

    id_type = spans.schema["doc_id"].dataType.simpleString()
    group = F.shiftrightunsigned("anchor", 24)
    return spans.repartition(group).sortWithinPartitions("anchor", "content", "doc_id", "start").withColumn(
        "group", group).mapInArrow(run, f"doc_id {id_type}, start long, windows int, anchor long")


def repeated_windows(rows: pa.Table) -> pa.Table:
    """Windows of the rows' texts that an earlier row's text has too.

    ``rows`` has ``doc_id``, ``start``, ``windows`` and ``text``; the result
    has runs of windows as ``doc_id, start, windows``.
    """
    texts = rows["text"].to_pylist()
    codes, begins = encode(texts)
    windows = rows["windows"].to_numpy()
    wanted = np.zeros(len(codes), bool)
    total = int(windows.sum())
    wanted[np.arange(total) + np.repeat(begins - np.cumsum(windows) + windows, windows)] = True
    suffixes, common = sort_suffixes(codes, wanted)
    ids = rows["doc_id"].combine_chunks().dictionary_encode()
    names = ids.dictionary.to_pylist()
    rank = np.empty(len(names), np.int64)
    rank[sorted(range(len(names)), key=names.__getitem__)] = np.arange(len(names))
    row = np.searchsorted(begins, suffixes, "right") - 1
    doc = ids.indices.to_numpy()[row].astype(np.int64)
    place = (rank[doc] << 40) | (rows["start"].to_numpy()[row] + suffixes - begins[row])
    group = np.flatnonzero(common < WINDOW)
    earliest = np.repeat(np.minimum.reduceat(place, group), np.diff(group, append=len(place)))
    place = np.unique(place[place > earliest])
    first = np.flatnonzero(np.diff(place, prepend=-2) != 1)
    by_rank = np.argsort(rank)
    return pa.table({
        "doc_id": ids.dictionary.take(pa.array(by_rank[place[first] >> 40])),
        "start": pa.array(place[first] & ((1 << 40) - 1)),
        "windows": pa.array(np.diff(first, append=len(place)).astype(np.int32))})


def _compare(spans: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for table in whole_groups(batches, "anchor"):
            held.append(table)
            size += table["text"].nbytes
            if size >= COMPARED_BYTES:
                yield from repeated_windows(pa.concat_tables(held)).to_batches()
                held, size = [], 0
        if held:
            yield from repeated_windows(pa.concat_tables(held)).to_batches()

    id_type = spans.schema["doc_id"].dataType.simpleString()
    return spans.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        run, f"doc_id {id_type}, start long, windows int")


def _covered(starts: np.ndarray, windows: np.ndarray) -> list[tuple[int, int]]:
    """Maximal byte ranges covered by runs of windows."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    begin, end = starts[order], np.maximum.accumulate((starts + windows + WINDOW - 1)[order])
    new = np.concatenate([[True], begin[1:] > end[:-1]])
    return list(zip(begin[new].tolist(), end[np.concatenate([new[1:], [True]])].tolist()))


def without_repeats(docs: DataFrame, result: T.StructType,
                    outcome: Callable[[bytes, list[tuple[int, int]]], dict]) -> DataFrame:
    """``doc_id, result``: ``outcome`` of each text and its repeated byte ranges.

    A byte is repeated if it lies in a string of ``WINDOW`` bytes that also
    starts earlier: in a document with a smaller ``doc_id``, or further up in
    the same one.  Strings never cross documents.  Missing texts count as
    empty.  Documents whose repeats are settled by hashes are done at once;
    only the others' texts are kept for the comparison.

    A document without an id has no place in that order: it is returned whole
    and others aren't compared with it.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    arrow_type = to_arrow_type(result)
    marks = _settle(_find_spans(rows.where("doc_id is not null"))).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows", "anchor")).alias("spans"))

    def ranges(spans: pa.Scalar) -> list[tuple[int, int]]:
        return _covered(*(spans.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))) if spans.is_valid else []

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_slices(batch.column(1)):
                part = batch.slice(begin, end - begin)
                results, texts, spans = [], [], []
                for text, found in zip(part.column(1), part.column(2)):
                    settled = not found.is_valid or not found.values.field(2).drop_null()
                    text = text.as_py()
                    results.append(outcome(text, ranges(found)) if settled else None)
                    texts.append(None if settled else text)
                    spans.append(None if settled else found.as_py())
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(results, arrow_type), pa.array(texts, pa.binary()),
                    pa.array(spans, part.column(2).type)], names=["doc_id", "result", "text", "spans"])

    def last_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [outcome(text.as_py(), ranges(found)) for text, found in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(results, arrow_type)],
                                             names=["doc_id", "result"])

    joined = rows.join(marks, "doc_id", "left").select("doc_id", "text", "spans")
    span_type = joined.schema["spans"].dataType
    schema = T.StructType([joined.schema["doc_id"], T.StructField("result", result)])
    done = stored(joined.mapInArrow(first_pass, T.StructType([
        *schema, T.StructField("text", T.BinaryType()), T.StructField("spans", span_type)])), "settled-texts")
    open_docs = done.where("text is not null")
    compared = open_docs.select("doc_id", "text", F.explode(F.filter("spans", lambda s: s.anchor.isNotNull())).alias(
        "span")).select("span.anchor", "doc_id", "span.start", "span.windows", F.substr(
            "text", (F.col("span.start") + 1).cast("int"), F.col("span.windows") + WINDOW - 1).alias("text"))
    more = _compare(compared).groupBy("doc_id").agg(F.collect_list(F.struct(
        "start", "windows", F.lit(None).cast("long").alias("anchor"))).alias("more"))
    known = F.filter("spans", lambda s: s.anchor.isNull())
    last = open_docs.join(more, "doc_id", "left").select(
        "doc_id", "text", F.concat(known, F.coalesce("more", F.array().cast(span_type))).alias("spans"))
    return done.where("text is null").select("doc_id", "result").unionAll(last.mapInArrow(last_pass, schema))


def _cut(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    kept, at = [], 0
    for begin, end in ranges:
        kept.append(text[at:begin])
        at = end
    return b"".join([*kept, text[at:]])


def repeats_report(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, removed bytes, removed ranges and what is left.

    ``kept_sha256`` is the SHA-256 of the remaining bytes.
    """
    result = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("n_spans", T.LongType()), T.StructField("kept_sha256", T.StringType())])

    def digest(text: bytes, ranges: list[tuple[int, int]]) -> dict:
        return {"n_bytes": len(text), "n_removed": sum(e - b for b, e in ranges), "n_spans": len(ranges),
                "kept_sha256": sha256(_cut(text, ranges)).hexdigest()}

    return without_repeats(docs, result, digest).select("doc_id", "result.*")


def remaining_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with repeated passages cut out.

    Characters of which a part was cut are dropped whole.
    """
    def rest(text: bytes, ranges: list[tuple[int, int]]) -> dict:
        return {"text": _cut(text, ranges).decode("utf-8", "ignore")}

    return without_repeats(docs, T.StructType([T.StructField("text", T.StringType())]), rest).select(
        "doc_id", "result.text")
