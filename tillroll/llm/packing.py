"""Pack documents into token sequences of a fixed length.

Documents keep their order.  Where a sequence ends is chosen by dynamic
programming: ending at a document's end costs nothing, at a sentence's end a
little, inside a sentence more, and every token of padding costs one.  The
cheapest way to reach a cut looks back over one sequence length, so a
monotone queue gives it in constant time.  Each task packs its own rows as
they stream by, without a shuffle; only its last sequence may end up short.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import text_slices
from tillroll.llm.word_tokens import WordEncoder, tokenizer_json

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
#: Costs of a cut, in tokens of padding, and the distance of cuts within sentences.
SENTENCE_CUT, INNER_CUT, INNER_STEP = 4, 12, 32

PIECES = ("doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def best_cuts(ends: np.ndarray, sentences: np.ndarray, total: int, limit: int, final: bool) -> np.ndarray:
    """Positions at which sequences end, in a stream of ``total`` tokens.

    ``ends`` and ``sentences`` are positions after documents and sentences.
    Without ``final`` the last, unfinished sequence is left open: the result
    then stops at the cheapest cut within the last ``limit`` tokens.
    """
    step = min(INNER_STEP, limit)
    cost = np.full(total + 1, -1, np.int64)
    cost[::step] = INNER_CUT
    cost[sentences] = SENTENCE_CUT
    cost[ends] = 0
    cost[0] = cost[total] = 0
    places = np.flatnonzero(cost >= 0)
    at, costs = places.tolist(), cost[places].tolist()
    reach, back = [0] * len(at), [0] * len(at)
    queue = deque([(0, 0, 0)])  # position + cost so far, position, index
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][1] < here - limit:
            queue.popleft()
        least, _, back[j] = queue[0]
        reach[j] = costs[j] + limit - here + least
        value = reach[j] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
    j = len(at) - 1
    if not final:
        open_end = [i for i in range(len(at) - 1, -1, -1) if at[i] >= total - limit and at[i] < total]
        j = min(open_end, key=lambda i: reach[i] + at[i], default=0)
    cuts = []
    while j:
        cuts.append(at[j])
        j = back[j]
    return np.array(cuts[::-1], np.int64)


class Packer:
    """Packs a stream of documents, holding back less than one block of tokens."""

    def __init__(self, encoder: WordEncoder, limit: int, first_sequence: int, id_type: pa.DataType):
        self.encoder, self.limit, self.sequence, self.id_type = encoder, limit, first_sequence, id_type
        stops = [encoder.tokenizer.token_to_id(f"{mark}</w>") for mark in ".!?"]
        self.stops = np.array([s for s in stops if s is not None], np.uint32)
        self.ids = np.empty(0, np.uint32)
        self.doc_ids: list = []
        self.starts = np.empty(0, np.int64)  # where each held document begins; negative if partly packed
        self.sizes = np.empty(0, np.int64)

    def add(self, doc_ids: list, texts: pa.Array) -> pa.RecordBatch:
        ids, sizes = self.encoder.encode(texts)
        sizes = sizes + 1
        ends = np.cumsum(sizes)
        stream = np.full(int(ends[-1]), END_OF_TEXT, np.uint32)
        inner = np.ones(len(stream), bool)
        inner[ends - 1] = False
        stream[inner] = ids
        self.starts = np.concatenate([self.starts, len(self.ids) + ends - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.doc_ids += doc_ids
        self.ids = np.concatenate([self.ids, stream])
        return self._emit(final=False)

    def finish(self) -> pa.RecordBatch:
        return self._emit(final=True)

    def _emit(self, final: bool) -> pa.RecordBatch:
        total = len(self.ids)
        doc_ends = self.starts + self.sizes
        cuts = best_cuts(doc_ends, np.flatnonzero(np.isin(self.ids, self.stops)) + 1, total, self.limit,
                         final) if total else np.empty(0, np.int64)
        done = int(cuts[-1]) if len(cuts) else 0
        bounds = np.union1d(np.concatenate([[0], cuts]), doc_ends[doc_ends < done]) if done else np.zeros(1, np.int64)
        begin, end = bounds[:-1], bounds[1:]
        doc = np.searchsorted(doc_ends, begin, "right")
        sequence = np.searchsorted(cuts, begin, "right")
        offset = begin - np.concatenate([[0], cuts])[sequence]
        packed = self.ids.astype("<u4").tobytes()
        sums = [zlib.crc32(packed[4 * b:4 * e]) for b, e in zip(begin.tolist(), end.tolist())]
        batch = pa.RecordBatch.from_arrays([
            pa.array([self.doc_ids[i] for i in doc.tolist()], self.id_type),
            *(pa.array(column, pa.int64()) for column in (
                begin - self.starts[doc], end - begin, sums, self.sizes[doc], self.sequence + sequence, offset))],
            names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
        held = int(np.searchsorted(doc_ends, done, "right"))
        self.ids, self.sequence = self.ids[done:], self.sequence + len(cuts)
        self.doc_ids, self.sizes, self.starts = self.doc_ids[held:], self.sizes[held:], self.starts[held:] - done
        return batch


def pack_documents(docs: DataFrame, limit: int = SEQUENCE_TOKENS, tokenizer_path: str | None = None) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``limit`` tokens.

    A document is its token ids and a closing id 1; a missing or empty text
    is that id alone.  ``start`` counts the document's tokens before the
    piece, ``offset`` those before it in its sequence, and ``ids_crc32`` is
    the checksum of the ids as little-endian 32-bit integers.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in batches:
            if packer is None:
                packer = Packer(WordEncoder.shared(definition.value), limit,
                                TaskContext.get().partitionId() << 33, batch.column(0).type)
            for start, end in text_slices(batch.column(1)):
                part = batch.slice(start, end - start)
                yield packer.add(part.column(0).to_pylist(), part.column(1))
        if packer is not None:
            yield packer.finish()

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(pack, PIECES.format(id_type=rows.schema["doc_id"].dataType.simpleString()))
