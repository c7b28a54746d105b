"""Apply a function over batches of texts while keeping whole input rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Texts are handed to a function in slices of about this many bytes, so a
#: worker's memory doesn't depend on how long the documents are.
SLICE_BYTES = 2 << 20

#: Translates UTF-8 bytes so that words are what lies between spaces: A-Z
#: become lower case, ASCII letters, digits and all other letters' bytes
#: stay, everything else turns into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Start and end of consecutive slices of ``texts`` near ``limit`` bytes.

    A text longer than the limit makes a slice of its own.
    """
    start, size = 0, 0
    for i, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if size and size + length > limit:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


def annotate(docs: DataFrame, result: T.StructType, function: Callable[[pa.Array], list],
             text: str = "text") -> DataFrame:
    """Columns ``document`` (the whole input row) and ``result``.

    ``function`` gets a binary Arrow array of UTF-8 texts and returns one
    value for each (a dict with the fields of ``result``).  The input row
    travels as one struct, so its column names can't clash with the result.
    """
    arrow_type = to_arrow_type(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for start, end in text_slices(texts):
                part = batch.slice(start, end - start)
                found = pa.array(function(part.column(1)), type=arrow_type)
                yield pa.RecordBatch.from_arrays([part.column(0), found], names=["document", "result"])

    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"),
                         docs[text].cast("string").cast("binary").alias("text"))
    schema = T.StructType([packed.schema["document"], T.StructField("result", result)])
    return packed.mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of consecutive rows that never part rows of an equal ``key``.

    The rows must come sorted or grouped by it.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key)
        last = keys[-1].as_py()
        others = np.flatnonzero(pc.fill_null(pc.not_equal(keys, last), False).to_numpy(zero_copy_only=False))
        cut = int(others[-1]) + 1 if len(others) else 0
        if held and (cut or held[-1].column(key)[-1].as_py() != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)]).combine_chunks()
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
