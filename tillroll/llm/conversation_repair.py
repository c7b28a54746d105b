"""Repair the structure of chat conversations at the least cost.

A sound conversation is empty, or it may open with a system turn and then
alternates between user and assistant, ending with the assistant.  Turns can
be kept, given another role, deleted or inserted; the cheapest edits that make
a conversation sound are found for all conversations together.

Only roles and faults decide the edits, so a conversation shrinks to a short
signature.  Signatures that end alike share the nodes of an automaton, and the
cheapest way to go on from a node is worked out once for all of them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.batches import whole_groups
from tillroll.llm.tables import stored

# Costs of the edits, and of a turn that stays although it breaks off.
REROLE, DELETE, INSERT, BROKEN_OFF = 2, 3, 2, 1

#: States of the grammar, by what came last: nothing, the system, a user, an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that every state waits for.  A system turn may only come at the start.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
INITIALS = {ord("s"): SYSTEM, ord("u"): USER, ord("a"): ASSISTANT}

#: A turn in a signature: the initial of its role, in upper case if it breaks
#: off; ``-`` for one that must go and ``o`` or ``O`` for other roles.
GONE = ord("-")

#: Rows that a worker hands on at once.
OUTPUT_ROWS = 1000

#: White space; a text of nothing else is blank.
SPACE = r"' \t\n\u000B\f\r'"

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
NUMBERS = (*COUNTS, "cost")


class Automaton:
    """Cheapest edits from every suffix of sorted signatures.

    Signatures are added back to front and in order, so those that share a
    suffix follow each other.  Only the nodes of the last signature are kept:
    one per suffix, holding for each grammar state the cost to go and the edits
    as a linked list, whose rest belongs to other nodes.
    """

    def __init__(self) -> None:
        self.symbols = b""
        self.nodes = [self._with_inserts([(0, None), None, None, (0, None)])]
        self.built = 1

    @staticmethod
    def _with_inserts(best: list) -> list:
        """Also lets a missing turn be inserted; ties go to the edit whose letter comes first."""
        def better(state: int, then) -> tuple | None:
            now = best[state]
            if then is None or now is not None and (now[0], now[1][0] if now[1] else "") <= (then[0] + INSERT, "I"):
                return now
            return then[0] + INSERT, ("I", then[1])

        user, assistant = better(USER, best[ASSISTANT]), better(ASSISTANT, best[USER])
        return [better(START, user), better(SYSTEM, user), user, assistant]

    def _node(self, symbol: int, rest: list) -> list:
        """The node of a suffix that starts with ``symbol`` and goes on with ``rest``."""
        role, extra = INITIALS.get(symbol | 32), BROKEN_OFF if symbol < 97 else 0
        best = []
        for state in range(4):
            edits = [(rest[state][0] + DELETE, ("D", rest[state][1]))]
            if symbol != GONE:
                wanted = NEXT[state]
                if role == wanted or role == SYSTEM and state == START:
                    edits.append((rest[role][0] + extra, ("K", rest[role][1])))
                edits.append((rest[wanted][0] + REROLE + extra, ("R", rest[wanted][1])))
            best.append(min(edits, key=lambda edit: (edit[0], edit[1][0])))
        return self._with_inserts(best)

    def cheapest(self, backwards: bytes) -> tuple[int, str]:
        """Cost and letters of the cheapest edits for a signature given back to front."""
        shared = len(os.path.commonprefix([self.symbols, backwards]))
        del self.nodes[shared + 1:]
        for symbol in backwards[shared:]:
            self.nodes.append(self._node(symbol, self.nodes[-1]))
        self.built += len(backwards) - shared
        self.symbols = backwards
        cost, edits = self.nodes[-1][START]
        letters = []
        while edits:
            letters.append(edits[0])
            edits = edits[1]
        return cost, "".join(letters)


def _with_faults(turns: DataFrame) -> DataFrame:
    """Adds ``digest``, which orders turns of equal number and role, and each turn's ``symbol`` and faults."""
    said = F.expr(f"trim(TRAILING {SPACE} FROM text)")
    known = turns.select("conv_id", "turn", "role", F.md5(F.col("text").cast("binary")).alias("digest"),
                         (said == "").alias("blank"), (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("open"))
    seen = F.expr("row_number() OVER (PARTITION BY conv_id, role, digest ORDER BY turn NULLS FIRST) > 1")
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return known.withColumn("again", seen & ~F.col("blank")).withColumn(
        "truncated", F.col("open") & ~F.col("blank") & ~F.col("again")).withColumn(
        "letter", letter).withColumn("symbol", F.ascii(
            F.when(F.col("blank") | F.col("again"), "-").when(F.col("truncated"), F.upper("letter")).otherwise(
                F.col("letter"))))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order: counts and the signature, back to front."""
    for table in whole_groups(batches, "conv_id"):
        ids = table.column("conv_id").combine_chunks()
        codes = ids.dictionary_encode("encode").indices.to_numpy()
        new = np.concatenate([[True], codes[1:] != codes[:-1]])
        starts = np.flatnonzero(new)
        number = np.cumsum(new) - 1

        def count(flags: np.ndarray) -> pa.Array:
            return pa.array(np.bincount(number[flags], minlength=len(starts)).astype(np.int64))

        column = {name: table.column(name).to_numpy() for name in ("blank", "again", "truncated", "letter", "symbol")}
        pair = column["letter"][:-1].astype(np.int64) * 256 + column["letter"][1:]
        legal = np.isin(pair, [int.from_bytes(p) for p in (b"su", b"ua", b"au")])
        turns = table.column("turn")
        known = np.flatnonzero(turns.is_valid().to_numpy())
        gaps = np.zeros(len(starts), np.int64)
        if len(known):
            values, owner = turns.drop_null().to_numpy(), number[known]
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            last = np.concatenate([first[1:], [len(owner)]]) - 1
            steps = np.concatenate([[True], (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])])
            gaps[owner[first]] = values[last] - values[first] + 1 - np.add.reduceat(steps.astype(np.int64), first)
        symbols = column["symbol"].astype(np.uint8)[::-1].tobytes()
        ends = len(symbols) - starts
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(starts)), pa.array(gaps), count(column["blank"]), count(column["again"]),
             count(column["truncated"]), count(np.concatenate([[False], ~legal & ~new[1:]])),
             pa.array([symbols[a:b] for a, b in zip([*ends[1:], 0], ends)], pa.binary())],
            names=["conv_id", *COUNTS, "backwards"])


def _priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds cost and edits to conversations that come sorted by signature."""
    automaton, last = Automaton(), None
    for batch in batches:
        costs, audits = [], []
        for backwards in batch.column("backwards").to_pylist():
            if backwards != last:
                last, (cost, audit) = backwards, automaton.cheapest(backwards)
            costs.append(cost)
            audits.append(audit)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         names=["conv_id", *COUNTS, "cost", "audit"])


def _filled(turns: DataFrame) -> DataFrame:
    """A missing role or text becomes one space."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"))


def cheapest_edits(turns: DataFrame) -> DataFrame:
    """Per conversation: counts of faults, the least cost and the edits (``audit``).

    ``turns`` has ``conv_id, turn, role, text``.  A turn's first fault counts:
    ``blank`` text, ``duplicate`` of an earlier turn's role and text, or
    ``truncated``, which means that it doesn't end in ``.``, ``!`` or ``?``.  ``illegal`` counts
    neighbours whose roles can't follow each other, ``gaps`` the missing turn
    numbers.  The letters of ``audit`` are Keep, Rerole, Delete and Insert.

    Turns without a number come first; equal numbers are ordered by role, then
    by a digest of the text.  A worker holds the signature of one conversation
    at a time, a byte a turn, and never its texts.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    counts = f"conv_id {id_type}, " + ", ".join(f"{name} long" for name in COUNTS)
    ordered = _with_faults(_filled(turns)).withColumn("letter", F.ascii("letter")).select(
        "conv_id", "turn", "role", "digest", "blank", "again", "truncated", "letter", "symbol").repartition(
        "conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest")
    summed = ordered.mapInArrow(_summed, f"{counts}, backwards binary")
    # The id keeps conversations of one frequent signature from meeting in one task.
    return summed.repartitionByRange("backwards", "conv_id").sortWithinPartitions("backwards").mapInArrow(
        _priced, f"{counts}, cost long, audit string")


def _edited(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn after the edits."""
    state = SYSTEM if (len(audit) - audit.count("D")) % 2 else START
    opening = state == SYSTEM
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if opening:
            opening = False
        else:
            state = NEXT[state]
        yield role if edit == "K" else ROLES[state], text


def _with_texts(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """Every conversation's edits followed by its turns in order, in one task."""
    texts = _filled(turns).withColumn("digest", F.md5(F.col("text").cast("binary")))
    return edits.withColumn("is_turn", F.lit(False)).unionByName(
        texts.withColumn("is_turn", F.lit(True)), allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "digest")


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str]]]]:
    """A conversation's edits and an iterator over the role and text of its turns."""
    rows = (row for batch in batches for part in range(0, len(batch), 1000)
            for row in batch.slice(part, 1000).to_pylist())
    for _, group in groupby(rows, lambda row: row["conv_id"]):
        yield next(group), ((row["role"], row["text"]) for row in group)


def _in_batches(rows: Iterator[tuple], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    arrow = to_arrow_schema(schema)
    while held := list(islice(rows, OUTPUT_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), arrow)],
                                         schema=arrow)


def _schema(turns: DataFrame, others: str) -> T.StructType:
    return T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), *T.StructType.fromDDL(others)])


def repair_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after the cheapest edits: ``conv_id, place, role, text``."""
    schema = _schema(turns, "place long, role string, text string")

    def repair(batches):
        yield from _in_batches(((edits["conv_id"], place, role, text) for edits, said in _by_conversation(batches)
                                for place, (role, text) in enumerate(_edited(edits["audit"], said))), schema)

    return _with_texts(turns, cheapest_edits(turns)).mapInArrow(repair, schema)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cost, edits and a digest of the repaired turns per conversation.

    The digest covers ``role:text`` of every turn, joined by newlines.
    ``conversations`` may name more ids (``conv_id``); those without turns get
    zeros, no edits and the digest of an empty string.
    """
    edits = cheapest_edits(turns)
    schema = _schema(turns, ", ".join(f"{name} long" for name in NUMBERS) + ", audit string, repaired_sha256 string")
    if conversations is not None:
        edits = stored(edits, "edits")
        ids = conversations.select(F.col("conv_id").alias("id")).distinct()
        absent = ids.join(edits, edits["conv_id"].eqNullSafe(ids["id"]), "left_anti")
        edits = edits.unionByName(absent.select(F.col("id").alias("conv_id"), *[
            F.lit(0).cast("long").alias(name) for name in NUMBERS], F.lit("").alias("audit")))

    def digest(batches):
        def digests():
            for edits, said in _by_conversation(batches):
                found = sha256()
                for place, (role, text) in enumerate(_edited(edits["audit"], said)):
                    found.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                yield *(edits[name] for name in ("conv_id", *NUMBERS, "audit")), found.hexdigest()

        yield from _in_batches(digests(), schema)

    return _with_texts(turns, edits).mapInArrow(digest, schema)
