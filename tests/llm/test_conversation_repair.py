"""Conversation repair against a search over all edits.  All chat turns here are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

import pytest

from tillroll.llm.conversation_repair import Automaton, cheapest_edits, repair_report, repair_turns

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def _searched(turns: list[tuple[str, str, bool, bool]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Least cost, then least letters: tries all edits in that order.

    A turn is (role, text, must go, breaks off).
    """
    waiting = [(0, "", 0, "", ())]
    most = 3 * len(turns)
    while waiting:
        cost, letters, at, initials, out = heappop(waiting)
        if at == len(turns) and SOUND.fullmatch(initials):
            return cost, letters, list(out)
        edits = [("I", INSERT, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            role, text, gone, broken = turns[at]
            edits.append(("D", 3, None, None))
            if not gone:
                edits += [("K", int(broken), role, text), *(("R", 2 + broken, r, text) for r in ("user", "assistant"))]
        for letter, price, role, text in edits:
            more = initials + (role or "")[:1]
            # Nothing that is no start of a sound conversation can become one.
            if cost + price <= most and re.fullmatch(r"s?(ua)*u?", more) and not (role and not role[:1].strip()):
                heappush(waiting, (cost + price, letters + letter, at + (letter != "I"), more,
                                   out + (((role, text),) if role else ())))
    raise AssertionError("deleting everything is always possible")


INSERT = 2


def _expected(turns: list[tuple]) -> tuple:
    turns = sorted(((t if t is not None else -1, r if r is not None else " ", x if x is not None else " ")
                    for t, r, x in turns))
    seen, judged, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in turns:
        said = text.strip(" \t\n\v\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else (
            "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        judged.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    numbers = [t for t, _, _ in turns if t >= 0]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    cost, letters, out = _searched(judged)
    digest = sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return gaps, *counts.values(), sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, digest


@pytest.fixture(scope="module")
def talks() -> dict[int | None, list[tuple]]:
    """Random short talks with faults, missing values, unknown roles and gaps; turn numbers don't repeat."""
    draw = random.Random(5)
    texts = ["Hi.", "Yes!", "é ok?", "no end", "", " \n", None, "Hi."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    found = {i: [(turn, draw.choice(roles), draw.choice(texts)) for turn in draw.sample(range(9), draw.randrange(1, 6))]
             for i in range(60)}
    found[60] = [(None, "user", "Hi."), (1, "assistant", "Hi.")]
    found[61] = [(None, "system", "Hi.")]
    found[None] = [(3, "user", "Hi."), (4, "user", "Hi.")]
    return found


@pytest.fixture(scope="module")
def turns(spark, talks):
    return spark.createDataFrame([(i, *turn, "x") for i, said in talks.items() for turn in said], SCHEMA).repartition(4)


def test_repairs_equal_the_cheapest_of_all_edits(spark, turns, talks):
    more = spark.createDataFrame([(1,), (1,), (99,), (None,)], "conv_id long")
    rows = {row[0]: tuple(row[1:]) for row in repair_report(turns, more).collect()}
    assert rows.pop(99) == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert rows == {i: _expected(said) for i, said in talks.items()}


def test_repaired_turns_are_sound_and_keep_their_texts(turns):
    said = {}
    for row in sorted(repair_turns(turns).collect(), key=lambda r: (r.conv_id is None, r.conv_id, r.place)):
        said.setdefault(row.conv_id, []).append((row.role, row.text))
    assert all(SOUND.fullmatch("".join(role[0] for role, _ in talk)) for talk in said.values())
    assert said[60] == [("user", "Hi."), ("assistant", "Hi.")]


def test_no_turns_give_no_conversations(turns):
    assert repair_report(turns.where("conv_id = -1")).count() == 0
    assert cheapest_edits(turns.where("conv_id = -1")).columns[-1] == "audit"


def test_shared_endings_are_worked_out_once_and_long_talks_finish():
    automaton = Automaton()
    talks = sorted({(b"ua" * n)[::-1] for n in range(1, 200)} | {(b"sU" + b"ua" * n)[::-1] for n in range(1, 200)})
    assert [automaton.cheapest(talk)[0] for talk in talks].count(0) == 199
    # One node per turn of the longest talk and two more for each opening; not one per turn of every talk.
    assert automaton.built <= 400 + 2 * 200
    assert automaton.cheapest(b"au" * 50_000) == (0, "K" * 100_000)
