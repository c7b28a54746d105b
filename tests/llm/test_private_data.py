"""Personal data in texts.  All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tillroll.llm.private_data import (KINDS, SpanField, candidates, clear_stretches, find_private_data, find_spans,
                                       fit_field, passes_luhn, pattern_spans, private_data_report)


def _number(draw: random.Random, valid: bool) -> str:
    while True:
        digits = f"4{draw.randrange(10 ** 15):015d}"
        if passes_luhn(digits) == valid:
            return digits


def _things(draw: random.Random) -> dict[str, str]:
    return {"email": f"jo.{draw.randrange(99)}@mail{draw.randrange(9)}.example.com",
            "ip": ".".join(str(draw.randrange(256)) for _ in range(4)), "card": _number(draw, True),
            "phone": f"+1 ({draw.randrange(100, 999)}) 555-{draw.randrange(1000, 9999)}"}


@pytest.fixture(scope="module")
def texts() -> list[str]:
    draw = random.Random(2)
    return [f"so {draw.choice(list(_things(draw).values()))} or {_number(draw, False)} on 12 5 a{draw.randrange(10 ** 9)}"
            for _ in range(300)]


@pytest.fixture(scope="module")
def field(texts) -> SpanField:
    return fit_field([s for text in texts for s in clear_stretches(text)])


def _plain(text: str) -> list[tuple[int, int, int]]:
    """The patterns as they are, without regard to time."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m.group())
        doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
        if 14 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_patterns_find_what_plain_ones_find(texts):
    draw = random.Random(4)
    noise = ["".join(draw.choice("@@a.b-+ 1234567890(") for _ in range(draw.randrange(60))) for _ in range(5000)]
    for text in [*texts, *noise, "a@b.c_d@e.f g@h i@@j.k @l.m", "", "000001.2.3.0255 4" + "0" * 15 + "2"]:
        assert pattern_spans(text)[0] == _plain(text)


def test_neighbours_that_patterns_take_for_one_are_told_apart(field):
    draw = random.Random(9)
    for _ in range(50):
        one, two = _things(draw), _things(draw)
        for pair in ("card", "card"), ("phone", "ip"), ("phone", "card"):
            parts = [one[pair[0]], two[pair[1]]]
            text = "é to " + " ".join(parts) + " and"
            assert [(k, text[a:b]) for k, a, b, _ in find_spans(text, field)] == list(zip(pair, parts))
    wrong = f"{_number(draw, False)} {_number(draw, False)}"
    for text in (wrong, "2023-01-01 10:45:12 12 15 1234567", "1 2 3 4 5 6 7 8 9 10 11 12", "x" * 50):
        assert find_spans(text, field) == []


def test_best_spans_equal_the_best_of_all_sets(field):
    draw = np.random.default_rng(3)
    for text in ("+1 (743) 555-3824 4111", "1.2.3.4 1.2.3.4.5", "a@b.com 1234567-89"):
        starts, spans = candidates(text)
        rough = SpanField({f: i for i, f in enumerate(sorted({f for *_, fs in spans for f in fs}))},
                          np.zeros((0, 4)), draw.normal(0, 1, (5, 4)))
        rough.weights = draw.normal(0, 1, (len(rough.features) + 1, 4))

        def total(chosen):
            last, found = 0, 0.0
            for (_, _, features), kind in chosen:
                found += sum(rough.weights[rough.features[f], kind] for f in features) + rough.follows[last, kind]
                last = kind + 1
            return found

        sets = [[]]
        for size in (1, 2):
            for some in itertools.combinations(sorted(spans), size):
                if all(a[1] <= b[0] for a, b in zip(some, some[1:])):
                    sets += [list(zip(some, kinds)) for kinds in itertools.product(range(4), repeat=size)]
        found = rough.best_spans(text)
        at = {(starts[i], starts[j]): (i, j, f) for i, j, f in spans}
        assert total([(at[s, e], kind) for s, kind, e in found]) >= max(map(total, sets)) - 1e-9


def test_endless_runs_finish(field):
    for text in ("x" * 200_000, "1" * 200_000, "a@" * 20_000, "1." * 20_000, "(" * 50_000, "1 " * 5000):
        find_spans(text, field)


def test_report_covers_odd_rows_and_clashing_names(spark, texts):
    odd = [None, "", "é +1 (826) 555-4081 190.137.223.204 du", "@", "jo@mail.example.com jo@mail.example.com"]
    rows = [(i, text, "x", "y") for i, text in enumerate([*odd, *texts])] + [(None, texts[0], "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, result string")
    found = {row.doc_id: row for row in private_data_report(docs).collect()}
    assert found[0][1:] == found[1][1:] == (0, 0, 0, 0, sha256(b"").hexdigest(), "")
    assert found[2].spans == "phone:2:19,ip:20:35" and found[2].n_phone == 0
    assert found[2].base_sha256 == sha256(b"ip:20:35").hexdigest()
    for row in rows[5:-1]:
        base = _plain(row[1])
        assert found[row[0]][1:5] == tuple(sum(k == kind for _, k, _ in base) for kind in range(len(KINDS)))
    assert find_private_data(docs).select("document.*").columns == docs.columns
    assert private_data_report(docs.limit(0)).count() == 0
