"""Verdicts on made-up documents: the source decides about suspicious ones."""

from __future__ import annotations

import pytest

from tillroll.llm.source_quality import keep_good, quality_report

PLAIN = " ".join(f"word{i}" for i in range(60))
ODD = PLAIN + " " + "# " * 20
SCHEMA = "doc_id long, text string, source string, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = []
    for source in range(20):
        # One source in twenty fails half the time, the others 1 in 25.
        rows += [(ODD if i % (2 if source == 0 else 25) == 0 else PLAIN, f"s{source}") for i in range(100)]
    rows += [(ODD, "tiny"), (ODD, None), ("short", "s1"), (None, "s1"), ("one two three " * 30, "s1")]
    return spark.createDataFrame([(i, text, source, "x") for i, (text, source) in enumerate(rows)], SCHEMA)


def test_the_same_text_stays_on_a_good_source_and_goes_on_a_bad_one(docs):
    found = {r.doc_id: r.kept for r in quality_report(docs).collect()}
    by_source = {}
    for row in docs.where(docs.text == ODD).collect():
        by_source.setdefault(row.source, set()).add(found[row.doc_id])
    assert by_source.pop("s0") == {False}
    # A source of one document follows what is usual, and so do rows without a source.
    assert set(map(tuple, by_source.values())) == {(True,)}
    assert [found[i] for i in range(2002, 2005)] == [False] * 3
    assert all(found[r.doc_id] for r in docs.where(docs.text == PLAIN).collect())


def test_good_documents_keep_their_columns(docs):
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in quality_report(docs).where("kept").collect()}
    assert keep_good(docs.limit(0)).isEmpty() and quality_report(docs.limit(0)).isEmpty()


def test_equal_sources_drop_nothing_that_is_only_suspicious(docs):
    assert quality_report(docs.where("source in ('s1', 's2', 's3') and text like '%#%'")).where("not kept").isEmpty()
