"""The corpus pipeline in sequence, on made-up documents with a case for every step."""

from __future__ import annotations

import random

import corpus_pipeline
from tillroll.llm import similar_documents


def _prose(seed: int, words: int = 90) -> str:
    draw = random.Random(seed)
    return "".join(f"w{draw.randrange(4000)}{chr(10) if i % 15 == 14 else ' '}" for i in range(words))


def _write(spark, folder, docs, items) -> str:
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs.items()], schema).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_step_takes_effect_and_leaves_other_results_alone(spark, tmp_path):
    item = _prose(500, 20).replace("\n", " ")
    docs = {i: _prose(i) for i in range(20)}
    docs |= {30: "too short", 31: docs[3].replace("\n", " "), 32: docs[4].split("\n")[0] + "\n" + _prose(32), 33: item + _prose(33),
             34: None}
    root = _write(spark, tmp_path, docs, [(1, item)])
    groups = similar_documents.document_groups(spark.read.parquet(f"{root}/documents.parquet"))
    pieces = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in pieces.collect()} == {*range(20), 32}
    # A result from before the run can still be read, after it too.
    assert {r.doc_id: r.component_id for r in groups.collect()}[31] == 3


def test_empty_tables_pass_all_steps(spark, tmp_path):
    docs = _write(spark, tmp_path, {}, [])
    assert corpus_pipeline.run(spark, docs).isEmpty()
