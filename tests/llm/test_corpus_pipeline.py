"""The stages of the corpus pipeline one after the other, on small texts made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, taken string, component_id string, words string"


def _text(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(3, 9))) for _ in range(words))


def _write(spark, folder: str, docs: list[tuple]) -> None:
    rows = [(n, text, None, source, len(text or ""), "own", "own", "own", "own") for n, text, source in docs]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, int("zurgle" in (text or ""))) for n, text, _ in docs if n is not None]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, _text(1, 40)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, scratch):
    docs = [(n, _text(100 + n, 60), "ab"[n % 2]) for n in range(60)]
    docs += [(100 + n, f"{_text(300 + n, 30)} zurgle zurgle zurgle {_text(400 + n, 3)}", "a") for n in range(40)]
    docs += [(200, docs[0][1], "b"), (201, f"{_text(2, 20)} {_text(1, 40)}", "a"), (202, None, None), (203, "", "a"), (3, docs[3][1], "b"), (None, "no id", "a")]
    _write(spark, f"{scratch}/some", docs)
    found = corpus_pipeline.run(spark, f"{scratch}/some").collect()
    ids = [row.doc_id for row in found]
    assert len(ids) == len(set(ids)) and not {200, 201, 202, 203, None} & set(ids)
    assert not any("zurgle" in row.text for row in found)
    # Clean documents stay as they are, and their other columns too.
    texts = {n: text for n, text, _ in docs[:60]}
    assert len(ids) >= 40 and all(row.text == texts[row.doc_id] and row.words == "own" and row.taken > 0 for row in found)


def test_no_documents(spark, scratch):
    _write(spark, f"{scratch}/none", [])
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
