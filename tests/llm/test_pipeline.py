"""Every stage of the corpus pipeline on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

#: The further columns have names that the operators use for their own results.
COLUMNS = "doc_id long, text string, key string, kept string, n_removed string, root string, n_chars long, `a.b` string"


def _prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ba", "cor", "di", "fen", "gu", "lam"], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Benchmark items and labels that the stages read beside the documents."""
    root = tmp_path_factory.mktemp("tables")
    items = [("i1", " ".join(_prose(3).split()[40:60])), ("i2", None), ("i3", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root)


def _documents(spark, texts):
    rows = [(i, t, f"k{at}", "yes", "many", "r", 7, "x") for at, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def _kept(docs, stage, folder) -> dict:
    """The texts that a stage keeps by the number of their row; its other columns must be as before."""
    out = stage(docs.sparkSession, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all((r["kept"], r["n_removed"], r["root"], r["a.b"]) == ("yes", "many", "r", "x") for r in rows)
    return {int(r["key"][1:]): r["text"] for r in rows}


def test_quality_rules_drop_texts_without_prose(spark, folder):
    docs = _documents(spark, [(1, _prose(1)), (2, None), (3, ""), (None, _prose(2)), (4, "same words again " * 30), (1, _prose(1))])
    assert _kept(docs, corpus_pipeline.quality_rules, folder).keys() == {0, 3, 5}


def test_one_of_each_group_of_copies_stays(spark, folder):
    near = _prose(1).replace(_prose(1).split()[60], "changed", 1)
    docs = _documents(spark, [(5, _prose(1)), (2, near), (3, None), (4, ""), (7, _prose(2)), (7, _prose(2)), (8, "")])
    kept = _kept(docs, corpus_pipeline.near_dedup, folder)
    assert kept.keys() - {4, 5} == {1, 2, 3, 6} and len(kept) == 5


def test_repeated_text_is_cut_where_it_stands_again(spark, folder):
    shared, own = _prose(9, 60), _prose(8)
    docs = _documents(spark, [(1, f"{_prose(1)}\n{shared}"), (2, f"{own}|{shared}"), (3, shared), (4, None), (5, "")])
    kept = _kept(docs, corpus_pipeline.repeated_text, folder)
    assert kept == {0: f"{_prose(1)}\n{shared}", 1: f"{own}|", 3: None, 4: ""}


def test_documents_with_benchmark_passages_go(spark, folder):
    docs = _documents(spark, [(1, _prose(3)), (2, _prose(4)), (3, None), (4, "")])
    assert _kept(docs, corpus_pipeline.benchmark_leaks, folder).keys() == {1, 2, 3}


def test_all_stages_in_a_row(spark, folder):
    """Of seven documents two are sound and different; empty tables pass through as well."""
    texts = [(1, _prose(1)), (2, _prose(1)), (3, _prose(3)), (4, None), (5, "short"), (6, _prose(6)), (None, "")]
    for rows, left in ((texts, {1, 6}), ([], set())):
        _documents(spark, rows).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
        assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == left
