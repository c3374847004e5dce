"""Ranked search against scoring every document for every item. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from careflow.llm import lexical_search

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def _ranking(documents: list, items: list, best: int) -> set:
    terms = [(i, Counter(TERM.findall((t or "").encode().lower()))) for i, t in documents]
    lengths = [sum(c.values()) for _, c in terms]
    number, total = sum(n > 0 for n in lengths), sum(lengths)
    holders = Counter(t for _, c in terms for t in c)
    out = set()
    for item, text in items:
        asked = Counter(TERM.findall((text or "").encode().lower()))
        scores = []
        for (doc, c), n in zip(terms, lengths):
            norm = 25 + 75 * n * number // total
            weight = lambda t: math.floor(1000 * math.log((2 * number + 2) / (2 * holders[t] + 1)))
            scores.append((-sum(r * weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t, r in asked.items() if c[t]), doc))
        out |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:best], 1)}
    return out


@pytest.mark.parametrize("bundle, owners", [(256, 3), (4, 5), (1, 1)])
def test_ranks_equal_those_of_scoring_everything(spark, monkeypatch, bundle, owners):
    """Words of very unequal frequency, copies with equal scores, null, empty and very long texts."""
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", bundle)
    rng = random.Random(2)
    words = [f"W{i}" if i % 3 else f"é{i}" for i in range(300)]
    say = lambda n: " ".join(words[min(int(rng.paretovariate(0.6)), 299)] for _ in range(n))
    texts = [say(rng.randint(1, 60)) for _ in range(400)] + [None, "", " .-\n", "w1 " * 5000, say(20_000)] + ["w7 w8 w250"] * 30
    documents = list(enumerate(texts))
    items = [(i, say(rng.randint(1, 30))) for i in range(12)] + [(20, None), (21, "?!"), (22, "nowhere"), (23, "w250 W250 w7"), (24, texts[5])]
    frame = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, item string").repartition(7)
    found = lexical_search.search(frame, spark.createDataFrame(items, "item_id int, text string"), owners=owners)
    got = list(map(tuple, found.collect()))
    assert len(got) == len(set(got)) and set(got) == _ranking(documents, items, 10)


def test_odd_tables(spark):
    """Repeated rows are items and documents of their own; missing ids are kept; empty tables give no results."""
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("x", "a"), ("x", "a"), (None, "c c")], "item_id string, text string")
    got = lexical_search.search(documents, items, best=2).collect()
    assert sorted((str(r["item_id"]), r["rank"], r["doc_id"]) for r in got if r["rank"] == 1) == [("None", 1, 2), ("x", 1, None), ("x", 1, None)]
    assert len(got) == 5
    assert lexical_search.search(documents.limit(0), items).collect() == []
    assert lexical_search.search(documents, items.limit(0)).collect() == []


def test_terms_are_counted_like_they_are_matched(spark):
    """Letters of either case, digits and non-ASCII text form terms; texts without one are not counted."""
    texts = ["Ab9 é-É", "a a a", None, "", " .-\n", "x"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    assert lexical_search.term_totals(rows) == (3, 7)
    assert lexical_search.term_totals(rows.limit(0)) == (0, 0)
