"""Spelling variants against a search through all pairs of words. All words are made up for the tests."""

from __future__ import annotations

import random

import pytest

from careflow.llm import spelling


def _one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    longer, shorter = sorted((a, b), key=len, reverse=True)
    return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def _groups(counts: dict[str, int], times: int) -> dict:
    near = {w: [v for v in counts if _one_apart(w, v)] for w in counts}
    form = {w: min(found, key=lambda v: (-counts[v], v), default=None) for w, found in near.items()}
    form = {w: f if f and counts[f] >= times * counts[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_groups_equal_a_search_through_all_pairs(spark):
    """Runs of one letter, equal counts, chains of forms, and a very long word with a variant."""
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): 5 ** rng.randint(1, 6) for _ in range(900)}
    counts |= {"a" * n: 5**n for n in range(1, 9)} | {"xy" * 3000: 500, "xy" * 3000 + "x": 5, "\U0001d51eb": 7, "b": 40}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(frame, fewest=5, shortest=1, times=5).collect()}
    assert got == _groups(counts, 5)


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_WORDS_AT_ONCE", 2)
    texts = ["Été ÉTÉ a1b", None, "", "a\nA÷", "été"]
    documents = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    expected = {"Été": 1, "ÉtÉ": 1, "été": 1, "a": 2, "b": 1, "a÷": 1}
    assert dict(map(tuple, spelling.count_words(documents).collect())) == expected


@pytest.mark.parametrize("rows", [[], [(None, 9), ("ab", 9), ("abcdef", None), ("abcdeg", 4)]])
def test_nothing_to_group(spark, rows):
    """Empty tables, and rows without a word, without a count or below the limits."""
    assert spelling.group_variants(spark.createDataFrame(rows, "word string, n long")).collect() == []
