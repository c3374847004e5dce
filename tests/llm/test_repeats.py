"""Repeated windows around common phrases, against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from careflow.llm import byte_dedup, passage_dedup, repeats


@pytest.mark.parametrize("tokens, size, gram", [(passage_dedup._words, 20, 7), (byte_dedup._bytes, 100, 32)])
def test_surroundings_of_common_phrases(spark, monkeypatch, tokens, size, gram):
    """A phrase stands in all texts, and some share a little or much of what is before or behind it; others repeat it in a row."""
    monkeypatch.setattr(repeats, "CROWD", 0)
    monkeypatch.setattr(repeats, "COUNTED", 1)
    rng = random.Random(8)
    say = lambda n: "".join(rng.choice("abcdefghij") + rng.choice(" kl ") for _ in range(n)).split()
    phrase, common = say(60), say(200)
    texts = []
    for i in range(120):
        before, behind, cut = say(60), say(60), rng.randint(1, 40)
        if i % 4 == 1:
            before[-cut:] = common[100 - cut : 100]
        if i % 4 == 2:
            behind[:cut] = common[100 : 100 + cut]
        texts.append(" ".join(before + phrase[: rng.choice([8, 14, 19])] * (1 + (i % 10 == 3) * 4) + behind))
    split = str.split if size == 20 else lambda t: t.encode()
    expected, seen = {}, set()
    for key, text in enumerate(texts):
        values, gone = split(text), set()
        for start in range(len(values) - size + 1):
            part = tuple(values[start : start + size])
            if part in seen:
                gone.update(range(start, start + size))
            seen.add(part)
        expected[key] = gone
    documents = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    got = {key: set() for key in expected}
    for r in repeats.repeated_spans(documents, tokens, size, gram, lambda batches: iter(())).collect():
        got[r["key"]].update(range(r["start"], r["end"]))
    assert got == expected and any(expected.values())


def test_a_phrase_said_over_and_over_lists_each_window_once():
    """Both texts hold nine different windows: the later text and the end of the earlier one are a single run each."""
    passage = [{"start": 0, "count": 1701, "gram": 5}]
    asked = pa.array([passage, passage], pa.list_(pa.struct({"start": pa.int32(), "count": pa.int32(), "gram": pa.int64()})))
    batch = pa.RecordBatch.from_arrays([pa.array([7, 3]), pa.array(["so it is " * 200] * 2), asked], ["key", "text", "asked"])
    (found,) = repeats._windows(byte_dedup._bytes, 100)(iter([batch]))
    rows = found.to_pylist()
    assert [(r["key"], r["start"], r["end"]) for r in rows if r["content"] is None] == [(7, 0, 1800), (3, 9, 1800)]
    assert [(r["key"], r["start"], r["end"]) for r in rows if r["content"] is not None] == [(3, i, i + 100) for i in range(9)]
