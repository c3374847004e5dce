"""Toxicity grammar and what it learns from labels. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from careflow.llm import toxicity

LABELS = "doc_id long, toxic int"


def _scores(spark, model, texts) -> dict:
    rows = toxicity.score_toxicity(spark.createDataFrame([(t, 9.0) for t in texts], "text string, score double"), model)
    assert rows.columns == ["text", "score"]
    return {r["text"]: r["score"] for r in rows.collect()}


def test_threats_count_by_whom_they_are_aimed_at(spark):
    model = toxicity.fit_toxicity(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], LABELS))
    s = _scores(spark, model, ["I will kill you", "I will not kill you", "she said I will kill you", "kill the lights", "kill the lights. You see", None, ""])
    assert s["I will kill you"] > 0.8
    assert max(v for k, v in s.items() if k != "I will kill you") < 0.3
    assert s[None] == s[""] == min(s.values())


def test_words_learned_from_labels(spark):
    """An unknown insult, an unknown threat and the stem of an inflected insult, told apart on unseen texts."""
    rng = random.Random(4)
    filler = [a + b for a in "ka lo mi nu re".split() for b in "dan fel gor his jup".split()]

    def text(kind: int) -> str:
        words = rng.choices(filler, k=40)
        for at in range(5, 40, 9):
            words[at] = ["zorgle", "blarf you", "quimp" + "".join(rng.choices("aeiou", k=3)), words[at]][kind]
        return " ".join(words)

    rows = [(i, text(i % 4 if i % 2 else 3)) for i in range(400)]
    labels = [(i, int(t != 3)) for i, t in ((i, i % 4 if i % 2 else 3) for i in range(400))] + [(None, 1), (1, None), (999, 1)]
    rows += [(i, text(i % 3)) for i in range(400, 460)]
    labels += [(i, 1) for i in range(400, 460)] + [(400, 1)]
    documents = spark.createDataFrame([*rows, (None, "zorgle"), (461, None)], "doc_id long, text string")
    model = toxicity.fit_toxicity(documents, spark.createDataFrame(labels, LABELS))
    kinds = dict(zip(model.lexicon.prints.tolist(), model.lexicon.symbols.tolist()))
    assert kinds[toxicity._word_print("zorgle")] == toxicity.INSULT
    assert kinds[toxicity._word_print("blarf")] == toxicity.THREAT
    unseen = {text(kind): kind for kind in (0, 1, 2, 3) for _ in range(20)}
    assert all((score >= 0.3) == (unseen[t] != 3) for t, score in _scores(spark, model, unseen).items())


def test_long_texts_are_read_to_their_end(spark):
    model = toxicity.fit_toxicity(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], LABELS))
    calm = "a quiet day by the sea. " * 200_000
    found = spark.range(2).select(F.concat(F.lit(calm), F.when(F.col("id") == 1, "you worthless idiot").otherwise("")).alias("text"), "id")
    assert [r["score"] > 0.3 for r in toxicity.score_toxicity(found, model).orderBy("id").select("score").collect()] == [False, True]
