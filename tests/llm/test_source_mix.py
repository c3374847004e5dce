"""Mixing sources to target weights, against a plain restatement. All documents are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from careflow.llm import source_mix

SIZES = "key long, doc_id long, source string, size long"


def _targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Deals the words out by weight, again and again, until no source is above its limit."""
    target, left, open_ = {}, share * sum(sizes.values()), set(sizes)
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weights[s] * level for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


@pytest.fixture(scope="module")
def mixed(spark):
    """A source with most of the words, some of few words, one without any and one without a name."""
    rng = random.Random(1)
    names = ["big"] * 600 + ["mid"] * 200 + ["few"] * 3 + ["none"] * 2 + [None] * 40
    rows = [(i, i, s, 0 if s == "none" else rng.choice([0, 1, 40, 90, 700])) for i, s in enumerate(names)]
    rows[7] = (7, 7, "big", 50_000)
    sizes = spark.createDataFrame(rows, SIZES).persist()
    targets = source_mix.source_targets(sizes, source_mix.repeating_weights(sizes, [5, 2, 1])).persist()
    return sizes, targets, source_mix.mix_sources(sizes, targets, block_words=64).persist()


def test_targets_stop_at_the_limit_of_a_source(mixed):
    sizes, targets, _ = mixed
    totals = Counter()
    for r in sizes.collect():
        totals[r["source"]] += r["size"]
    weights = dict(zip(["big", "few", "mid", "none", None], [5, 2, 1, 5, 2]))
    expected = _targets(totals, weights, 1.5, 2)
    got = {r["source"]: (r["source_size"], r["target"]) for r in targets.collect()}
    assert got == {s: (totals[s], pytest.approx(expected[s])) for s in totals}


def test_every_source_gives_its_target_in_equal_shares_of_its_documents(mixed):
    sizes, targets, mix = mixed
    size = {r["key"]: (r["source"], r["size"]) for r in sizes.collect()}
    times = {key: Counter() for key in size}
    taken = Counter()
    for r in mix.collect():
        times[r["key"]].update(range(r["first_word"], r["first_word"] + r["n_words"]))
        taken[size[r["key"]][0]] += r["n_words"]
    for row in targets.collect():
        assert taken[row["source"]] == int(row["target"])
        reads = {times[k][w] for k, (s, n) in size.items() if s == row["source"] for w in range(n)}
        assert not reads or max(reads) - min(reads) <= 1 and max(reads) <= 2


def test_all_stretches_of_the_mix_have_the_shares_of_the_whole(mixed):
    sizes, targets, mix = mixed
    source = {r["key"]: r["source"] for r in sizes.collect()}
    share = {r["source"]: r["target"] for r in targets.collect()}
    total = sum(share.values())
    order = sorted(mix.collect(), key=lambda r: (r["position"], r["place"]))
    slots = {r["position"]: source[r["key"]] for r in order}
    run = [slots[p] for p in sorted(slots)]
    for low in range(0, len(run) - 200, 100):
        part = Counter(run[low : low + 200])
        assert all(abs(part[s] / 200 - share[s] / total) < 0.04 for s in share)
    assert all(sum(r["n_words"] for r in order if r["position"] == p) <= 64 for p in list(slots)[:50])


def test_reruns_agree_and_other_seeds_differ(mixed):
    sizes, targets, mix = mixed
    again, other = source_mix.mix_sources(sizes, targets, 64), source_mix.mix_sources(sizes, targets, 64, seed=1)
    assert sorted(again.collect()) == sorted(mix.collect()) != sorted(other.collect())


def test_odd_tables(spark):
    """Missing texts and sources, repeated rows, names used inside the operator, and an empty table."""
    schema = "doc_id long, source string, text string, size string, key string, weight string"
    rows = [(1, None, "a b\tc", "x", "y", "z"), (1, None, "a b\tc", "x", "y", "z"), (None, "s", None, "x", "y", "z"), (3, "s", "é é d", "x", "y", "z")]
    for documents, words in ((spark.createDataFrame(rows, schema), 8), (spark.createDataFrame([], schema), 0)):
        sizes = source_mix.document_sizes(documents)
        targets = source_mix.source_targets(sizes, source_mix.repeating_weights(sizes, [1]))
        assert sum(r["size"] for r in sizes.collect()) == words
        assert sum(r["n_words"] for r in source_mix.mix_sources(sizes, targets).collect()) == words * 1.5
    unweighted = source_mix.source_targets(sizes, spark.createDataFrame([], "source string, weight double"))
    assert unweighted.count() == 0
