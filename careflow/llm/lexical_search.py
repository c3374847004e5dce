"""Ranked lexical search: the best documents for every item, by the rarity of the terms they share.

Pipelined term partitioning. The terms of all items are dealt to a few owners, rare terms first. A
bundle of items visits one owner after another, for one block of documents at a time, and carries
a sparse table of scores along. Each owner adds what its own terms contribute. When a bundle
leaves an owner, it drops the documents that can no longer be among the best, as enough others
of the block already score more than these could still reach. So documents that share only
common words with an item are hardly ever carried, and no result is lost.

Scores follow BM25 with integer contributions, so they are equal however the work is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.stored import keyed, stored
from careflow.llm.text_arrays import NOT_ALPHANUMERIC, text_slices

#: Length normalisation: documents of the mean length have 100, endless short ones 25.
LENGTH_SHARE = 75
OWNERS = 3
#: Items whose scores one task holds at once, for one block of documents.
BUNDLE_ITEMS = 256

_POSTINGS = "block long, term long, keys array<long>, times array<long>, lengths array<long>"
_CARRIED = "bundle long, block long, item long, keys array<long>, scores array<long>"


def term_totals(rows: DataFrame) -> tuple[int, int]:
    """How many texts of ``rows`` have a term, and how many terms all have, repeats included.

    Terms are the longest runs of ASCII letters, digits and all characters beyond ASCII.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], lower=True):
                counts = texts.spans(NOT_ALPHANUMERIC).counts
                yield pa.RecordBatch.from_pydict({"texts": [np.count_nonzero(counts)], "terms": [int(counts.sum())]})

    totals = rows.select("text").mapInArrow(counted, "texts long, terms long")
    return tuple(totals.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("texts", "terms")]).first())


def _postings(rows: DataFrame) -> DataFrame:
    """Which of a block's texts hold a term, how often, and how many terms they have; terms are 64-bit fingerprints."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys = batch["key"].to_numpy(zero_copy_only=False)
            for texts in text_slices(batch["text"], lower=True):
                words = texts.spans(NOT_ALPHANUMERIC)
                text, term = words.text_of, words.prints.view(np.int64)
                order = np.lexsort((text, term))
                text, term = text[order], term[order]
                first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (term[1:] != term[:-1])][: len(text)])
                times, text, term = np.diff(np.r_[first, len(text)]), text[first], term[first]
                new = np.flatnonzero(np.r_[True, term[1:] != term[:-1]][: len(term)])
                bounds = pa.array(np.r_[new, len(term)], pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (keys[texts.first_row + text], times, words.counts[text])]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(new), block)), pa.array(term[new]), *lists], ["block", "term", "keys", "times", "lengths"])
                block += 1

    return rows.select("key", "text").mapInArrow(listed, _POSTINGS)


def _visit_owner(carried: DataFrame, owned: DataFrame, best: int) -> DataFrame:
    """Adds an owner's contributions to the carried scores, and drops documents that can't be among the ``best`` any more."""

    def added(key: tuple, before: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
        if terms.empty:
            return before
        documents = np.unique(np.concatenate([*before["keys"], *terms["keys"]]))
        items = np.unique(np.concatenate([before["item"].to_numpy(np.int64), *terms["items"]]))
        scores = np.zeros((len(items), len(documents)), np.int64)
        rest = np.zeros(len(items), np.int64)
        for item, keys, own in zip(before["item"], before["keys"], before["scores"]):
            scores[np.searchsorted(items, item), np.searchsorted(documents, keys)] = own
            rest[np.searchsorted(items, item)] = np.iinfo(np.int64).max >> 1
        for row in terms.itertuples():
            places = np.searchsorted(items, row.items)
            scores[np.ix_(places, np.searchsorted(documents, row.keys))] += np.outer(row.repeats, row.gains)
            rest[places] = row.rest
        kept = []
        for item, own, more in zip(items, scores, rest):
            least = np.partition(own, -best)[-best] if len(own) > best else 0
            held = np.flatnonzero((own > 0) & (own >= least - more))
            kept.append((*key, item, documents[held], own[held]))
        return pd.DataFrame(kept, columns=["bundle", "block", "item", "keys", "scores"])

    sides = carried.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block"))
    return sides.applyInPandas(added, _CARRIED)


def search(documents: DataFrame, items: DataFrame, best: int = 10, owners: int = OWNERS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents for the text of every item, from rank 1.

    Only documents that share a term with the item are ranked; equal scores stand in the order of
    ``doc_id``. Null and empty texts have no terms, so such items have no results. Repeated
    rows are items and documents of their own. Other columns are ignored.
    """
    corpus = keyed(documents.select("doc_id", "text"))
    number, total = term_totals(corpus)

    # Items are numbered, and so are the bundles that they travel in.
    listed = stored(items.select("item_id", "text").withColumn("key", F.monotonically_increasing_id()), "items")
    bundles = 1 + listed.count() // BUNDLE_ITEMS
    asked = stored(_postings(listed).select("term", F.inline(F.arrays_zip("keys", "times"))).select(
        "term", F.col("keys").alias("item"), F.col("times").alias("repeats"), F.pmod(F.xxhash64("keys"), F.lit(bundles)).alias("bundle")
    ), "item-terms")
    held = stored(_postings(corpus).join(asked.select("term").distinct(), "term"), "postings")

    # A term's share of a score is its weight times a gain below a million, which grows with its use in the document.
    length = f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * l * {number}L) div {max(total, 1)}L"
    gain = F.expr(f"zip_with(times, lengths, (t, l) -> (1000000000L * t) div (1000 * t + 8 * ({length})))")
    gained = held.select("block", "term", "keys", gain.alias("gains"))
    known = gained.groupBy("term").agg(F.sum(F.size("keys")).alias("holders"), F.max(F.array_max("gains")).alias("top"))
    weight = F.floor(1000 * F.log((2 * F.lit(number) + 2) / (2 * F.col("holders") + 1))).cast("long")
    weighed = stored(known.select("term", "top", weight.alias("weight")), "term-weights")
    largest = weighed.agg(F.coalesce(F.max("weight"), F.lit(0))).first()[0]
    owner = F.expr(f"({largest}L - weight) * {owners} div {largest + 1}L")

    # What an item can still gain after an owner: the most that all later owners' terms can add.
    later = Window.partitionBy("item").orderBy("owner").rangeBetween(1, Window.unboundedFollowing)
    uses = asked.join(weighed.withColumn("owner", owner), "term").withColumn(
        "rest", F.coalesce(F.sum(F.col("repeats") * F.col("weight") * F.col("top")).over(later), F.lit(0))
    )
    per_term = stored(uses.groupBy("bundle", "term", "owner", "weight").agg(F.collect_list(F.struct("item", "repeats", "rest")).alias("uses")), "term-uses")

    carried = listed.sparkSession.createDataFrame([], _CARRIED)
    for visited in range(owners):
        own = gained.join(per_term.where(F.col("owner") == visited), "term").select(
            "bundle", "block", "keys", F.expr("transform(gains, g -> g * weight)").alias("gains"),
            F.col("uses.item").alias("items"), F.col("uses.repeats").alias("repeats"), F.col("uses.rest").alias("rest"),
        )
        carried = _visit_owner(carried, own, best)

    order = Window.partitionBy("item").orderBy(F.desc("score"), "key")
    scores = carried.select("item", F.inline(F.arrays_zip("keys", "scores"))).select("item", F.col("keys").alias("key"), F.col("scores").alias("score"))
    ranked = stored(scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best), "ranked")
    named = ranked.join(listed.select(F.col("key").alias("item"), "item_id"), "item").join(corpus.select("key", "doc_id"), "key")
    return named.select("item_id", "rank", "doc_id", "score")
