"""Mixing documents of several sources to target weights, by a low-discrepancy schedule.

Each source is a stream of words: its documents in shuffled order, over and over, cut
into blocks of equal size. Every block needs one slot of the schedule. The points of the
van der Corput sequence (0, 1/2, 1/4, 3/4, 1/8, ...) fall into the sources' shares of the
unit interval, laid end to end. The n-th point in a share is the n-th slot of that source
and takes its n-th block. So every stretch of the mix, short or long, has the sources
close to their weights, and no document comes again before its whole source was read.

All steps are joins and running sums over table columns. Running sums are taken within
small parts of a source and then over the parts' totals, so a source that holds most
rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.stored import keyed, stored

#: Longest runs of characters other than spaces, tabs and line breaks.
WORD = r"[^ \t-\r]++"
BLOCK_WORDS = 1024


def document_sizes(documents: DataFrame) -> DataFrame:
    """``key, doc_id, source, size``: the number of words of every document, 0 for a null text."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return keyed(documents.select("doc_id", "source", "text")).select("key", "doc_id", "source", size.alias("size"))


def repeating_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """``source, weight``: the sources in code-point order, null last, weigh as listed, over and over."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.select("source").distinct().select("source", F.get(listed, F.pmod(place, F.lit(len(weights)))).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target``: how many words the mix takes of each source.

    ``share`` times all words are dealt out by weight (above 0). No source gives more than
    ``most`` times its words; what it can't give goes to the others by their weight. A source
    without a weight, or without words, gets 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("name"), "weight")
    rows = totals.join(named, F.col("source").eqNullSafe(F.col("name")), "left")
    weighed = rows.withColumn("weight", F.coalesce(F.greatest("weight", F.lit(0.0)), F.lit(0.0)))
    limited = weighed.withColumn("limit", F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(most))).otherwise(0.0))
    # Sources fill up in the order of how much they can give per unit of weight. The level that
    # the others would reach rises as long as sources fill up, and falls from the first that doesn't.
    order = Window.orderBy(F.try_divide("limit", "weight"), F.asc_nulls_last("source"))
    given = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)) - given
    levels = limited.withColumn("level", F.try_divide(rest, F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))))
    reached = levels.withColumn("level", F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0)))
    return reached.select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))


def _sum_before(rows: DataFrame, value: str, part: str, order: list[str]) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over the earlier rows of their source, by part and order."""
    own = Window.partitionBy("source_no", part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("source_no").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("source_no", part).agg(F.sum(value).alias("total"))
    parts = parts.select("source_no", part, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    within = rows.withColumn("within", F.sum(value).over(own) - F.col(value))
    return within.join(parts, ["source_no", part]).withColumn("before", F.col("offset") + F.col("within")).drop("offset", "within")


def slot_schedule(sources: DataFrame, slots: int) -> DataFrame:
    """``source_no, block, position`` for sources with ``first_slot`` and ``blocks``; ``slots`` in all.

    Positions are unique and order the mix; they leave gaps where a point lies beyond the last share.
    """
    bits = max(1, (slots - 1).bit_length())
    part = 1 << (bits // 2)
    # A share's points are found from its own side: reversing the bits of a slot's number
    # tells which point of the sequence falls on it.
    ranges = sources.where("blocks > 0").select("source_no", "first_slot", "blocks", F.explode(F.expr(f"sequence(0L, blocks - 1, {part}L)")).alias("low"))
    places = ranges.repartition("source_no", "low").select(
        "source_no", F.explode(F.expr(f"sequence(first_slot + low, first_slot + least(low + {part}L, blocks) - 1)")).alias("slot")
    )
    position = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("long")
    points = places.select("source_no", position.alias("position"), F.lit(1).alias("one"))
    ranked = _sum_before(points.withColumn("part", F.expr(f"position div {part}L")), "one", "part", ["position"])
    return ranked.select("source_no", F.col("before").alias("block"), "position")


def mix_sources(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 42) -> DataFrame:
    """The mix as pieces of documents: ``position, place, key, first_word, n_words``.

    Takes tables as :func:`document_sizes` and :func:`source_targets` give them. Reading the
    pieces by ``position``, then ``place`` gives the training order. A source's pieces add up
    to its target, rounded down, and no document is read again before its whole source was.
    Equal input and ``seed`` give an equal mix. Documents without words have no pieces,
    repeated rows are documents of their own, and without any words the mix is empty.
    """
    words = F.floor("target").cast("long")
    numbered = targets.withColumns({"words": words, "blocks": F.ceil(words / F.lit(block_words)).cast("long")})
    earlier = Window.orderBy(F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    sources = stored(numbered.select(
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))).alias("source_no"), F.col("source").alias("name"), "source_size", "words",
        "blocks", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)).alias("first_slot"),
    ), "mix-sources")
    slots = sources.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    parts = max(1, int(sizes.count() ** 0.5))

    rows = sizes.where("size > 0").join(sources.where("words > 0"), F.col("source").eqNullSafe(F.col("name")))
    shuffled = rows.select("source_no", "key", "size", "source_size", "words", F.xxhash64("key", F.lit(seed)).alias("turn"))
    placed = _sum_before(shuffled.withColumn("part", F.pmod("turn", F.lit(parts))), "size", "part", ["turn", "key"])
    again = placed.withColumn("cycle", F.explode(F.expr("sequence(0L, (words - 1) div source_size)")))
    read = again.withColumn("start", F.expr("before + cycle * source_size")).where("start < words").withColumn("stop", F.expr("least(start + size, words)"))
    pieces = read.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (stop - 1) div {block_words})")))
    first = F.greatest("start", F.col("block") * block_words)
    last = F.least("stop", (F.col("block") + 1) * block_words)
    place = first - F.col("block") * block_words
    cut = pieces.select("source_no", "block", place.alias("place"), "key", (first - F.col("start")).alias("first_word"), (last - first).alias("n_words"))
    return cut.join(slot_schedule(sources, slots), ["source_no", "block"]).select("position", "place", "key", "first_word", "n_words")
