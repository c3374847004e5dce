"""Groups of spelling variants: words that differ by one inserted, deleted or replaced character.

All words form a trie, and so do all words read backwards. Their nodes are numbered, so a
number stands for a beginning and another for an ending of words. A word with one position
skipped is then a pair of numbers, and so is a word with a gap between two characters:

- words with one pair of beginning and ending around a *skipped* character differ in that one;
- a word with the same pair around a *gap* lacks that character.

Sorting by pairs thus brings exactly the neighbours together, without comparing any texts.
A pair has at most as many words as there are characters, plus one, whatever the corpus is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.stored import stored

#: Runs of Latin letters.
WORD = "[A-Za-zÀ-ÿ]+"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Different words that a task counts before it passes them on.
_WORDS_AT_ONCE = 500_000


def lower_ascii(text: str) -> str:
    """``text`` with A-Z as small letters and everything else as it is."""
    return text.translate(_LOWER)


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n``: how often each word stands in all texts; only A-Z become small letters. Null texts have none."""

    def table(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(re.findall(WORD, lower_ascii(text.as_py() or "")))
                if len(counts) > _WORDS_AT_ONCE:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return documents.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def number_nodes(words: DataFrame, column: str, name: str) -> DataFrame:
    """``words`` with ``nodes``: the number of the trie node of every beginning of ``column``, from none to all of it.

    Also adds ``place``, which rises with ``column``; its values are unique. The words are sorted into
    ranges. A node's words stand side by side, so either its range has them all and numbers it, or
    the node begins the first word of some range; those few are numbered for all tasks beforehand.
    """
    sorted_words = stored(words.repartitionByRange(column).withColumn("range", F.spark_partition_id()), name)
    # The trie of the ranges' first words: a child's number, all of them below 0, by its parent's and its character.
    shared: dict[tuple[int, str], int] = {}
    for _, head in sorted_words.groupBy("range").agg(F.min(column)).collect():
        node = -1
        for character in head:
            node = shared.setdefault((node, character), -2 - len(shared))

    def numbered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, used, previous, nodes, place = None, 0, "", [], 0
        for frame in frames:
            all_nodes, places = [], []
            for part, word in zip(frame["range"], frame[column]):
                if part != own:
                    own, used, previous, nodes, place = part, int(part) << 40, "", [-1], int(part) << 40
                same = len(commonprefix((previous, word)))
                nodes = nodes[: same + 1]
                for character in word[same:]:
                    number = shared.get((nodes[-1], character))
                    if number is None:
                        number, used = used, used + 1
                    nodes.append(number)
                all_nodes.append(nodes)
                places.append(place)
                previous, place = word, place + 1
            yield frame.drop(columns="range").assign(nodes=all_nodes, place=places)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema)
    dealt = sorted_words.repartition("range").sortWithinPartitions("range", column)
    return dealt.mapInPandas(numbered, f"{fields}, nodes array<long>, place long")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, n_near, form, form_n`` for a table of different words and their counts.

    ``n_near`` counts the words one character away; ``form`` is the one with the largest ``n``, the
    first in code-point order among equals. Words without any are left out.
    """
    forward = number_nodes(words, "word", "sorted-words").withColumnsRenamed({"nodes": "beginnings", "place": "id"})
    both = number_nodes(forward.withColumn("backwards", F.reverse("word")), "backwards", "reversed-words")
    known = stored(both.select("id", "word", "n", "beginnings", F.reverse("nodes").alias("endings")), "word-nodes")

    # A gap before character i lies between beginning i and ending i; skipping the character leads to ending i + 1.
    # Of a run of equal characters each may be skipped, with the same result: only the first is counted as a deletion.
    new = lambda i: (i == 0) | (F.get("characters", i - 1) != F.get("characters", i))
    gaps = F.transform("beginnings", lambda b, i: F.struct(
        b.alias("beginning"), F.get("endings", i).alias("ending"), F.lit(0).alias("skipped"), F.lit(0).alias("first")))
    skips = F.transform("beginnings", lambda b, i: F.struct(
        b.alias("beginning"), F.get("endings", i + 1).alias("ending"), F.lit(1).alias("skipped"), new(i).cast("int").alias("first")))
    pairs = known.withColumn("characters", F.split("word", "")).select("id", "n", F.inline(F.concat(gaps, skips))).where("ending IS NOT NULL")
    group = Window.partitionBy("beginning", "ending")
    best = group.orderBy(F.desc("n"), "id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    candidate = F.struct("n", (-F.col("id")).alias("order"))
    met = pairs.select(
        "id", F.nth_value(candidate, 1).over(best).alias("top"), F.nth_value(candidate, 2).over(best).alias("second"),
        F.when(F.col("skipped") == 1, F.sum("skipped").over(group) - 1 + F.col("first") * F.sum(1 - F.col("skipped")).over(group))
        .otherwise(F.sum("first").over(group)).alias("near"),
    ).where("second IS NOT NULL")
    other = F.when(F.col("top.order") == -F.col("id"), F.col("second")).otherwise(F.col("top"))
    found = met.groupBy("id").agg(F.sum("near").alias("n_near"), F.max(other).alias("best"))
    named = known.select((-F.col("id")).alias("order"), F.col("word").alias("form"))
    linked = found.join(known.select("id", "word", "n"), "id").select("word", "n", "n_near", F.col("best.n").alias("form_n"), F.col("best.order").alias("order"))
    return linked.join(named, "order").select("word", "n", "n_near", "form", "form_n")


def group_variants(counts: DataFrame, fewest: int = 5, shortest: int = 6, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: the usual spelling of every word of ``shortest`` characters and ``fewest`` uses.

    A word's ``form`` is its near word with the largest count, if that is at least ``times`` (above 1) its
    own; ``root`` is where following the forms ends, the word itself without one. All words are
    returned, those without near words too, and an empty table gives none. ``counts`` has one row
    per word, as :func:`count_words` gives them; rows without a word or a count are left out.
    """
    words = stored(counts.select("word", "n").where((F.col("n") >= fewest) & (F.char_length("word") >= shortest)), "words")
    near = stored(near_words(words).select("word", "n_near", *[F.when(F.col("form_n") >= times * F.col("n"), F.col(c)).alias(c) for c in ("form", "form_n")]), "near-words")
    # Every step doubles how many forms are followed at once. Counts grow from form to form, so chains end.
    roots = stored(near.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        roots = longer.drop("further")
        if longer.where("further IS NOT NULL").isEmpty():
            break
    all_words = words.join(near, "word", "left").join(roots, "word", "left")
    return all_words.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
