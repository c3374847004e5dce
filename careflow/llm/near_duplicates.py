"""Near-duplicate removal with SuperMinHash signatures.

Every document becomes the set of its word shingles. SuperMinHash gives each shingle
ranks from a permutation, so that the places of a signature are filled without
chance repeats; later ranks of a shingle are only drawn while they can still matter.
Documents that agree in a band of places are candidates. Their links are checked
on the full sets, and linked documents are grouped by union-find.

Sets that are equal are one from the start, so thousands of copies cost one row
each. A document is first compared with the first document of the buckets that it is
in, then with neighbours there, which is all of a bucket of up to four. What larger
buckets leave is found by an exact join: two sets that are alike enough share one of
their rarest shingles, so only groups that meet there are compared. No step holds a
bucket's pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.text_arrays import WHITE_SPACE, Texts, mixed, text_slices, window_prints
from careflow.llm.stored import stored

BANDS, BAND_SIZE = 24, 5
_PLACES = BANDS * BAND_SIZE
_AT_ONCE = 1 << 17
#: Neighbours in a bucket's order that a document is compared with.
NEIGHBOURS = 3
#: Documents of a bucket that are put in one order.
PART = 1000
#: Slots in which shingles are counted, to tell rare from common ones.
SLOTS = 1 << 22


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different shingles of ``size`` words in rising order, and where each text's begin.

    A text with fewer words has one shingle of all of them, one without words none.
    """
    words = texts.spans(WHITE_SPACE)
    prints, own = window_prints(words.prints, size), []
    for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if high - low >= size:
            part = np.sort(prints[low : high - size + 1])
            own.append(part[np.r_[True, part[1:] != part[:-1]]])
        else:
            own.append(window_prints(words.prints[low:high], high - low) if high > low else prints[:0])
    return np.concatenate([prints[:0], *own]), np.cumsum([0, *map(len, own)])


def signatures(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures of the sets, a row each; empty sets keep the largest value everywhere.

    In round j, each element draws the j-th place of its own permutation with a
    value between j and j + 1. A set is finished once its largest value lies under
    the next round's. Values are kept as 32 bits: the round, then the draw.
    """
    sets = len(bounds) - 1
    out = np.full((sets, _PLACES), np.uint32(0xFFFFFFFF))
    size = np.diff(bounds)
    begin = 0
    while begin < sets:
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + _AT_ONCE, "right")) - 1)
        part = out[begin:end].reshape(-1)
        element, owner = elements[bounds[begin] : bounds[end]], np.repeat(np.arange(end - begin), size[begin:end])
        order = None
        for j in range(_PLACES):
            draw = mixed(element + np.uint64((j + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
            pick = j + ((draw >> np.uint64(32)) * np.uint64(_PLACES - j) >> np.uint64(32)).astype(np.int64)
            if j:
                row = np.arange(len(element))
                place = order[row, pick]
                order[row, pick] = order[:, j]
            else:
                place = pick
            np.minimum.at(part, owner * _PLACES + place, (np.uint32(j << 24) | (draw & np.uint64(0xFFFFFF)).astype(np.uint32)))
            open_sets = part.reshape(-1, _PLACES).max(1) >= np.uint32((j + 1) << 24)
            left = open_sets[owner]
            if not left.any():
                break
            if order is None:
                order = np.tile(np.arange(_PLACES, dtype=np.uint8), (int(left.sum()), 1))
                row, place = np.arange(len(order)), pick[left]
                order[row, place] = 0
            elif not left.all():
                order = order[left]
            element, owner = element[left], owner[left]
        begin = end
    return out


def _described(size: int):
    """Key, number of shingles, set digest and band values of each text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], lower=True):
                elements, bounds = shingle_sets(texts, size)
                sums = [np.r_[np.uint64(0), np.cumsum(mixed(elements ^ np.uint64(salt)))] for salt in (0, 0x5851F42D4C957F2D)]
                digest = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
                places = signatures(elements, bounds).astype(np.uint64).reshape(-1, BANDS, BAND_SIZE)
                bands = np.zeros(places.shape[:2], np.uint64)
                for j in range(BAND_SIZE):
                    bands = mixed(bands + places[:, :, j] + np.uint64(j + 1))
                lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.reshape(-1).view(np.int64))
                key = batch["key"].slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([key, pa.array(np.diff(bounds)), *map(pa.array, digest), lists], ["key", "n_shingles", "low", "high", "bands"])

    return rows


def _linked(size: int, percent: int):
    """Keeps pairs whose full sets share at least ``percent`` of what they hold together."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part, keep = batch.slice(start, 500), []
                sides = []
                for column in ("a_text", "b_text"):
                    sides.append([x[low:high] for x, bounds in (shingle_sets(t, size) for t in text_slices(part[column], lower=True)) for low, high in pairwise(bounds.tolist())])
                for a, b in zip(*sides):
                    both = np.sort(np.concatenate([a, b]))
                    shared = int((both[1:] == both[:-1]).sum())
                    keep.append(100 * shared >= percent * (len(both) - shared))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows


def components(links: DataFrame) -> DataFrame:
    """``key`` and ``root``, the smallest key reachable over the links ``a``-``b``, for every linked key.

    Union-find by hooking and shortcutting: each round hangs every root below the
    smallest root it is linked with, then halves the paths. Rounds grow with the
    logarithm of the largest group, and each is stored.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    roots = stored(both.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("least")).select("key", F.least("key", "least").alias("root")), "roots")
    while True:
        near = links.join(roots.toDF("a", "a_root"), "a").join(roots.toDF("b", "b_root"), "b").where("a_root <> b_root")
        hooks = near.groupBy(F.greatest("a_root", "b_root").alias("key")).agg(F.min(F.least("a_root", "b_root")).alias("hook"))
        hooked = roots.join(hooks, "key", "left").select("key", F.least("root", "hook").alias("root"))
        above = hooked.toDF("root", "above")
        after = stored(hooked.join(above, "root").select("key", F.least("root", "above").alias("root")), "roots")
        if after.join(roots.toDF("key", "before"), "key").where("root <> before").isEmpty():
            return after
        roots = after


def _closest(buckets: DataFrame) -> DataFrame:
    """For every document the smallest key of a bucket that it shares most buckets with.

    The smallest keys are stored, as Spark only splits a crowded bucket if no aggregate
    runs in the stage of the join.
    """
    first = stored(buckets.groupBy("band", "value").agg(F.min("key").alias("first")), "bucket-heads")
    shared = buckets.join(first, ["band", "value"]).where("key <> first").groupBy("key", "first").count()
    return shared.groupBy(F.col("key").alias("b")).agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("a")).select("a", "b")


def _neighbours(buckets: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Pairs of bucket neighbours that are in different groups; large buckets are dealt to parts of about ``PART``."""
    dealt = _with_root(buckets, roots).withColumn("part", F.pmod(F.xxhash64("key"), F.ceil(F.col("n") / PART)))
    order = Window.partitionBy("band", "value", "part").orderBy(F.xxhash64("key", F.lit(1)), "key")
    others = F.array(*(F.lag(F.struct("key", "root"), n).over(order) for n in range(1, NEIGHBOURS + 1)))
    pairs = dealt.withColumn("others", others).select("key", "root", F.explode("others").alias("other")).where("other IS NOT NULL AND other.root <> root")
    return pairs.select(F.least("key", "other.key").alias("a"), F.greatest("key", "other.key").alias("b")).distinct()


def _with_root(rows: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return rows.withColumn("root", F.col("key"))
    return rows.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))


def _slots(elements: np.ndarray) -> np.ndarray:
    return (mixed(elements) % np.uint64(SLOTS)).astype(np.int64)


def _counted(size: int):
    """How many sets have a shingle in each slot."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for texts in text_slices(batch["text"], lower=True):
                np.add.at(counts, _slots(shingle_sets(texts, size)[0]), 1)
        slot = np.flatnonzero(counts)
        for start in range(0, len(slot), _AT_ONCE):
            part = slot[start : start + _AT_ONCE]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part])], ["slot", "sets"])

    return rows


def _rarest(size: int, percent: int, counts: np.ndarray):
    """The rarest shingles of each set, of which every set that is alike enough has one too.

    ``rest`` is how many shingles of the set are left from there on. Shingles of a
    single set are passed over.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], lower=True):
                elements, bounds = shingle_sets(texts, size)
                n = np.diff(bounds)
                owner = np.repeat(np.arange(len(n)), n)
                sets = counts[_slots(elements)]
                order = np.lexsort((elements, sets, owner))
                rest = bounds[owner + 1] - np.arange(len(owner))
                keep = (100 * rest >= percent * n[owner]) & (sets[order] > 1)
                owner, rest, shingle = owner[keep], rest[keep], elements[order][keep].view(np.int64)
                own = batch.slice(texts.first_row, len(texts)).select(["key", "root"]).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([pa.array(shingle), *own.columns, pa.array(n[owner]), pa.array(rest)], ["shingle", "key", "root", "n", "rest"])

    return rows


def _alike(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs of different groups (``root``) whose sets can share ``percent`` of their union.

    Sets are sorted from their rarest shingle to their most common one. From the first
    shingle that two sets share, the shorter rest bounds what they can have in common.
    The smaller set needs the longer rest, so fewer of its shingles are looked up. A
    shingle's largest group is only met by the others, never by itself.
    """
    counts = np.zeros(SLOTS, np.int32)
    found = texts.select("text").mapInArrow(_counted(size), "slot long, sets long").groupBy("slot").agg(F.sum("sets").alias("sets")).toArrow()
    counts[found["slot"].to_numpy()] = found["sets"].to_numpy().clip(max=np.iinfo(np.int32).max)
    rare = stored(texts.mapInArrow(_rarest(size, percent, counts), "shingle long, key long, root long, n long, rest long"), "rarest")
    looked_up = F.expr(f"{100 + percent} * rest >= {2 * percent} * n")
    groups = rare.groupBy("shingle", "root").agg(F.count("*").alias("sets"), F.max(looked_up).alias("asks"))
    met = groups.groupBy("shingle").agg(F.max_by("root", F.struct("sets", "root")).alias("main"), F.count("*").alias("groups"), F.max("asks").alias("asks"))
    rows = stored(rare.join(met.where("groups > 1 AND asks").select("shingle", "main"), "shingle").withColumn("is_main", F.expr("root = main")).drop("main"), "rarest")
    small = rows.where(looked_up).select("shingle", F.col("is_main").alias("others_only"), *(F.col(c).alias(f"a_{c}") for c in ("key", "root", "n", "rest")))
    sides = F.when(F.col("is_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    large = rows.select("shingle", F.explode(sides).alias("others_only"), "key", "root", "n", "rest")
    can = f"a_root <> root AND (a_n < n OR a_n = n AND a_key < key) AND {100 + percent} * least(a_rest, rest) >= {percent} * (a_n + n)"
    pairs = small.hint("merge").join(large, ["shingle", "others_only"]).where(can)
    return pairs.select(F.least("a_key", "key").alias("a"), F.greatest("a_key", "key").alias("b")).distinct()


def group_near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``root`` (smallest linked key) for ``documents`` of ``key`` and ``text``.

    Documents are linked if their sets of ``shingle`` words, lower-cased in A-Z, share
    at least ``percent`` of their union. Texts without words, null ones among them,
    are linked with nothing. Keys must be unique and not null.
    """
    texts = documents.select("key", "text")
    described = stored(texts.mapInArrow(_described(shingle), "key long, n_shingles long, low long, high long, bands array<long>"), "signatures")
    equal = ["n_shingles", "low", "high"]
    heads = described.where("n_shingles > 0").groupBy(*equal).agg(F.min_by(F.struct("key", "bands"), "key").alias("head")).select(*equal, "head.*")
    heads = stored(heads, "heads")
    bands = heads.select("key", F.posexplode("bands").alias("band", "value"))
    shared = bands.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stored(bands.join(shared, ["band", "value"]), "buckets")
    candidates = stored(texts.join(buckets.select("key").distinct(), "key"), "candidates")
    named = lambda x: candidates.toDF(x, f"{x}_text")
    check = lambda pairs: stored(pairs.join(named("a"), "a").join(named("b"), "b").mapInArrow(_linked(shingle, percent), "a long, b long"), "links")

    links = check(stored(_closest(buckets), "pairs"))
    roots = None if links.isEmpty() else components(links)
    crowded = buckets.where(F.col("n") > NEIGHBOURS + 1).select("key").distinct()
    for search in (lambda: _neighbours(buckets, roots), lambda: _alike(_with_root(candidates.join(crowded, "key"), roots), shingle, percent)):
        found = check(stored(search(), "pairs"))
        if not found.isEmpty():
            links = links.union(found)
            roots = components(links)
    heads = heads.withColumn("root", F.col("key")) if roots is None else heads.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    return described.select("key", *equal).join(heads.select(*equal, "root"), equal, "left").select("key", "n_shingles", F.coalesce("root", "key").alias("root"))
