"""Benchmark decontamination: finds windows of benchmark items inside documents.

A prefix-filtered set join. Words are ordered by how many documents hold them;
a document can only contain a window if it has the window's rarest word, so that
word alone is looked up. Where it stands in the window fixes where the window would
start, which must leave room for it in the document; what remains is compared word
by word. Benchmarks of any size work: items are taken in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.text_arrays import NOT_ALPHANUMERIC, covered, text_slices
from careflow.session import checkpoint_dir

WINDOW = 10
#: Bytes of benchmark text that are sent to the tasks at once.
BLOCK_BYTES = 16 << 20
_PAIRS_AT_ONCE = 1 << 20


@dataclass
class ItemWindows:
    """Different windows of some items: word fingerprints from ``first`` on, ``size`` of them."""

    words: np.ndarray
    first: np.ndarray
    size: np.ndarray
    items: list[list[str]]
    rare: np.ndarray
    place: np.ndarray


def item_windows(ids: list[str], texts: list[str | None]) -> ItemWindows:
    """All windows of the items; an item with fewer words than a window is one, without words none."""
    words, first, size, items, at, known = [], [], [], [], 0, {}
    for part in text_slices(pa.array(texts, pa.large_string()), lower=True):
        spans = part.spans(NOT_ALPHANUMERIC)
        words.append(spans.prints)
        for i, (low, high) in enumerate(zip(spans.bounds[:-1].tolist(), spans.bounds[1:].tolist())):
            length = min(WINDOW, high - low)
            for start in range(low, high - length + 1) if length else ():
                key = spans.prints[start : start + length].tobytes()
                if key not in known:
                    known[key] = len(items)
                    first.append(at + start)
                    size.append(length)
                    items.append([])
                if (own := items[known[key]])[-1:] != [ids[part.first_row + i]]:
                    own.append(ids[part.first_row + i])
        at += len(spans)
    none = np.zeros(len(items), np.int64)
    return ItemWindows(np.concatenate(words or [np.empty(0, np.uint64)]), np.array(first, np.int64), np.array(size, np.int64), items, none, none)


def _order_by_rarity(windows: ItemWindows, documents: DataFrame) -> ItemWindows:
    """Finds each window's rarest word by counting, over all documents, how many hold it."""
    vocabulary = np.unique(windows.words)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for texts in text_slices(batch["text"], lower=True):
                words = texts.spans(NOT_ALPHANUMERIC)
                at = np.searchsorted(vocabulary, words.prints).clip(max=len(vocabulary) - 1)
                found = vocabulary[at] == words.prints
                pairs = np.unique(words.text_of[found] * len(vocabulary) + at[found])
                total += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["word", "documents"])

    counts = np.zeros(len(vocabulary), np.int64)
    for word, n in documents.select("text").mapInArrow(counted, "word long, documents long").groupBy("word").agg(F.sum("documents")).collect():
        counts[word] = n
    frequency = counts[np.searchsorted(vocabulary, windows.words)]
    place = np.zeros(len(windows.first), np.int64)
    least = frequency[windows.first].copy()
    for j in range(1, WINDOW):
        has = np.flatnonzero(windows.size > j)
        other = frequency[windows.first[has] + j]
        better = other < least[has]
        place[has[better]], least[has[better]] = j, other[better]
    rare = windows.words[windows.first + place]
    order = np.argsort(rare, kind="stable")
    return ItemWindows(windows.words, windows.first[order], windows.size[order], [windows.items[i] for i in order], rare[order], place[order])


def find_windows(prints: np.ndarray, bounds: np.ndarray, windows: ItemWindows) -> tuple[np.ndarray, np.ndarray]:
    """First words and window numbers of all windows that occur in texts with words ``prints``."""
    low, high = np.searchsorted(windows.rare, prints, "left"), np.searchsorted(windows.rare, prints, "right")
    held = np.flatnonzero(high > low)
    found = [(held[:0], held[:0])]
    pairs = np.cumsum(high[held] - low[held])
    for part in np.split(held, np.searchsorted(pairs, np.arange(_PAIRS_AT_ONCE, pairs[-1] if len(pairs) else 0, _PAIRS_AT_ONCE))):
        n = high[part] - low[part]
        window = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low[part], n)
        start = np.repeat(part, n) - windows.place[window]
        text = np.repeat(np.searchsorted(bounds, part, "right") - 1, n)
        fits = (start >= bounds[text]) & (start + windows.size[window] <= bounds[text + 1])
        start, window = start[fits], window[fits]
        for j in range(WINDOW):
            more = windows.size[window] > j
            same = np.ones(len(start), bool)
            same[more] = prints[start[more] + j] == windows.words[windows.first[window[more]] + j]
            start, window = start[same], window[same]
        found.append((start, window))
    return tuple(np.concatenate(x) for x in zip(*found))


def find_contamination(documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit``, ``items`` (sorted ids) and ``contaminated``.

    ``n_hit`` counts the words inside any occurrence of a window of ten item words.
    Null texts, in either table, have no words; items with equal text are all
    reported, and repeated rows get equal results. Items with a null id are named
    by an empty text. Columns named like the added ones are replaced.
    """
    spark = documents.sparkSession
    added = {"n_words": "bigint", "n_hit": "bigint", "items": "array<string>", "hits": "binary"}
    frame = documents.drop(*added, "contaminated")
    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in frame.schema]
    schema = ", ".join([*fields, *(f"{c} {t}" for c, t in added.items())])
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + total // block_bytes
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        windows = _windows_of(own, documents)

        def matched(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in text_slices(batch["text"], lower=True):
                    rows = batch.slice(texts.first_row, len(texts))
                    spans = texts.spans(NOT_ALPHANUMERIC)
                    flags = np.zeros(len(spans), bool)
                    names: list[set[str]] = [set() for _ in range(len(texts))]
                    if "items" in rows.schema.names:
                        flags[:] = np.concatenate([np.unpackbits(np.frombuffer(h.as_py(), np.uint8), count=int(n)) for h, n in zip(rows["hits"], spans.counts)] or [flags])
                        names = [set(x.as_py()) for x in rows["items"]]
                    if windows is not None:
                        start, window = find_windows(spans.prints, spans.bounds, windows)
                        flags |= covered(len(spans), start, start + windows.size[window])
                        text = np.searchsorted(spans.bounds, start, "right") - 1
                        for t, w in zip(text.tolist(), window.tolist()):
                            names[t].update(windows.items[w])
                    bits = [np.packbits(flags[a:b]).tobytes() for a, b in zip(spans.bounds[:-1], spans.bounds[1:])]
                    kept = [rows[c] for c in rows.schema.names if c not in added]
                    hit = np.diff(np.r_[0, np.cumsum(flags)][spans.bounds])
                    new = [pa.array(spans.counts), pa.array(hit), pa.array([sorted(x) for x in names], pa.list_(pa.string())), pa.array(bits, pa.binary())]
                    yield pa.RecordBatch.from_arrays([*kept, *new], [*(c for c in rows.schema.names if c not in added), *added])

        frame = frame.mapInArrow(matched, schema)
        if block + 1 < blocks:
            checkpoint_dir(spark)
            frame = frame.checkpoint()
    return frame.drop("hits").withColumn("contaminated", F.col("n_hit") > 0)


def _windows_of(items, documents: DataFrame) -> ItemWindows | None:
    windows = item_windows(list(items["item_id"]), [t if isinstance(t, str) else None for t in items["text"]])
    return _order_by_rarity(windows, documents) if windows.items else None

