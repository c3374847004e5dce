"""Quality rules: fixed limits, then gradient-boosted trees over document statistics.

``document_statistics`` describes every whole text by counts. ``fit_quality``
boosts shallow trees on a bounded sample of labelled documents; the trees may
only fall with the features named in ``FALLING``, so more symbols, capitals or
repetition never make a text look better. ``judge_quality`` scores all documents
with the trees flattened into arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from careflow.llm.text_arrays import WHITE_SPACE, Texts, covered, mixed, span_prints, text_slices
from careflow.llm.training_rows import labelled_sample

#: Documents that the trees are fitted on, at most.
TRAINING_ROWS = 20_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("words", "word_length", "symbols", "repeated_lines", "repeated_words", "capitals", "marks", "digits", "line_length")
#: Features that may only lower the chance of good quality.
FALLING = ("symbols", "repeated_lines", "repeated_words", "capitals", "marks")


def _flags(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


SYMBOLS = _flags("#*$%&|<>")
CAPITALS = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
MARKS = _flags("!?~^_=+@/\\")
DIGITS = _flags("0123456789")


def document_statistics(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The counts of ``COUNTS`` and the ratios of ``FEATURES``, a row per text."""
    n, data = len(texts), texts.data
    words = texts.spans(WHITE_SPACE)
    begins = np.cumsum(np.r_[0, (data & 0xC0) != 0x80], dtype=np.int64)
    in_words = np.r_[0, np.cumsum(begins[words.end] - begins[words.start])]
    word_chars = np.diff(in_words[words.bounds])

    line_end = np.r_[np.flatnonzero(data == 10), texts.offsets[1:]]
    line_start = np.r_[np.flatnonzero(data == 10) + 1, texts.offsets[:-1]]
    line_start, line_end = np.sort(line_start), np.sort(line_end)
    filled = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_start, line_end = line_start[filled], line_end[filled]
    owner = np.searchsorted(texts.offsets, line_start, "right") - 1
    lines = np.bincount(owner, minlength=n)
    salt = mixed(np.arange(1, n + 1, dtype=np.uint64))
    known, first = np.unique(span_prints(texts.byte_sums, line_start, line_end) ^ salt[owner], return_index=True)
    dup_lines = lines - np.bincount(owner[first], minlength=n)

    start, prints = words.windows(5)
    text_of = words.text_of
    prints ^= salt[text_of[start]]
    ordered = np.sort(prints)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    again = start[np.isin(prints, twice)] if len(twice) else start[:0]
    repeated = np.bincount(text_of[covered(len(words), again, again + 5)], minlength=n)

    counts = np.stack([words.counts, word_chars, texts.per_text(SYMBOLS[data]), dup_lines, repeated], 1).astype(np.int64)
    n_words, size = np.maximum(words.counts, 1), np.maximum(np.diff(texts.offsets), 1)
    ratios = [
        np.log1p(words.counts),
        word_chars / n_words,
        counts[:, 2] / n_words,
        dup_lines / np.maximum(lines, 1),
        repeated / n_words,
        texts.per_text(CAPITALS[data]) / size,
        texts.per_text(MARKS[data]) / n_words,
        texts.per_text(DIGITS[data]) / size,
        np.log1p(words.counts / np.maximum(lines, 1)),
    ]
    return counts, np.stack(ratios, 1)


@dataclass
class Trees:
    """Boosted trees as arrays over all nodes; ``roots`` has each tree's first. A leaf is its own child."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def chance(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of ``x``."""
        total, row = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[row, self.feature[node]] <= self.limit[node], self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def boost(x: np.ndarray, y: np.ndarray, falling: list[int], trees: int = 40, depth: int = 3, rate: float = 0.2, bins: int = 32, least: float = 5.0) -> Trees:
    """Trees by Newton boosting of the logistic loss over ``bins`` quantile bins.

    A split on a falling feature is taken only if its left side gets no lower
    value than its right side, and both sides' later values stay on their side of
    the middle; so the sum of the trees falls with that feature everywhere.
    """
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(x.shape[1])]
    binned = np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)], 1)
    nodes: list[list[float]] = []
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total, roots = np.full(len(y), base), []

    def value(g: float, h: float, low: float, high: float) -> float:
        return float(np.clip(-g / (h + 1.0), low, high))

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        own, g, h = len(nodes), grad[rows], hess[rows]
        all_g, all_h = g.sum(), h.sum()
        nodes.append([0, np.inf, own, own, rate * value(all_g, all_h, low, high)])
        best = (1e-6, None)
        for j, e in enumerate(edges) if level < depth else ():
            left_g = np.cumsum(np.bincount(binned[rows, j], g, len(e) + 1))[:-1]
            left_h = np.cumsum(np.bincount(binned[rows, j], h, len(e) + 1))[:-1]
            gain = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
            gain[(left_h < least) | (all_h - left_h < least)] = 0
            if j in falling:
                gain[-left_g / (left_h + 1) < -(all_g - left_g) / (all_h - left_h + 1)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (j, k, value(left_g[k], left_h[k], low, high), value(all_g - left_g[k], all_h - left_h[k], low, high)))
        if best[1] is None:
            total[rows] += nodes[own][4]
            return own
        j, k, left, right = best[1]
        middle, goes_left = (left + right) / 2, binned[rows, j] <= k
        bounds = ((middle, high), (low, middle)) if j in falling else ((low, high), (low, high))
        children = [grow(part, level + 1, *b) for part, b in zip((rows[goes_left], rows[~goes_left]), bounds)]
        nodes[own][:4] = [j, edges[j][k], *children]
        return own

    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = p - y, p * (1 - p)
        roots.append(grow(np.arange(len(y)), 0, -4.0, 4.0))
    feature, limit, left, right, values = (np.array(c) for c in zip(*nodes))
    return Trees(feature.astype(np.int64), limit, left.astype(np.int64), right.astype(np.int64), values, np.array(roots), depth, base)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch["text"]):
            _, ratios = document_statistics(texts)
            label = batch["label"].slice(texts.first_row, len(texts))
            yield pa.RecordBatch.from_arrays([label.cast(pa.float64()), *map(pa.array, ratios.T)], ["label", *FEATURES])


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees | None:
    """Trees for ``labels.quality`` from at most ``rows`` labelled documents; None if there are none."""
    sample = labelled_sample(documents, labels, "quality", rows)
    table = sample.mapInArrow(_features, ", ".join(f"{c} double" for c in ("label", *FEATURES))).toPandas()
    if table.empty:
        return None
    table = table.sort_values(list(table.columns))
    return boost(table[list(FEATURES)].to_numpy(), table["label"].to_numpy(), [FEATURES.index(f) for f in FALLING])


def judge_quality(documents: DataFrame, trees: Trees | None, least: float = 0.5) -> DataFrame:
    """``documents`` with their counts, ``base_failed``, ``quality`` and ``kept``.

    A text fails the base rules if it has fewer than ten words, or if over a fifth
    of its words lie in five-word runs found more than once in it. Others are kept
    if the trees give them at least the chance ``least``; without trees they are
    all kept. A null text has no words. Columns of ``documents`` that share a name
    with an added one are replaced; equal rows get equal results.
    """
    added = [*((c, "bigint") for c in COUNTS), ("base_failed", "boolean"), ("quality", "double"), ("kept", "boolean")]
    through = documents.drop(*(c for c, _ in added))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                counts, ratios = document_statistics(texts)
                failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
                chance = trees.chance(ratios) if trees else np.ones(len(texts))
                own = batch.slice(texts.first_row, len(texts))
                new = [*counts.T, failed, chance, ~failed & (chance >= least)]
                yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, new)], [*own.schema.names, *(c for c, _ in added)])

    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in through.schema]
    return through.mapInArrow(judged, ", ".join([*fields, *(f"{c} {t}" for c, t in added)]))
