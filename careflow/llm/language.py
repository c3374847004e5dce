"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8,
each keeps its highest response in the window, and a softmax layer turns those
into language chances. The network is trained in numpy on a bounded sample of
labelled text; a document's languages are averaged over all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.text_arrays import LOWER, text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Labelled documents that the network is trained on, at most; one passage of each.
TRAINING_ROWS = 8_000
UNDETERMINED = "und"

_ASCII_LETTERS = np.zeros(256, bool)
_ASCII_LETTERS[[*range(65, 91), *range(97, 123)]] = True


@dataclass
class ByteNetwork:
    """``filters[w]`` holds, for each place in a filter of width w, the weights of every byte value."""

    filters: dict[int, np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    languages: list[str]

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of each filter in each window, and where it was."""
        most, places = [], []
        for width, table in self.filters.items():
            length = windows.shape[1] - width + 1
            out = table[0][windows[:, :length]]
            for j in range(1, width):
                out += table[j][windows[:, j : j + length]]
            at = out.argmax(1)
            places.append(at)
            most.append(np.take_along_axis(out, at[:, None], 1)[:, 0])
        return np.concatenate(most, 1) + self.bias, np.concatenate(places, 1)

    def chances(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.dense + self.dense_bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def predict(self, windows: np.ndarray, block: int = 256) -> np.ndarray:
        parts = [self.chances(self.responses(windows[i : i + block])[0]) for i in range(0, len(windows), block)]
        return np.concatenate(parts) if parts else np.empty((0, len(self.languages)))


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as rows of ``WINDOW`` lower-cased bytes, the last of each filled up with zeros; and the rows' texts."""
    size = np.diff(offsets)
    rows = -(-size // WINDOW)
    text = np.repeat(np.arange(len(size)), rows)
    first = np.cumsum(np.r_[0, rows])
    out = np.zeros(len(text) * WINDOW, np.uint8)
    shift = np.repeat(first[:-1] * WINDOW - offsets[:-1], size)
    out[np.arange(len(data)) + shift] = LOWER[data]
    return out.reshape(-1, WINDOW), text


def train(texts: list[str], labels: list[str], epochs: int = 8, batch: int = 128, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """A network fitted by Adam on the first window of each text; same input, same network."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows = np.zeros((len(texts), WINDOW), np.uint8)
    for row, text in zip(windows, texts):
        own = np.frombuffer(text.encode()[:WINDOW], np.uint8)
        row[: len(own)] = LOWER[own]
    target = np.array([languages.index(x) for x in labels])
    n = len(WIDTHS) * FILTERS
    net = ByteNetwork(
        {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        np.zeros(n, np.float32), rng.normal(0, 0.3, (n, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32), languages,
    )
    weights = [*net.filters.values(), net.bias, net.dense, net.dense_bias]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for rows in np.array_split(order, max(1, len(order) // batch)):
            own = windows[rows]
            pooled, places = net.responses(own)
            error = net.chances(pooled)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = (error @ net.dense.T) * (pooled > 0)
            slopes = []
            for k, width in enumerate(WIDTHS):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                slope = np.zeros_like(net.filters[width])
                for j in range(width):
                    seen = np.take_along_axis(own, places[:, part] + j, 1)
                    np.add.at(slope[j], (seen, np.arange(FILTERS)), back[:, part])
                slopes.append(slope)
            slopes += [back.sum(0), np.maximum(pooled, 0).T @ error, error.sum(0)]
            step += 1
            for w, g, m, v in zip(weights, slopes, mean, square):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def fit_language(labelled: DataFrame, rows: int = TRAINING_ROWS) -> ByteNetwork | None:
    """A network for the languages in ``labelled`` (``text``, ``lang``); None without labelled text.

    Every language gets about the same number of documents, ``rows`` in all at
    most. Of each, one passage from a place set by its hash is learned.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(rows).collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows / len(counts) / n))))
    place = F.xxhash64("text", F.lit(1))
    passage = F.substring("text", F.pmod(place, F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1, F.lit(WINDOW))
    picked = (
        labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)
        .select(passage.alias("passage"), "lang", place.alias("place"))
        .orderBy("place", "lang", "passage")
        .limit(rows)
        .toPandas()
    )
    return train(list(picked["passage"]), list(picked["lang"]))


def identify_language(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the mean chance of that language over the whole text.

    Null texts and texts without a letter are ``und`` with score 0, as are all
    texts if there is no network. Columns named like the added ones are replaced.
    """
    through = documents.drop("lang_pred", "score")

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                own = batch.slice(texts.first_row, len(texts))
                known = texts.per_text(_ASCII_LETTERS[texts.data]) > 0
                for i in np.flatnonzero(~known & (np.diff(texts.offsets) > 0)):
                    known[i] = any(map(str.isalpha, own["text"][int(i)].as_py()))
                best, score = np.zeros(len(texts), int), np.zeros(len(texts))
                if network:
                    windows, text = cut_windows(texts.data, texts.offsets)
                    weight = np.minimum(WINDOW, texts.offsets[text + 1] - texts.offsets[text])
                    chance = network.predict(windows) * weight[:, None]
                    chance = np.stack([np.bincount(text, c, len(texts)) for c in chance.T], 1)
                    chance /= np.maximum(np.bincount(text, weight, len(texts)), 1)[:, None]
                    best, score = chance.argmax(1), chance.max(1).clip(0, 1)
                known &= network is not None
                names = [network.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))], [*own.schema.names, "lang_pred", "score"])

    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in through.schema]
    return through.mapInArrow(identified, ", ".join([*fields, "lang_pred string", "score double"]))
