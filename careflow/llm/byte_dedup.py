"""Removes strings of bytes that a corpus holds earlier.

Equal strings of ``WINDOW`` bytes are found by sorting: passages that differ are
dealt out by their smallest gram, and within each deal the fingerprints of all their
windows are sorted, so that equal ones are neighbours and the first in the corpus
stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from careflow.llm.repeats import covered_tokens, repeated_spans, whole_groups, with_spans
from careflow.llm.text_arrays import _BYTE_VALUES, Texts, text_slices, window_prints

WINDOW = 100
_GRAM = 32
#: Windows that are sorted at once; more only if one gram has them.
_AT_ONCE = 1 << 20


def _bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return texts.data, texts.offsets


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "gram"):
        gram = table["gram"].to_numpy()
        own = table["tokens"].combine_chunks()
        offsets = np.frombuffer(own.buffers()[1], np.int32)[own.offset : own.offset + len(own) + 1].astype(np.int64)
        data = np.frombuffer(own.buffers()[2], np.uint8)
        groups = np.r_[0, np.flatnonzero(gram[1:] != gram[:-1]) + 1, len(gram)]
        low = 0
        while low < len(gram):
            high = int(groups[max(np.searchsorted(offsets[groups], offsets[low] + _AT_ONCE, "right") - 1, np.searchsorted(groups, low, "right"))])
            bounds = offsets[low : high + 1] - offsets[low]
            prints = window_prints(_BYTE_VALUES[data[offsets[low] : offsets[high]]], WINDOW)
            passage = np.repeat(np.arange(high - low), np.diff(bounds))[: len(prints)]
            place = np.arange(len(prints))
            whole = place + WINDOW <= bounds[passage + 1]
            prints, passage, place = prints[whole], passage[whole], (place - bounds[passage])[whole]
            again = np.ones(len(prints), bool)
            again[np.unique(prints, return_index=True)[1]] = False
            passage, place = passage[again], place[again]
            new = np.r_[True, (passage[1:] != passage[:-1]) | (place[1:] != place[:-1] + 1)][: len(place)]
            first, last = np.flatnonzero(new), np.r_[np.flatnonzero(new)[1:], len(place)][: new.sum()] - 1
            rows = table.slice(low, high - low)
            base = rows["start"].to_numpy()[passage[first]]
            spans = [(base + place[first]).astype(np.int32), (base + place[last] + WINDOW).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(rows["key"].to_numpy()[passage[first]]), *map(pa.array, spans)], ["key", "start", "end"])
            low = high


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """``documents`` (``key``, ``text``, others) with ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept_text``.

    Removes every byte of the UTF-8 text inside a string of ``WINDOW`` bytes that also
    starts earlier: in a document of smaller ``key``, or before in the same one.
    ``n_spans`` counts the removed runs; ``kept_text`` leaves out characters that were
    cut apart. A null text is empty. Keys must be unique and not null; columns named
    like the added ones are replaced.
    """
    added = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string", "kept_text": "string"}
    frame = with_spans(documents.drop(*added, "spans"), repeated_spans(documents, _bytes, WINDOW, _GRAM, _resolve))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                own = batch.slice(texts.first_row, len(texts))
                gone = covered_tokens(own["spans"], texts.offsets)
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                begins[texts.offsets[:-1][texts.offsets[:-1] < len(gone)]] |= gone[texts.offsets[:-1][texts.offsets[:-1] < len(gone)]]
                removed = texts.per_text(gone)
                left = np.r_[0, np.cumsum(np.diff(texts.offsets) - removed)].tolist()
                data = texts.data[~gone].tobytes()
                kept = [data[a:b] for a, b in zip(left, left[1:])]
                through = [own[c] for c in own.schema.names if c != "spans"]
                new = [np.diff(texts.offsets), removed, texts.per_text(begins), [hashlib.sha256(k).hexdigest() for k in kept], [k.decode(errors="ignore") for k in kept]]
                yield pa.RecordBatch.from_arrays([*through, *map(pa.array, new)], [*(c for c in own.schema.names if c != "spans"), *added])

    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in frame.schema if f.name != "spans"]
    return frame.mapInArrow(cleaned, ", ".join([*fields, *(f"{c} {t}" for c, t in added.items())]))
