"""Removes passages of words that a corpus holds earlier, found by suffix automata.

Passages that occur in different surroundings are dealt to shards by their smallest
gram. Each shard's automaton takes them in the order of the corpus, and while a
passage streams through it, the length of its longest match with earlier text is
known at every word; where that reaches the window's size, the window is a repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from careflow.llm.repeats import covered_tokens, repeated_spans, whole_groups, with_spans
from careflow.llm.text_arrays import WHITE_SPACE, Texts, text_slices, window_prints

WINDOW = 20
_GRAM = 7
#: Words of a shard up to which it gets an automaton; larger ones compare window fingerprints in bulk.
AUTOMATON_WORDS = 20_000


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = texts.spans(WHITE_SPACE)
    return words.prints, words.bounds


class SuffixAutomaton:
    """All runs of words of the passages read so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _extend(self, last: int, word: int) -> int:
        after, link, length = self.next, self.link, self.length
        known = after[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        new = -1
        if known is None:
            new = len(after)
            after.append({})
            link.append(0)
            length.append(length[last] + 1)
            while last >= 0 and word not in after[last]:
                after[last][word] = new
                last = link[last]
            if last < 0:
                return new
            known = after[last][word]
            if length[known] == length[last] + 1:
                link[new] = known
                return new
        copy = len(after)
        after.append(after[known].copy())
        link.append(link[known])
        length.append(length[last] + 1)
        while last >= 0 and after[last].get(word) == known:
            after[last][word] = copy
            last = link[last]
        link[known] = copy
        if new < 0:
            return copy
        link[new] = copy
        return new

    def read(self, words: list[int]) -> list[int]:
        """Adds a passage; for each word, the length of the longest run ending there that was read before."""
        after, link, length = self.next, self.link, self.length
        state = size = last = 0
        matched = []
        for word in words:
            while state and word not in after[state]:
                state = link[state]
                size = length[state]
            if word in after[state]:
                state = after[state][word]
                size += 1
            matched.append(size)
            last = self._extend(last, word)
            while length[link[state]] >= size > 0:
                state = link[state]
        return matched


def _matches(shard: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each passage of a shard, which of its windows an earlier place has."""
    if sum(map(len, shard)) > AUTOMATON_WORDS:
        prints = [window_prints(words, WINDOW) for words in shard]
        every = np.concatenate(prints)
        again = np.ones(len(every), bool)
        again[np.unique(every, return_index=True)[1]] = False
        yield from np.split(again, np.cumsum([len(p) for p in prints])[:-1])
        return
    automaton = SuffixAutomaton()
    for words in shard:
        yield np.array(automaton.read(words.tolist())[WINDOW - 1 :]) >= WINDOW


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "gram"):
        gram, key, start = (table[c].to_numpy() for c in ("gram", "key", "start"))
        words = [np.frombuffer(t.as_buffer(), np.uint64) for t in table["tokens"]]
        cuts = [0, *(np.flatnonzero(gram[1:] != gram[:-1]) + 1).tolist(), len(gram)]
        rows = [(int(key[i]), int(start[i]) + int(w)) for a, b in zip(cuts, cuts[1:]) for i, again in enumerate(_matches(words[a:b]), a) for w in np.flatnonzero(again)]
        keys, places = np.array(rows, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(places.astype(np.int32)), pa.array((places + WINDOW).astype(np.int32))], ["key", "start", "end"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` (``key``, ``text``, others) with ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text``.

    Removes every word inside a run of ``WINDOW`` words that also starts earlier: in
    a document of smaller ``key``, or before in the same one. Kept words are joined
    by one space. Null texts have no words. Keys must be unique and not null; columns
    named like the added ones are replaced.
    """
    added = {"n_words": "long", "n_removed": "long", "kept_sha256": "string", "kept_text": "string"}
    frame = with_spans(documents.drop(*added, "spans"), repeated_spans(documents, _words, WINDOW, _GRAM, _resolve))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                own = batch.slice(texts.first_row, len(texts))
                words = texts.spans(WHITE_SPACE)
                gone = covered_tokens(own["spans"], words.bounds)
                data, kept = texts.data.tobytes(), []
                bounds, start, end = words.bounds.tolist(), words.start.tolist(), words.end.tolist()
                removed = np.diff(np.r_[0, np.cumsum(gone)][words.bounds])
                for i, n in enumerate(removed.tolist()):
                    own_words = range(bounds[i], bounds[i + 1]) if n < bounds[i + 1] - bounds[i] else ()
                    if n:
                        own_words = (w for w in own_words if not gone[w])
                        kept.append(b" ".join(data[start[w] : end[w]] for w in own_words))
                    else:
                        kept.append(b" ".join(data[texts.offsets[i] : texts.offsets[i + 1]].split()))
                digests = [hashlib.sha256(k).hexdigest() for k in kept]
                through = [own[c] for c in own.schema.names if c != "spans"]
                new = [pa.array(words.counts), pa.array(removed), pa.array(digests), pa.array([k.decode() for k in kept], pa.string())]
                yield pa.RecordBatch.from_arrays([*through, *new], [*(c for c in own.schema.names if c != "spans"), *added])

    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in frame.schema if f.name != "spans"]
    return frame.mapInArrow(cleaned, ", ".join([*fields, *(f"{c} {t}" for c, t in added.items())]))
