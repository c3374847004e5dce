"""Search for windows of a fixed size that a corpus holds more than once.

Every window is filed under its smallest gram, so equal windows meet under the same
gram. Neighbouring windows with one smallest gram form a passage; most passages of
copied text are equal as a whole and need one row each. Only where copies begin, end
or differ do passages under one gram differ, and only those have to be compared.

A common phrase can bring one gram very many different passages. Those of such a gram
are not gathered in one place. Each of their windows has half of its other tokens before
or behind the gram, so it can only occur again if the gram does with that half beside
it. Few do; their windows are a row each, and joins find the earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.stored import stored
from careflow.llm.text_arrays import _BYTE_VALUES, Texts, covered, mixed, prefix_sums, span_prints, text_slices, window_prints

Tokens = Callable[[Texts], tuple[np.ndarray, np.ndarray]]
#: Passages of a gram from which on they are compared by joins, and the share (one in so many) that is counted for it.
CROWD, COUNTED = 1000, 16


@dataclass
class Passages:
    """Windows ``start`` to ``start + count - 1`` of ``text`` whose smallest gram is ``gram``.

    ``content`` is the print of what they span. Only ``looped`` ones can hold a window twice.
    """

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    gram: np.ndarray
    content: np.ndarray
    looped: np.ndarray


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, by the first's place."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def passages(values: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> Passages:
    """All windows of the texts that begin at ``bounds`` in ``values``, gathered by their smallest gram."""
    none = np.empty(0, np.int64)
    if len(values) < window:
        return Passages(none, none, none, none.view(np.uint64), none.view(np.uint64), none > 0)
    sums = prefix_sums(_BYTE_VALUES[values] if values.dtype == np.uint8 else values)
    places = np.arange(len(values) - gram + 1)
    grams = span_prints(sums, places, places + gram)
    least = smallest(grams, window - gram + 1)
    fits = np.ones(len(least) + 1, bool)
    fits[-1] = False
    change = np.bincount(np.maximum(bounds[1:-1] - window + 1, bounds[:-2]).clip(max=len(least)), minlength=len(least) + 1)
    change -= np.bincount(bounds[1:-1].clip(max=len(least)), minlength=len(least) + 1)
    fits &= np.cumsum(change) == 0
    new = np.r_[True, least[1:] != least[:-1]] & fits[:-1]
    new[1:] |= fits[1:-1] & ~fits[:-2]
    new[bounds[1:-1][bounds[1:-1] < len(new)]] |= fits[bounds[1:-1][bounds[1:-1] < len(new)]]
    start = np.flatnonzero(new)
    stop = np.flatnonzero(fits[:-1] & np.r_[new[1:] | ~fits[1:-1], True]) + 1
    text = np.searchsorted(bounds, start, "right") - 1
    # A window can only come twice if its smallest gram leaves and is still the smallest.
    left = np.searchsorted(np.flatnonzero((grams[: len(least) - 1] == least[:-1]) & (least[1:] == least[:-1])), np.stack([start, stop - 1]))
    return Passages(text, start - bounds[text], stop - start, least[start], span_prints(sums, start, stop + window - 1), left[1] > left[0])


#: Kinds of rows: a passage equal to an earlier one, and the first of its content where others under its gram differ.
COPY, DIFFERENT = 0, 1
_ROW = "gram long, content long, key long, start int, count int, known boolean, looped boolean"
_SIDED = f"{_ROW}, before long, behind long, split int, early long, late long"


def _beside_gram(values: np.ndarray, first: np.ndarray, count: np.ndarray, least: np.ndarray, window: int, gram: int) -> list[np.ndarray]:
    """Prints of the gram with half a window's rest before it, and with the other half behind it.

    The first windows of a passage, as many as the next array says, have all of the former; the
    others have all of the latter. Last come the prints of what these two groups of windows span.
    Passages with several places for their gram have no use for the former prints.
    """
    sums = prefix_sums(_BYTE_VALUES[values] if values.dtype == np.uint8 else values)
    at, open_ = first + count - 1, np.arange(len(first))
    while len(open_):
        open_ = open_[(span_prints(sums, at[open_], at[open_] + gram) != least[open_]) & (at[open_] < first[open_] + window - gram)]
        at[open_] += 1
    half = (window - gram) // 2
    split = (at - half - first + 1).clip(0, count)
    before = span_prints(sums, (at - half).clip(min=0), at + gram)
    behind = ~span_prints(sums, at, (at + window - half + 1).clip(max=len(values)))
    early = span_prints(sums, first, first + split + window - 1)
    late = ~span_prints(sums, (first + split).clip(max=len(values) - 1), first + count + window - 1)
    return [before.view(np.int64), behind.view(np.int64), split.astype(np.int32), early.view(np.int64), late.view(np.int64)]


def _listed(tokens: Tokens, window: int, gram: int, crowded: np.ndarray, inside: bool = False):
    """All passages of the corpus but those of ``crowded`` grams, or only those if ``inside``, with the tokens beside the gram.

    Passages already met in the same slice are copies and need no comparison; they are never ``inside``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                values, bounds = tokens(texts)
                found = passages(values, bounds, window, gram)
                keys = batch["key"].slice(texts.first_row, len(texts)).to_numpy(zero_copy_only=False)[found.text]
                order = np.lexsort((found.start, keys))
                _, first = np.unique((mixed(found.gram) ^ found.content)[order], return_index=True)
                known = np.ones(len(keys), bool)
                known[order[first]] = False
                grams = np.where(known, mixed(keys.view(np.uint64) + found.start.view(np.uint64)), found.gram).view(np.int64)
                columns = [grams, found.content.view(np.int64), keys, found.start.astype(np.int32), found.count.astype(np.int32), known, found.looped]
                asked = (np.isin(columns[0], crowded) & ~known) == inside
                own, names = [c[asked] for c in columns], ["gram", "content", "key", "start", "count", "known", "looped"]
                if inside:
                    own += _beside_gram(values, (bounds[found.text] + found.start)[asked], found.count[asked], found.gram[asked], window, gram)
                    names += ["before", "behind", "split", "early", "late"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in own], names)

    return rows


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Sorted batches cut anew so that no value of ``column`` is in two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch[column].to_numpy(zero_copy_only=False)
        if not len(values):
            continue
        cut = int(np.searchsorted(values, values[-1], "left"))
        if cut or (held and held[-1][column][-1].as_py() != values[0]):
            if held and held[-1][column][-1].as_py() != values[0]:
                yield pa.Table.from_batches(held)
                held = []
            if cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies and differing passages among rows sorted by gram and place; all others occur once."""
    for table in whole_groups(batches, "gram"):
        gram, content, known, looped = (table[c].to_numpy() for c in ("gram", "content", "known", "looped"))
        begin = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
        group = np.repeat(np.arange(len(begin)), np.diff(np.r_[begin, len(gram)]))
        _, first = np.unique(mixed(content.view(np.uint64)) ^ gram.view(np.uint64), return_index=True)
        new = np.zeros(len(gram), bool)
        new[first] = True
        different = np.bincount(group[new], minlength=len(begin))[group] > 1
        keep = np.flatnonzero(~new | known | different | looped)
        kind = np.where(new & ~known, DIFFERENT, COPY)[keep].astype(np.int32)
        rows = table.select(["key", "start", "count", "gram"]).take(pa.array(keep)).append_column("kind", pa.array(kind))
        yield from rows.combine_chunks().to_batches()


def _cut_out(tokens: Tokens, window: int):
    """The tokens of the passages that are asked for."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                values, bounds = tokens(texts)
                asked = batch["asked"].slice(texts.first_row, len(texts))
                text = np.repeat(np.arange(len(texts)), asked.value_lengths().to_numpy())
                start, count, gram = (asked.flatten().field(c) for c in ("start", "count", "gram"))
                first = bounds[text] + start.to_numpy()
                own = [values[a:b].tobytes() for a, b in zip(first.tolist(), (first + count.to_numpy() + window - 1).tolist())]
                key = batch["key"].slice(texts.first_row, len(texts)).take(pa.array(text))
                yield pa.RecordBatch.from_arrays([gram, key, start, pa.array(own, pa.binary())], ["gram", "key", "start", "tokens"])

    return rows


def _crowded(listed: DataFrame) -> np.ndarray:
    """Grams with more than about ``CROWD`` passages, estimated from a share of them."""
    some = listed.where(f"NOT known AND pmod(xxhash64(key, start), {COUNTED}) = 0").groupBy("gram").count()
    return some.where(F.col("count") * COUNTED > CROWD).select("gram").toArrow()["gram"].to_numpy()


def _windows(tokens: Tokens, window: int):
    """The windows of the passages that are asked for: a row for each that no earlier text or place of its slice holds.

    The others are repeated whatever the rest of the corpus holds. Each run of them is one row without ``content``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                values, bounds = tokens(texts)
                prints = window_prints(_BYTE_VALUES[values] if values.dtype == np.uint8 else values, window)
                asked = batch["asked"].slice(texts.first_row, len(texts))
                start, count, gram = (asked.flatten().field(c).to_numpy() for c in ("start", "count", "gram"))
                text = np.repeat(np.repeat(np.arange(len(texts)), asked.value_lengths().to_numpy()), count)
                place = np.arange(len(text)) + np.repeat(start - np.cumsum(count) + count, count)
                key = batch["key"].slice(texts.first_row, len(texts)).to_numpy(zero_copy_only=False)[text]
                content = prints[bounds[text] + place].view(np.int64)
                order = np.lexsort((place, key))
                known = np.ones(len(text), bool)
                known[order[np.unique(content[order], return_index=True)[1]]] = False
                joined = known[1:] & known[:-1] & (text[1:] == text[:-1]) & (place[1:] == place[:-1] + 1)
                first = np.flatnonzero(np.r_[True, ~joined][: len(text)])
                last = np.r_[first[1:], len(text)][: len(first)] - 1
                columns = [np.repeat(gram, count)[first], pa.array(content[first], mask=known[first]), key[first], place[first].astype(np.int32), (place[last] + window).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["gram", "content", "key", "start", "end"])

    return rows


def _later(rows: DataFrame, first: DataFrame) -> DataFrame:
    """``rows`` whose content also stands earlier.

    ``first`` has to be stored: Spark splits a content with very many rows only if no
    aggregate runs in the stage of the join.
    """
    return rows.join(first, ["gram", "content"]).where("key <> first.key OR start <> first.start")


def _crowded_spans(texts: DataFrame, listed: DataFrame, tokens: Tokens, window: int) -> DataFrame:
    """Repeated spans among the passages of crowded grams: whole copies, then equal windows of passages that differ."""
    listed = stored(listed.drop("known"), "crowded")
    place = F.struct("key", "start", "count", "before", "behind", "split", "early", "late", "looped")
    first = stored(listed.groupBy("gram", "content").agg(F.min(place).alias("first")), "first")
    copies = _later(listed, first).select("key", "start", (F.col("start") + F.col("count") + window - 1).alias("end"))

    # Passages that differ: windows with the same tokens before or behind the gram as those of another passage.
    sides = first.select("gram", "first.key", F.inline(F.expr("""array(
        named_struct('beside', first.before, 'content', first.early, 'start', first.start, 'count', first.split),
        named_struct('beside', first.behind, 'content', first.late, 'start', first.start + first.split, 'count', first.count - first.split))"""))).where("count > 0")
    several = first.where("first.looped").select("gram").distinct()
    shared = sides.groupBy("gram", "beside").count().where("count > 1").drop("count")
    single = sides.join(several, "gram", "left_anti").join(shared, ["gram", "beside"], "left_semi")
    again = stored(sides.join(several, "gram", "left_semi").unionByName(single).drop("beside"), "sides")
    different = stored(again.groupBy("gram", "content").agg(F.min(F.struct("key", "start", "count")).alias("first")), "different-sides")
    copies = copies.union(_later(again, different).select("key", "start", (F.col("start") + F.col("count") + window - 1).alias("end")))
    # Stored, so that its size is known: texts are only shuffled for it if it is large.
    asked = stored(different.select("gram", "first.*").groupBy("key").agg(F.collect_list(F.struct("start", "count", "gram")).alias("asked")), "asked")
    windows = stored(texts.join(asked, "key").mapInArrow(_windows(tokens, window), "gram long, content long, key long, start int, end int"), "windows")
    copies = copies.union(windows.where("content IS NULL").select("key", "start", "end"))
    windows = windows.where("content IS NOT NULL")
    repeated = windows.groupBy("gram", "content").agg(F.min(F.struct("key", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return copies.union(_later(windows, stored(repeated, "repeated")).select("key", "start", "end"))


def repeated_spans(documents: DataFrame, tokens: Tokens, window: int, gram: int, resolve) -> DataFrame:
    """``key``, ``start`` and ``end`` of token spans covered by windows that also start earlier.

    Earlier means in a document of smaller ``key``, or before in the same one.
    ``tokens`` gives the values of some texts and where each text's begin.
    ``resolve`` finds the spans among passages that differ, given as batches sorted by
    ``gram``, ``key`` and ``start`` with their ``tokens``. Spans may overlap.
    """
    texts = documents.select("key", "text")
    listed = lambda grams, inside=False: texts.mapInArrow(_listed(tokens, window, gram, grams, inside), _SIDED if inside else _ROW)
    crowded = _crowded(listed(np.empty(0, np.int64)))
    ordered = listed(crowded).repartition("gram").sortWithinPartitions("gram", "key", "start")
    found = stored(ordered.mapInArrow(_compared, "key long, start int, count int, gram long, kind int"), "passages")
    asked = found.where(F.col("kind") == DIFFERENT).groupBy("key").agg(F.collect_list(F.struct("start", "count", "gram")).alias("asked"))
    cut = texts.join(asked, "key").mapInArrow(_cut_out(tokens, window), "gram long, key long, start int, tokens binary")
    resolved = cut.repartition("gram").sortWithinPartitions("gram", "key", "start").mapInArrow(resolve, "key long, start int, end int")
    copies = found.where(F.col("kind") == COPY).select("key", "start", (F.col("start") + F.col("count") + window - 1).alias("end"))
    spans = copies.union(resolved)
    return spans.union(_crowded_spans(texts, listed(crowded, True), tokens, window)) if len(crowded) else spans


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``documents`` with the array ``spans`` of the rows of ``spans`` with their ``key``."""
    own = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return documents.join(own, "key", "left")


def covered_tokens(spans: pa.ListArray, bounds: np.ndarray) -> np.ndarray:
    """Which tokens of the texts that begin at ``bounds`` their spans cover."""
    text = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
    start, end = (spans.flatten().field(c).to_numpy() + bounds[text] for c in ("start", "end"))
    return covered(int(bounds[-1]), start, end)
