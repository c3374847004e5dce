"""Sampled subword segmentations of texts, without replacement.

Every text is a lattice: places between bytes, joined by the pieces of a
SentencePiece vocabulary. A perturbed best-first search draws different whole
segmentations: the first takes an edge at every place by its chance; what it left
aside at each place keeps the best perturbed value (a truncated Gumbel draw) that any
segmentation there could have, and the next one branches off where that is highest.
The value at which the search stops gives each sample's chance of being included, by
which statistics over samples can be weighted. Draws depend on the row's key only.

Lattices are cut at spaces, which pieces never cross, so each different word's
lattice is built once and serves all of its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.text_arrays import _BYTE_VALUES, Texts, mixed, prefix_sums, span_prints, text_slices

SAMPLES = 2
_SLICE_BYTES = 512 << 10
_WORD_BYTES = 256
#: Bytes of new words whose lattices are built at once, and edges that are kept for later texts.
_LEARNED_BYTES = 64 << 10
_KNOWN_EDGES = 3_000_000
#: Log chance of a byte that stands for itself, which happens only where no piece begins.
_BYTE_WEIGHT = -25.0
_LEAST_CHANCE = 1e-5
#: Segmentations that share a beginning this unlikely (minus log chance) are never the next best.
_NEGLIGIBLE = 80.0


@dataclass
class Pieces:
    """A vocabulary as byte strings: a trie of all beginnings of pieces, and the piece that each is, or -1.

    A beginning is known by its slot, the empty one by 0. The one that is a byte longer has the
    slot ``base`` + that byte, if ``owner`` of that slot is the shorter one.
    """

    base: np.ndarray
    owner: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    byte_ids: np.ndarray
    longest: int

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Pieces weigh as words of their rank do in running text: the chance falls as one over the rank."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        known: dict[bytes, int] = {}
        byte_ids, normal = np.zeros(256, np.int32), []
        for i in range(model.vocab_size()):
            if model.is_byte(i):
                byte_ids[int(model.id_to_piece(i)[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                known[model.id_to_piece(i).replace("▁", " ").encode()] = i
                normal.append(i)
        rank = np.argsort(np.argsort([-model.get_score(i) for i in normal], kind="stable"), kind="stable")
        weights = np.zeros(model.vocab_size(), np.float64)
        weights[normal] = -np.log(rank + 10.0)
        weights -= np.log(np.exp(weights[normal]).sum())
        return cls(*_trie(known), weights, byte_ids, max(map(len, known)))


def _trie(known: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``owner`` and ``ids`` of :class:`Pieces`; beginnings with many next bytes find room first."""
    following: dict[bytes, list[int]] = {}
    for start in sorted({piece[:n] for piece in known for n in range(1, len(piece) + 1)}):
        following.setdefault(start[:-1], []).append(start[-1])
    size = 4 * sum(map(len, following.values())) + 256
    taken, bases, at = bytearray(size + 256), {}, 0
    taken[0] = 1
    for start, after in sorted(following.items(), key=lambda item: -len(item[1])):
        while any(taken[at + byte] for byte in after):
            at = (at + 1) % size
        bases[start] = at
        for byte in after:
            taken[at + byte] = 1
    slots = {b"": 0} | {start + bytes([byte]): bases[start] + byte for start, after in following.items() for byte in after}
    base, owner, ids = np.zeros(len(taken), np.int32), np.full(len(taken), -1, np.int32), np.full(len(taken), -1, np.int32)
    for start, slot in slots.items():
        base[slot], ids[slot] = bases.get(start, 0), known.get(start, -1)
        if start:
            owner[slot] = slots[start[:-1]]
    return base, owner, ids


def _with(values: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """``values`` with ``more`` behind the first ``used``. Spare room is kept, so that few calls copy all."""
    end = used + len(more)
    if end > len(values):
        values, old = np.empty(end + end // 4, values.dtype), values
        values[:used] = old[:used]
    values[used:end] = more
    return values


@dataclass
class Lattices:
    """Edges of all known words, by the place they leave, long pieces first.

    ``begin`` has each place's first edge, ``upto`` the chances of a place's edges up to
    this one, ``others`` the chances of all but this one. Edges rarer than ``_LEAST_CHANCE`` are left out, but only in words that have
    at least ``samples`` segmentations without them. Arrays have spare room behind the known ``places`` and ``edges``.
    """

    pieces: Pieces
    samples: int = SAMPLES
    places: int = 0
    edges: int = 0
    prints: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    entry: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    begin: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    upto: np.ndarray = field(default_factory=lambda: np.empty(0, np.float32))
    chance: np.ndarray = field(default_factory=lambda: np.empty(0, np.float32))
    others: np.ndarray = field(default_factory=lambda: np.empty(0, np.float32))
    target: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    piece: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))

    def learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, prints: np.ndarray) -> None:
        """Adds words of ``data``. Places are numbered so that a word's end comes first; a target of -1 ends it."""
        size = end - start
        word = np.repeat(np.arange(len(size)), size)
        first = np.cumsum(size) - size
        at = np.arange(len(word)) - first[word] + start[word]
        room = end[word] - at
        by_room = np.argsort(room.astype(np.uint16), kind="stable")
        number = np.empty(len(at), np.int32)
        number[by_room] = np.arange(len(at), dtype=np.int32)
        text = np.r_[data[at], np.zeros(self.pieces.longest, np.uint8)]
        alive, slot, found_by_length, edges_of = np.arange(len(at), dtype=np.int32), np.zeros(len(at), np.int32), [], np.zeros(len(at), np.int32)
        for length in range(1, self.pieces.longest + 1):
            longer = self.pieces.base[slot] + text[alive + (length - 1)]
            begins = np.flatnonzero((self.pieces.owner[longer] == slot) & (room[alive] >= length))
            alive, slot = alive[begins], longer[begins]
            if not len(alive):
                break
            found = self.pieces.ids[slot]
            whole = np.flatnonzero(found >= 0)
            leaves = alive[whole]
            found_by_length.append((length, leaves, found[whole]))
            edges_of[leaves] += 1
        alone = np.flatnonzero(edges_of == 0)
        edges_of[alone] = 1
        edges_of = edges_of[by_room]
        begin = np.r_[0, np.cumsum(edges_of)]
        free = begin[number]
        piece, weight, target, place = np.empty(begin[-1], np.int32), np.empty(begin[-1]), np.empty(begin[-1], np.int32), np.repeat(np.arange(len(at), dtype=np.int32), edges_of)
        after = np.r_[number, np.int32(-1)]
        for length, leaves, found in [*found_by_length[::-1], (1, alone, None)]:
            edge = free[leaves]
            free[leaves] += 1
            piece[edge] = self.pieces.byte_ids[text[leaves]] if found is None else found
            weight[edge] = _BYTE_WEIGHT if found is None else self.pieces.weights[found]
            target[edge] = np.where(room[leaves] == length, -1, after[leaves + length])
        value = np.zeros(len(at) + 1)
        levels = np.searchsorted(room[by_room], np.arange(1, int(room.max(initial=0)) + 2))
        total = np.empty(len(place))
        for a, b in zip(levels[:-1].tolist(), levels[1:].tolist()):
            if a < b:
                edges = slice(begin[a], begin[b])
                total[edges] = weight[edges] + value[target[edges]]
                most = np.maximum.reduceat(total[edges], begin[a:b] - begin[a])
                spread = np.exp(total[edges] - np.repeat(most, np.diff(begin[a : b + 1])))
                value[a:b] = most + np.log(np.add.reduceat(spread, begin[a:b] - begin[a]))
        chance = np.exp(total - value[place])
        keep = chance >= _LEAST_CHANCE
        paths = np.ones(len(at) + 1)
        for a, b in zip(levels[:-1].tolist(), levels[1:].tolist()):
            if a < b:
                edges = slice(begin[a], begin[b])
                paths[a:b] = np.add.reduceat(np.where(keep[edges], paths[target[edges]], 0), begin[a:b] - begin[a]).clip(max=self.samples)
        word_of = np.empty(len(at), np.int64)
        word_of[number] = word
        keep |= (paths[number[first]] < self.samples)[word_of[place]]
        chance, place, target, piece = chance[keep], place[keep], target[keep], piece[keep]
        begin = np.r_[0, np.cumsum(np.bincount(place, minlength=len(at)))]
        upto = np.cumsum(chance)
        upto -= np.r_[0, upto][begin[place]]
        whole = upto[begin[1:] - 1]
        chance, upto = chance / whole[place], upto / whole[place]
        upto[begin[1:] - 1] = 2.0
        # Beside an edge that is almost certain, the small chances of the others are added up, as one minus its own would be 0.
        rare = np.add.reduceat(np.where(chance > 0.5, 0, chance), begin[:-1])
        others = np.where(chance > 0.5, rare[place], 1 - chance)
        order = np.argsort(prints)
        into = np.searchsorted(self.prints, prints[order])
        self.prints = np.insert(self.prints, into, prints[order])
        self.entry = np.insert(self.entry, into, (number[first] + self.places)[order])
        self.begin = _with(self.begin, self.places + 1, begin[1:] + self.edges)
        self.upto, self.chance = _with(self.upto, self.edges, upto), _with(self.chance, self.edges, chance)
        self.others = _with(self.others, self.edges, others)
        self.target = _with(self.target, self.edges, np.where(target < 0, -1, target + self.places))
        self.piece = _with(self.piece, self.edges, piece)
        self.places, self.edges = self.places + len(at), self.edges + len(piece)

    def draw(self, place: np.ndarray, random: np.ndarray) -> np.ndarray:
        """An edge from each place, by its chance; ``random`` lies between 0 and 1."""
        edge = self.begin[place]
        more = np.flatnonzero(random >= self.upto[edge])
        while len(more):
            edge[more] += 1
            more = more[random[more] >= self.upto[edge[more]]]
        return edge


def uniform(seed: np.ndarray) -> np.ndarray:
    """A number between 0 and 1 (neither) for each 64-bit seed."""
    return ((mixed(seed) >> np.uint64(12)).astype(np.float64) + 0.5) / 2**52


def _seeds(keys: np.ndarray, turn: int) -> np.ndarray:
    return mixed(keys.astype(np.int64).view(np.uint64) + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))


def _draw_paths(lattices: Lattices, entry: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A path from each place to its word's end (-1: there already): all edges in order, and how many each has."""
    size, steps = np.zeros(len(entry), np.int64), []
    active = np.flatnonzero(entry >= 0)
    place = entry[active]
    while len(active):
        edge = lattices.draw(place, uniform(seeds[active] + np.uint64(len(steps))))
        steps.append((active, edge))
        size[active] += 1
        place = lattices.target[edge]
        active, place = active[place >= 0], place[place >= 0]
    begin = np.cumsum(size) - size
    edges = np.empty(int(size.sum()), np.int32)
    for k, (who, edge) in enumerate(steps):
        edges[begin[who] + k] = edge
    return edges, size


def _left_aside(prefix: np.ndarray, rest: np.ndarray, top: np.ndarray, random: np.ndarray) -> np.ndarray:
    """Best perturbed value of what each step left aside: Gumbel draws cut off at ``top``.

    ``prefix`` is the log chance of all steps before, ``rest`` the chance of what was left aside.
    """
    with np.errstate(divide="ignore", over="ignore"):
        place = prefix + np.log(rest)
        return np.where(rest > 0, -np.logaddexp(-top, np.log(-np.log(random)) - place), -np.inf)


@dataclass
class _Branches:
    """Where the next samples leave earlier ones: ``text`` (its place among the filled ones), the ``prefix`` they share, the
    ``edge`` taken there, all edges used up there, the chance of the others (``rest``), and the first word behind (``word``)."""

    text: list[int] = field(default_factory=list)
    prefix: list[np.ndarray] = field(default_factory=list)
    edge: list[int] = field(default_factory=list)
    used: list[list[int]] = field(default_factory=list)
    rest: list[float] = field(default_factory=list)
    word: list[int] = field(default_factory=list)
    before: list[float] = field(default_factory=list)
    top: list[float] = field(default_factory=list)


def _next_branches(lattices: Lattices, drawn: list[list], nodes: list[list], noise: np.ndarray) -> _Branches:
    """The best node of each text that has one, taken out of ``nodes``, and an edge there that no sample has used."""
    out = _Branches()
    for i, own in enumerate(nodes):
        if not own or own[0][0] == -np.inf:
            continue
        top, parent, step, without, before = own.pop(0)
        path = drawn[i][parent][0]
        place = int(np.searchsorted(lattices.begin[: lattices.places + 1], path[step], "right")) - 1
        others = np.array([e for e in range(lattices.begin[place], lattices.begin[place + 1]) if e not in without])
        share = np.cumsum(lattices.chance[others])
        chosen = int(others[min(int(np.searchsorted(share, noise[i] * share[-1], "right")), len(others) - 1)])
        out.text.append(i)
        out.prefix.append(path[:step])
        out.edge.append(chosen)
        out.used.append([*without, chosen])
        out.rest.append(lattices.chance[others[others != chosen]].sum())
        out.word.append(int(np.count_nonzero(lattices.target[path[:step]] < 0)) + 1)
        out.before.append(before)
        out.top.append(top)
    return out


def segment(texts: Texts, keys: np.ndarray, lattices: Lattices, samples: int) -> Iterator[tuple[int, int, np.ndarray, float, float]]:
    """Text number, sample number, piece ids, log chance and inclusion chance of each drawn segmentation."""
    filled = np.flatnonzero(np.diff(texts.offsets))
    data = np.insert(texts.data, texts.offsets[filled], 32)
    offsets = texts.offsets + np.searchsorted(filled, np.arange(len(texts) + 1))
    start = np.flatnonzero(data == 32)
    gap = np.diff(np.r_[start, len(data)])
    pieces = -(-gap // _WORD_BYTES)
    start = np.repeat(start, pieces) + _WORD_BYTES * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    for _ in range(3):
        start += (data[start.clip(max=max(len(data) - 1, 0))] & 0xC0) == 0x80
    start = start[start < len(data)]
    start = start[np.r_[True, start[1:] != start[:-1]][: len(start)]]
    end, sums = np.r_[start[1:], len(data)][: len(start)], prefix_sums(_BYTE_VALUES[data])
    prints = span_prints(sums, start, end)
    codes, different = pd.factorize(prints)
    if lattices.edges > _KNOWN_EDGES:
        lattices.__init__(lattices.pieces, lattices.samples)
    new = np.flatnonzero(np.r_[lattices.prints, np.uint64(0)][np.searchsorted(lattices.prints, different)] != different)
    if len(new):
        first = np.empty(len(different), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        low, high, names = start[first[new]], end[first[new]], different[new]
        cuts = np.flatnonzero(np.diff(np.cumsum(high - low) // _LEARNED_BYTES)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(new)]):
            lattices.learn(data, low[a:b], high[a:b], names[a:b])
    entry = lattices.entry[np.searchsorted(lattices.prints, different)][codes] if len(codes) else np.empty(0, np.int32)
    bounds = np.searchsorted(start, offsets)
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    within = (np.arange(len(start)) - bounds[text_of]).astype(np.uint64) << np.uint64(16)

    drawn: list[list] = [[] for _ in filled]
    nodes: list[list] = [[] for _ in filled]
    for turn in range(samples if len(filled) else 0):
        seeds = _seeds(keys, turn)
        noise = uniform(seeds + np.uint64(1))[filled]
        if turn == 0:
            branches, active, first_word = None, np.arange(len(filled)), bounds[filled]
            before, top = np.zeros(len(filled)), -np.log(-np.log(noise))
        else:
            branches = _next_branches(lattices, drawn, nodes, noise)
            if not branches.text:
                break
            active = np.array(branches.text)
            first_word, before, top = bounds[filled[active]] + branches.word, np.array(branches.before), np.array(branches.top)
        text = filled[active]
        words = bounds[text + 1] - first_word
        word = np.repeat(first_word - np.cumsum(words) + words, words) + np.arange(words.sum())
        own, size = _draw_paths(lattices, entry[word], mixed(seeds[text_of[word]] + within[word]))
        at = np.r_[0, np.cumsum(size)][np.r_[0, np.cumsum(words)]]
        if branches:
            edge = np.array(branches.edge, np.int32)
            tail, size = _draw_paths(lattices, lattices.target[edge], seeds[text] + np.uint64(2))
            tail_at = np.r_[0, np.cumsum(size)]
            own = np.concatenate([part for k in range(len(text)) for part in (edge[k : k + 1], tail[tail_at[k] : tail_at[k + 1]], own[at[k] : at[k + 1]])])
            at += tail_at + np.arange(len(at))
        log_chance, left = np.log(lattices.chance[own]), lattices.others[own]
        if branches:
            left[at[:-1]] = branches.rest
        so_far, prefix = log_chance.astype(np.float64), log_chance.copy()
        cuts = at.tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            np.add.accumulate(so_far[a:b], out=so_far[a:b])
            np.add.accumulate(prefix[a:b], out=prefix[a:b])
        sizes = np.diff(at)
        so_far += np.repeat(before, sizes)
        total = so_far[at[1:] - 1].tolist()
        so_far -= log_chance
        near = np.flatnonzero(so_far > np.repeat(before - _NEGLIGIBLE, sizes))
        step_of = np.repeat(np.arange(len(text)), sizes)[near]
        prefix = before.astype(np.float32)[step_of] + prefix[near] - log_chance[near]
        random = uniform(seeds[text[step_of]] + ((near - at[step_of]).astype(np.uint64) << np.uint64(8)) + np.uint64(3))
        values = _left_aside(prefix, left[near], top[step_of], random)
        ends = np.searchsorted(near, at).tolist()
        for k, i in enumerate(active.tolist()):
            value, path = values[ends[k] : ends[k + 1]], own[cuts[k] : cuts[k + 1]]
            start = len(branches.prefix[k]) if branches else 0
            drawn[i].append((np.concatenate([branches.prefix[k], path]) if branches else path, total[k]))
            best = np.argpartition(-value, min(samples - turn, len(value) - 1))[: samples - turn]
            for b in best.tolist():
                used = branches.used[k] if branches and b == 0 else [int(path[b])]
                nodes[i].append((float(value[b]), len(drawn[i]) - 1, start + b, used, float(so_far[cuts[k] + b])))
            nodes[i].sort(key=lambda n: -n[0])
    for i, t in enumerate(filled.tolist()):
        limit = nodes[i][0][0] if nodes[i] else -np.inf
        for k, (path, total) in enumerate(drawn[i]):
            yield t, k, lattices.piece[path], total, float(-np.expm1(-np.exp(min(total - limit, 50.0)))) if limit > -np.inf else 1.0


def sample_segmentations(documents: DataFrame, model_file: str, samples: int = SAMPLES) -> DataFrame:
    """Up to ``samples`` different segmentations of every text of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``sample`` (from 0), ``piece_ids``, ``log_prob`` and
    ``inclusion``. Texts with fewer segmentations give all they have. Null and empty
    texts have one, without pieces. Pieces never cross spaces, nor every 256th byte
    of a run without spaces. Equal rows give equal samples; a missing id
    draws like 0. Other columns are ignored.
    """
    pieces = Pieces.load(model_file)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = Lattices(pieces, samples)
        for batch in batches:
            for texts in text_slices(batch["text"], _SLICE_BYTES):
                ids = batch["doc_id"].slice(texts.first_row, len(texts))
                keys = ids.fill_null(0).to_numpy(zero_copy_only=False)
                none = np.empty(0, np.int32)
                found = [(int(t), 0, none, 0.0, 1.0) for t in np.flatnonzero(np.diff(texts.offsets) == 0)]
                found += segment(texts, keys, lattices, samples)
                if found:
                    text, sample, paths, total, inclusion = zip(*found)
                    lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, paths)]).astype(np.int32), np.concatenate(paths).astype(np.int32))
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(text)), pa.array(sample, pa.int32()), lists, pa.array(total), pa.array(inclusion)], ["doc_id", "sample", "piece_ids", "log_prob", "inclusion"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, sample int, piece_ids array<int>, log_prob double, inclusion double")


def decode_segmentations(samples: DataFrame, model_file: str) -> DataFrame:
    """``samples`` with the ``text`` that its ``piece_ids`` stand for, in place of any column of that name; null for null."""

    def texts(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        for ids in columns:
            yield pd.Series([None if own is None else model.decode(list(map(int, own))) for own in ids], dtype="object")

    return samples.withColumn("text", F.pandas_udf(texts, "string")("piece_ids"))
