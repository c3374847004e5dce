"""Token-id files compressed by a grammar of repeated pairs.

Documents are encoded in the order of their ids and stored in blocks. In each
block, frequent pairs of neighbouring ids are replaced by new symbols, round after
round; the rules are stored with the number of ids that each symbol stands for, so
any document is decoded without the text before it. Blocks are rows of a Parquet
table, written and recovered by Spark like any other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from careflow.llm.text_arrays import LOWER, WHITE_SPACE, Texts, text_slices

#: Bytes of text that share a grammar.
BLOCK_BYTES = 4 << 20
#: Rounds of replacement, and occurrences that a pair needs to get a rule.
ROUNDS, LEAST_PAIRS = 3, 12
_KNOWN_PIECES = 3_000_000
_SLOTS = 20

BLOCK_COLUMNS = {
    "part": pa.int32(), "block": pa.int32(), "n_tokens": pa.int64(), "doc_ids": pa.list_(pa.int64()), "doc_tokens": pa.list_(pa.int64()),
    "terminals": pa.int64(), "width": pa.int32(), "rules": pa.binary(), "rule_lengths": pa.binary(), "symbols": pa.binary(),
}
_SQL = {pa.int32(): "int", pa.int64(): "bigint", pa.binary(): "binary", pa.list_(pa.int64()): "array<bigint>"}


def gathered(values: np.ndarray, begin: np.ndarray, size: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``which`` of ``values``, one after the other, and where each ends."""
    own = size[which]
    end = np.cumsum(own, dtype=np.int64 if len(which) * int(size.max(initial=1)) >= 2**31 else np.int32)
    places = np.repeat(begin[which] - (end - own), own)
    places += np.arange(len(places), dtype=places.dtype)
    return values[places], end


@dataclass
class Grammar:
    """``symbols`` under ``terminals`` are ids; the others stand for the pairs in ``rules``, of ``lengths`` ids."""

    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    terminals: int

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for."""
        known: list[np.ndarray] = []
        for a, b in self.rules.tolist():
            known.append(np.concatenate([known[x - self.terminals] if x >= self.terminals else np.array([x], np.uint32) for x in (a, b)]))
        flat = np.concatenate([np.arange(self.terminals, dtype=np.uint32), *known])
        size = np.r_[np.ones(self.terminals, np.int32), self.lengths.astype(np.int32)]
        return gathered(flat, np.cumsum(size, dtype=np.int32) - size, size, symbols)[0]

    def document(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the block, expanding only the symbols that hold them."""
        own = self.symbols.astype(np.int64) - self.terminals
        size = np.where(own >= 0, np.r_[self.lengths, 1][own.clip(-1)], 1)
        end = np.cumsum(size)
        a, b = np.searchsorted(end, start, "right"), np.searchsorted(end, stop, "left") + 1
        skip = start - (end[a - 1] if a else 0)
        return self.expand(self.symbols[a:b])[skip : skip + stop - start]


def pair_grammar(ids: np.ndarray, terminals: int, end_id: int, rounds: int = ROUNDS, least: int = LEAST_PAIRS) -> Grammar:
    """Replaces pairs found ``least`` times or more, the most frequent first, in ``rounds`` passes.

    No pair begins with the end of a document, so documents begin at a symbol.
    Where pairs overlap, the first is replaced.
    """
    limit = max(1 << 16, terminals + (1 << 14))
    symbols, rules, lengths = ids.astype(np.uint32 if limit == 1 << 16 else np.uint64), [], [1] * 0
    half = 8 * symbols.dtype.itemsize // 2
    ends = np.zeros(limit, bool)
    ends[end_id] = True
    size = np.ones(limit, np.int64)
    top = terminals
    for k in range(rounds):
        keys = (symbols[:-1] << half) | symbols[1:]
        open_pairs = ~ends[symbols[:-1]]
        ordered = np.sort(keys[open_pairs])
        begin = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.empty(0, np.int64)
        count = np.diff(np.r_[begin, len(ordered)])
        often = count >= least
        pairs, count = ordered[begin[often]], count[often]
        pairs = pairs[np.argsort(-count, kind="stable")][: (limit - top) // (rounds - k)]
        if not len(pairs):
            break
        slot = lambda x: ((x ^ (x >> 15)) * x.dtype.type(0x9E3779B1)) >> (2 * half - _SLOTS)
        table = np.full(1 << _SLOTS, -1, np.int32)
        table[slot(pairs)[::-1]] = np.arange(len(pairs), dtype=np.int32)[::-1]
        pairs = pairs[np.sort(np.unique(table[slot(pairs)]))]
        table[slot(pairs)] = np.arange(len(pairs), dtype=np.int32)
        rule = table[slot(keys)]
        at = np.flatnonzero((rule >= 0) & open_pairs)
        at = at[pairs[rule[at]] == keys[at]]
        run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], np.arange(len(at)), 0)) if len(at) else at
        at = at[(np.arange(len(at)) - run) % 2 == 0]
        symbols[at] = top + rule[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        left, right = (pairs >> half).astype(np.int64), (pairs & ((1 << half) - 1)).astype(np.int64)
        new = np.arange(top, top + len(pairs))
        ends[new], size[new] = ends[right], size[left] + size[right]
        rules.append(np.stack([left, right], 1))
        top += len(pairs)
    return Grammar(symbols, np.concatenate([np.empty((0, 2), np.int64), *rules]), size[terminals:top], terminals)


#: 1: letters, 2: digits, 3: marks that no special token or contraction holds. Text may be cut between these classes.
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(65, 91), *range(97, 123)]] = 1
_KINDS[48:58] = 2
_KINDS[[ord(c) for c in "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"]] = 3


class WordEncoder:
    """Encodes texts piece by piece, each different piece once for as long as it is remembered.

    Right for tokenizers that ignore case, drop white space and keep letters,
    digits and marks apart.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.prints = np.empty(0, np.uint64)
        self.begin, self.size = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, pieces: list[str], prints: np.ndarray) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        order = np.argsort(prints)
        at = np.searchsorted(self.prints, prints[order])
        self.begin = np.insert(self.begin, at, (len(self.ids) + np.cumsum(size) - size)[order])
        self.size, self.prints = np.insert(self.size, at, size[order]), np.insert(self.prints, at, prints[order])
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(found), np.uint32, size.sum())]

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and their number for each text."""
        if len(self.prints) > _KNOWN_PIECES:
            self.forget()
        if b"<|" not in texts.data.tobytes():
            texts = Texts(texts.first_row, LOWER[texts.data], texts.offsets)
        kinds = _KINDS[texts.data]
        cuts = np.flatnonzero((kinds[1:] > 0) & (kinds[:-1] > 0) & ((kinds[1:] != kinds[:-1]) | (kinds[1:] == 2))) + 1
        pieces = texts.spans(WHITE_SPACE, cuts)
        codes, different = pd.factorize(pieces.prints)
        known = np.searchsorted(self.prints, different)
        new = np.flatnonzero(np.r_[self.prints, np.uint64(0)][known] != different)
        if len(new):
            first = np.empty(len(different), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            data = texts.data.tobytes()
            self._learn([data[a:b].decode() for a, b in zip(pieces.start[first[new]].tolist(), pieces.end[first[new]].tolist())], different[new])
            known = np.searchsorted(self.prints, different)
        begin, size = np.r_[self.begin[known], len(self.ids)], np.r_[self.size[known], 1]
        sequence = np.insert(codes, pieces.bounds[1:], len(different))
        out, end = gathered(np.r_[self.ids, np.uint32(end_id)], begin.astype(np.int32), size.astype(np.int32), sequence)
        return out, np.diff(np.r_[0, end[pieces.bounds[1:] + np.arange(len(texts))]])


class TextEncoder:
    """Encodes whole texts, for any tokenizer."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        data = texts.data.tobytes()
        whole = [data[a:b].decode() for a, b in pairwise(texts.offsets.tolist())]
        found = [[*x.ids, end_id] for x in self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(x) for x in found])


@lru_cache(2)
def _encoder(path: str, by_word: bool) -> WordEncoder | TextEncoder:
    """One encoder for all tasks of a worker, so that what it remembers serves them all."""
    return (WordEncoder if by_word else TextEncoder)(path)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, by_word: bool = False) -> None:
    """Encodes every text in ascending order of ``doc_id`` and writes the blocks to the new folder ``path``.

    Each document ends with ``end_id``; a null text is empty. ``by_word`` is for
    tokenizers as :class:`WordEncoder` describes them, and gives the same ids. Rows without an id
    come first, and rows with equal ids stand in the order of their texts.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = _encoder(tokenizer_file, by_word), TaskContext.get().partitionId(), 0
        terminals = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        for batch in batches:
            for texts in text_slices(batch["text"], BLOCK_BYTES):
                ids, sizes = encoder.encode(texts, end_id)
                grammar = pair_grammar(ids, terminals, end_id)
                width = 2 if terminals + len(grammar.rules) <= 1 << 16 else 4
                kind = f"<u{width}"
                row = [
                    part, block, len(ids), batch["doc_id"].slice(texts.first_row, len(texts)).to_pylist(), sizes, terminals, width,
                    grammar.rules.astype(kind).tobytes(), grammar.lengths.astype("<u4").tobytes(), grammar.symbols.astype(kind).tobytes(),
                ]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, BLOCK_COLUMNS.values())], list(BLOCK_COLUMNS))
                block += 1

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, ", ".join(f"{c} {_SQL[t]}" for c, t in BLOCK_COLUMNS.items())).write.parquet(path)


def read_grammar(row: dict) -> Grammar:
    """The grammar in a row of a token file."""
    kind = f"<u{row['width']}"
    lengths = np.frombuffer(row["rule_lengths"], "<u4").astype(np.int64)
    return Grammar(np.frombuffer(row["symbols"], kind), np.frombuffer(row["rules"], kind).reshape(-1, 2), lengths, row["terminals"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before the document), ``n_tokens`` and ``ids_crc32`` of every stored document."""
    table = spark.read.parquet(path)
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = lambda order: F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    blocks = table.select("part", "block", F.col("n_tokens").alias("size"))
    blocks = blocks.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("block_start"))
    starts = blocks.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grammar = read_grammar(row)
                ids, sizes = grammar.expand(grammar.symbols).astype("<u4"), np.array(row["doc_tokens"])
                end = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((end - sizes).tolist(), end.tolist())]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + end - sizes), pa.array(sizes), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return table.join(starts, ["part", "block"]).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
