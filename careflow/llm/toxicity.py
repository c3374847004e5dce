"""Toxicity by a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, target (who is addressed), negation
and reporting verb. Three small transducers are composed into one: the first
marks what a negation weakens, the second what is only reported speech, the third
what is aimed at somebody, named before ("you idiot") or after ("kill you"). Running it over a clause yields weighted matches
instead of single words; a document's matches give its score.

Insults and threats are a short list of starting words, corrected and extended
from labelled text: a word counts by the number of different neighbourhoods it has
in toxic and in clean documents, so text copied many times counts once. A learned
word that mostly stands right before a target is a threat, any other an insult. Stems whose
forms are found in toxic documents only are learned too, so that an inflected
language needs no list of forms. Where only most forms are, the stem is a hint, with a
weight of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.text_arrays import NOT_ALPHANUMERIC, Spans, Texts, mixed, span_prints, text_slices
from careflow.llm.training_rows import labelled_sample
from careflow.session import checkpoint_dir

#: Labelled documents that words and weights are learned from, at most.
TRAINING_ROWS = 8_000
#: Different neighbourhoods in toxic text that a word needs to be learned, and the share of all that must be toxic.
LEAST_NEIGHBOURHOODS, LEAST_SHARE = 8, 0.6
#: Words and stems that are learned, at most of each; those with the most neighbourhoods or forms in toxic text come first.
LEARNED = 5_000
#: Different forms that a stem needs in toxic text, the share of all its forms that are found only there, and its lengths in bytes.
LEAST_FORMS, LEAST_FORM_SHARE, STEM_LENGTHS = 8, 0.95, range(3, 9)
#: The share from which a stem is a hint.
LEAST_HINT_SHARE = 0.5

INSULT, THREAT, HINT, TARGET, NEGATION, REPORT, GAP, END = range(8)
STARTING_WORDS = {
    INSULT: "idiot idiots stupid moron morons loser losers scum trash pathetic worthless disgusting dumb imbecile",
    THREAT: "kill murder strangle stab",
    TARGET: "you your yours he she they him her them tu vous du ihr sie usted ustedes",
    NEGATION: "not never no nobody isn aren wasn don doesn pas jamais nicht nie kein nunca",
    REPORT: "said says wrote writes claimed claims quoted told called dit sagte dijo",
}
#: Words between a negation, target or reporting verb and what it bears on, at most.
REACH = 4

#: What a clause can yield, with the weight that each kind has before any text is seen.
KINDS = ("insult", "aimed_insult", "threat", "aimed_threat", "hint", "weakened", "reported")
PRIOR = np.array([3.5, 4.0, 2.0, 4.0, 0.5, 0.3, 1.0])

Transducer = dict[tuple[int, object], tuple[int, object]]


def _modifier(opening: int, marked: str) -> Transducer:
    """After ``opening``, insults and threats leave as ``marked`` until a gap or the clause's end."""
    rules: Transducer = {}
    for symbol in (INSULT, THREAT, HINT, TARGET, NEGATION, REPORT, "weakened", "reported"):
        rules[0, symbol] = (int(symbol == opening), symbol)
        rules[1, symbol] = (1, marked if symbol in (INSULT, THREAT, HINT) else symbol)
    return rules | {(s, symbol): (0, symbol) for s in (0, 1) for symbol in (GAP, END)}


def _aiming() -> Transducer:
    """Names each match by its kind, and whether it is aimed at somebody.

    State 1 has seen a target, states 2 and 3 an insult or a threat without one. A target
    that follows these adds a match of the aimed kind.
    """
    states = range(4)
    rules: Transducer = {(s, symbol): (0, None) for s in states for symbol in (GAP, END)}
    for state in states:
        rules |= {(state, x): (state, None) for x in (NEGATION, REPORT)}
        rules |= {(state, x): (state, x) for x in ("weakened", "reported")}
        rules[state, HINT] = (state, "hint")
        rules[state, TARGET] = (1, {2: "aimed_insult", 3: "aimed_threat"}.get(state))
        rules[state, INSULT] = (1, "aimed_insult") if state == 1 else (2, "insult")
        rules[state, THREAT] = (1, "aimed_threat") if state == 1 else (3, "threat")
    return rules


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that feeds what ``first`` writes to ``second``."""
    width = 1 + max(state for state, _ in second)
    return {
        (a * width + b, symbol): (to * width + second[b, out][0], second[b, out][1])
        for (a, symbol), (to, out) in first.items()
        for b in range(width)
    }


GRAMMAR = compose(compose(_modifier(NEGATION, "weakened"), _modifier(REPORT, "reported")), _aiming())

_CLAUSE_END = np.zeros(256, bool)
_CLAUSE_END[[ord(c) for c in ".!?;\n"]] = True


def _word_print(word: str) -> int:
    return int(next(text_slices(pa.array([word]), lower=True)).spans(NOT_ALPHANUMERIC).prints[0])


@dataclass
class Lexicon:
    """Fingerprints of words in rising order with their symbols, and of stems by what they stand for and their length."""

    prints: np.ndarray
    symbols: np.ndarray
    stems: dict[tuple[int, int], np.ndarray]

    @classmethod
    def of(cls, entries: dict[int, int], stems: dict[tuple[int, int], list[int]]) -> Lexicon:
        keys = sorted(entries)
        return cls(np.array(keys, np.uint64), np.array([entries[k] for k in keys]), {n: np.array(sorted(x), np.uint64) for n, x in sorted(stems.items())})

    def read(self, words: Spans) -> np.ndarray:
        """The symbol of each word, -1 for those that mean nothing here."""
        at = np.searchsorted(self.prints, words.prints).clip(max=len(self.prints) - 1)
        symbols = np.where(self.prints[at] == words.prints, self.symbols[at], -1)
        for (symbol, length), known in self.stems.items():
            long = np.flatnonzero((words.end - words.start >= length) & (symbols < 0))
            symbols[long[_among(known, _stems(words, long, length))]] = symbol
        return symbols


def _stems(words: Spans, which: np.ndarray, length: int) -> np.ndarray:
    start = words.start[which]
    return span_prints(words.texts.byte_sums, start, start + length)


def _among(known: np.ndarray, prints: np.ndarray) -> np.ndarray:
    return known[np.searchsorted(known, prints).clip(max=len(known) - 1)] == prints


def clause_matches(texts: Texts, lexicon: Lexicon) -> np.ndarray:
    """Number of matches of each kind in ``KINDS``, a row per text."""
    words = texts.spans(NOT_ALPHANUMERIC)
    out = np.zeros((len(texts), len(KINDS)))
    symbols = lexicon.read(words)
    marked = np.flatnonzero(symbols >= 0)
    text = np.searchsorted(words.bounds, marked, "right") - 1
    own = np.isin(text, text[np.isin(symbols[marked], (INSULT, THREAT, HINT))])
    marked, text = marked[own], text[own]
    clause = np.searchsorted(np.flatnonzero(_CLAUSE_END[texts.data]), words.start[marked])
    state, last = 0, (-1, -1, -1)
    for word, symbol, t, c in zip(marked.tolist(), symbols[marked].tolist(), text.tolist(), clause.tolist()):
        if (t, c) != last[:2]:
            state, _ = GRAMMAR[state, END]
        elif word - last[2] > REACH:
            state, _ = GRAMMAR[state, GAP]
        state, kind = GRAMMAR[state, symbol]
        if kind is not None:
            out[t, KINDS.index(kind)] += 1
        last = (t, c, word)
    return out


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray
    base: float

    def score(self, matches: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.base + _evidence(matches) @ self.weights)))


def _evidence(matches: np.ndarray) -> np.ndarray:
    """Every further match of a kind counts, but less than the one before."""
    return np.log2(1 + matches)


def _neighbourhoods(targets: np.ndarray):
    """Each word with the word before it and the one after it, once for each slice of texts.

    ``onto`` is 1 where one of ``targets`` follows.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], lower=True):
                words = texts.spans(NOT_ALPHANUMERIC)
                around = np.r_[np.uint64(0), words.prints, np.uint64(0)]
                near = mixed(around[:-2]) + around[2:]
                label = batch["label"].slice(texts.first_row, len(texts)).to_numpy(zero_copy_only=False)
                columns = [words.prints, near, label[words.text_of].astype(np.uint64), _among(targets, around[2:]).astype(np.uint64)]
                found = np.unique(np.stack(columns, 1), axis=0).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in found.T], ["word", "near", "label", "onto"])

    return rows


def _word_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stems of each different word of a slice."""
    for batch in batches:
        for texts in text_slices(batch["text"], lower=True):
            words = texts.spans(NOT_ALPHANUMERIC)
            _, first = np.unique(words.prints, return_index=True)
            for length in STEM_LENGTHS:
                long = first[words.end[first] - words.start[first] > length]
                columns = [words.prints[long].view(np.int64), np.full(len(long), length, np.int32), _stems(words, long, length).view(np.int64)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["word", "length", "stem"])


def _match_rows(lexicon: Lexicon):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], lower=True):
                label = batch["label"].slice(texts.first_row, len(texts)).cast(pa.float64())
                yield pa.RecordBatch.from_arrays([label, *map(pa.array, clause_matches(texts, lexicon).T)], ["label", *KINDS])

    return rows


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Lexicon and weights for ``labels.toxic`` from at most ``rows`` labelled documents.

    Of these it learns at most ``LEARNED`` words and as many stems. Without labels the
    starting words and weights stand as they are.
    """
    checkpoint_dir(documents.sparkSession)
    sample = labelled_sample(documents, labels, "toxic", rows).checkpoint()
    entries = {_word_print(w): symbol for symbol, words in STARTING_WORDS.items() for w in words.split()}
    targets = np.array(sorted(k for k, symbol in entries.items() if symbol == TARGET), np.uint64)
    near = sample.mapInArrow(_neighbourhoods(targets), "word long, near long, label long, onto long")
    seen = near.groupBy("word", "near").agg(F.min("label").alias("label"), F.max("onto").alias("onto"))
    counts = seen.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"), F.sum(F.col("label") * F.col("onto")).alias("onto"))
    starting = [int(np.uint64(k).view(np.int64)) for k, s in entries.items() if s in (INSULT, THREAT)]
    telling = (F.col("toxic") >= LEAST_NEIGHBOURHOODS) & (F.col("toxic") >= LEAST_SHARE * F.col("all"))
    for word, toxic, every, onto in counts.where(telling | F.col("word").isin(starting)).orderBy(F.desc("toxic"), "word").limit(LEARNED).collect():
        key = int(np.int64(word).view(np.uint64))
        if toxic >= LEAST_SHARE * every:
            entries.setdefault(key, THREAT if 2 * onto > toxic else INSULT)
        elif every >= LEAST_NEIGHBOURHOODS:
            del entries[key]
    only_toxic = F.sum((F.col("toxic") == F.col("all")).cast("int"))
    forms = sample.mapInArrow(_word_stems, "word long, length int, stem long").distinct().join(counts, "word")
    forms = forms.groupBy("length", "stem").agg(only_toxic.alias("toxic"), F.count("*").alias("all"))
    stems: dict[tuple[int, int], list[int]] = {}
    for length, stem, toxic, every in forms.where((F.col("toxic") >= LEAST_FORMS) & (F.col("toxic") >= LEAST_HINT_SHARE * F.col("all"))).orderBy(F.desc("toxic"), "length", "stem").limit(LEARNED).collect():
        stems.setdefault((INSULT if toxic >= LEAST_FORM_SHARE * every else HINT, length), []).append(int(np.int64(stem).view(np.uint64)))
    lexicon = Lexicon.of(entries, stems)
    table = sample.mapInArrow(_match_rows(lexicon), ", ".join(f"{c} double" for c in ("label", *KINDS))).toPandas()
    return ToxicityModel(lexicon, *_fit_weights(_evidence(table[list(KINDS)].to_numpy()), table["label"].to_numpy()))


def _fit_weights(x: np.ndarray, y: np.ndarray, hold: float = 2.0, steps: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps, held towards ``PRIOR`` and a base rate of 2 %."""
    x, start = np.c_[x, np.ones(len(x))], np.r_[PRIOR, -4.0]
    w = start.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ w)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold * np.eye(len(w)), x.T @ (p - y) + hold * (w - start))
        w -= change.clip(-1, 1)
    return w[:-1].clip(0), float(w[-1])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score``, the chance that a text is toxic; null and empty texts get the base rate.

    A column named ``score`` is replaced.
    """
    through = documents.drop("score")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], lower=True):
                own = batch.slice(texts.first_row, len(texts))
                score = model.score(clause_matches(texts, model.lexicon))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(score)], [*own.schema.names, "score"])

    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in through.schema]
    return through.mapInArrow(scored, ", ".join([*fields, "score double"]))
