"""Sampled segmentations against all that a text has, their decoding, and the memory they take. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from careflow.llm import segmentation
from careflow.llm.text_arrays import text_slices


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _all_segmentations(word: str, pieces: dict[str, int]) -> set[tuple[int, ...]]:
    if not word:
        return {()}
    return {(pieces[word[:n]], *rest) for n in range(1, len(word) + 1) if word[:n] in pieces for rest in _all_segmentations(word[n:], pieces)}


def test_short_texts_give_every_segmentation_they_have(spark, model_file):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i): i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    words = ["a", "I", "of", "the", "cat", "A."]
    frame = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    found: dict[int, list] = {}
    for r in segmentation.sample_segmentations(frame, model_file, samples=20).collect():
        found.setdefault(r["doc_id"], []).append(tuple(r["piece_ids"]))
    for i, word in enumerate(words):
        assert len(found[i]) == len(set(found[i])) and set(found[i]) == _all_segmentations("\u2581" + word, pieces)


def test_decoding_gives_the_texts_back(spark, model_file):
    texts = ["some words, and 漢字", "", None, "x" * 700 + "é" * 300, "two  spaces\nand a line"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    samples = segmentation.sample_segmentations(frame, model_file)
    decoded = segmentation.decode_segmentations(samples, model_file).collect()
    assert len(decoded) > 5 and all(r["text"] == (texts[r["doc_id"]] or "") for r in decoded)
    assert segmentation.decode_segmentations(samples.limit(0), model_file).collect() == []


def test_a_further_sample_draws_only_what_follows_its_branch(model_file, monkeypatch):
    rng, drawn, draw = random.Random(7), [], segmentation._draw_paths

    def counted(*args):
        found = draw(*args)
        drawn.append(int(found[1].sum()))
        return found

    monkeypatch.setattr(segmentation, "_draw_paths", counted)
    texts = pa.array([" ".join(rng.choices(["some", "words", "of", "plain", "language"], k=300)) for _ in range(40)])
    lattices, paths = segmentation.Lattices(segmentation.Pieces.load(model_file)), {}
    for part in text_slices(texts):
        for text, sample, pieces, _, _ in segmentation.segment(part, np.arange(len(part)), lattices, 2):
            paths[text, sample] = pieces.tolist()
    shared = [next(k for k, (a, b) in enumerate(zip(paths[i, 0], paths[i, 1])) if a != b) for i in range(len(texts))]
    assert sum(drawn) == sum(map(len, paths.values())) - sum(shared) - len(texts)


def test_memory_is_bounded_when_all_words_are_new(model_file):
    rng = random.Random(4)
    texts = pa.array([" ".join("".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(2000)) for _ in range(120)])
    lattices = segmentation.Lattices(segmentation.Pieces.load(model_file))
    tracemalloc.start()
    for part in text_slices(texts, segmentation._SLICE_BYTES):
        for _ in segmentation.segment(part, np.arange(len(part)), lattices, 2):
            pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 250 << 20
