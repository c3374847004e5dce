"""The corpus operators against plain restatements of what they promise. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from careflow.llm import (
    byte_dedup, decontamination, language, near_duplicates, passage_dedup, quality, repeats, segmentation, token_files, toxicity, web_archives,
)
from careflow.llm.stored import keyed

DOCS = "doc_id long, text string, key string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lamda mu nu xi omikron pi rho sigma tau".split()


def _texts() -> list[str | None]:
    """Random texts, with copies, near copies, shared passages and odd rows among them."""
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed,"]) for _ in range(n))
    long, shared = say(300), say(40)
    near = long.split()
    near[150] = "CHANGED"
    return [
        long, None, "", " \n\t ", "one", long, " ".join(near), say(90) + " " + shared + "\n" + say(60), shared + " é漢 " + say(30),
        "x " * 80, "ab" * 150, long.upper(), say(19), say(5000), "é" * 130, "one",
    ]


@pytest.fixture(scope="module")
def documents(spark):
    """Ids repeat and are missing, and the table has a column named like the internal key."""
    rows = [(None if i == 4 else min(i, 14), t, "other") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def numbered(documents):
    return keyed(documents).persist()


def _in_order(numbered) -> list:
    return numbered.orderBy("key").collect()


def _brute_repeats(texts, split, size):
    seen, out = set(), []
    for text in texts:
        tokens = split((text or "").encode())
        gone = np.zeros(len(tokens), bool)
        for i in range(len(tokens) - size + 1):
            window = tuple(tokens[i : i + size])
            if window in seen:
                gone[i : i + size] = True
            seen.add(window)
        out.append((tokens, gone))
    return out


def test_keys_number_repeated_and_missing_ids(numbered):
    rows = _in_order(numbered)
    assert len({r["key"] for r in rows}) == len(_texts())
    assert [r["doc_id"] for r in rows] == [None, 0, 1, 2, 3, *range(5, 15), 14]


def test_repeated_passages(numbered):
    got = {r["key"]: r for r in passage_dedup.remove_repeated_passages(numbered).collect()}
    rows = _in_order(numbered)
    for row, (words, gone) in zip(rows, _brute_repeats([r["text"] for r in rows], bytes.split, 20)):
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        found = got[row["key"]]
        assert (found["n_words"], found["n_removed"], found["kept_sha256"]) == (len(words), gone.sum(), hashlib.sha256(kept).hexdigest())


def test_passages_around_a_common_phrase_are_not_gathered(spark, numbered, monkeypatch):
    """With every gram taken for a crowded one, no group of passages reaches the code that holds it whole."""
    monkeypatch.setattr(repeats, "CROWD", 0)
    monkeypatch.setattr(repeats, "COUNTED", 1)

    def nothing_held(batches):
        for batch in batches:
            assert not batch.num_rows
        yield from ()

    rows = _in_order(numbered)
    for tokens, split, window, gram in ((passage_dedup._words, bytes.split, 20, 7), (byte_dedup._bytes, lambda b: b, 100, 32)):
        covered = {r["key"]: set() for r in rows}
        for r in repeats.repeated_spans(numbered, tokens, window, gram, nothing_held).collect():
            covered[r["key"]].update(range(r["start"], r["end"]))
        for row, (_, gone) in zip(rows, _brute_repeats([r["text"] for r in rows], split, window)):
            assert covered[row["key"]] == set(np.flatnonzero(gone).tolist())


def test_large_and_small_shards_agree():
    rng = np.random.default_rng(1)
    shard = [rng.integers(0, 2, rng.integers(20, 60)).astype(np.uint64) for _ in range(40)]
    shard += [s[3:45] for s in shard[:9] if len(s) > 30]
    small = [m.tolist() for m in passage_dedup._matches(shard)]
    seen = set()
    for words, matches in zip(shard, small):
        for i, again in enumerate(matches):
            window = tuple(words[i : i + 20].tolist())
            assert again == (window in seen)
            seen.add(window)


def test_repeated_bytes(numbered):
    got = {r["key"]: r for r in byte_dedup.remove_repeated_bytes(numbered).collect()}
    rows = _in_order(numbered)
    for row, (data, gone) in zip(rows, _brute_repeats([r["text"] for r in rows], lambda b: b, 100)):
        kept, found = bytes(b for b, g in zip(data, gone) if not g), got[row["key"]]
        spans = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0
        assert (found["n_bytes"], found["n_removed"], found["n_spans"], found["kept_sha256"]) == (len(data), gone.sum(), spans, hashlib.sha256(kept).hexdigest())


def test_near_duplicates(numbered):
    rows, sets, root = _in_order(numbered), {}, {}
    for r in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in r["text"] or "").encode().split()
        sets[r["key"]] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
        root[r["key"]] = r["key"]
    for a in sets:
        for b in sets:
            if a < b and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    got = near_duplicates.group_near_duplicates(numbered).collect()
    assert {r["key"]: (r["n_shingles"], r["root"]) for r in got} == {k: (len(sets[k]), root[k]) for k in sets}


def test_near_duplicates_within_a_family_of_similar_texts(spark):
    """Forms of one template are less alike than asked for, but each has one partner that is alike enough."""
    form = " ".join(f"form{i}" for i in range(91))
    own = lambda pair, copy: " ".join([*(f"pair{pair}x{i}" for i in range(3)), *(f"own{pair}x{copy}x{i}" for i in range(6))])
    rows = [(1000 * copy + pair, f"{form} {own(pair, copy)}") for pair in range(400) for copy in (0, 1)]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "key long, text string"), shingle=1, percent=85).collect()
    assert {r["key"]: r["root"] for r in got} == {key: key % 1000 for key, _ in rows}


def test_benchmark_windows_in_any_number_of_blocks(spark, documents):
    text = _texts()[0].upper()
    items = [(1, " ".join(text.split()[20:35])), (10, "Omega, one"), (2, "one"), (3, None), (4, "--"), (5, " ".join(text.split()[20:35]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    results = []
    for block in (1 << 20, 60):
        rows = decontamination.find_contamination(documents, benchmark, block_bytes=block).select("doc_id", "text", "n_words", "n_hit", "items", "contaminated")
        results.append(sorted(map(str, rows.collect())))
    assert results[0] == results[1]
    found = {r["text"]: r for r in decontamination.find_contamination(documents, benchmark).collect()}
    assert (found[_texts()[0]]["items"], found[_texts()[0]]["n_hit"]) == (["1", "5"], 15)
    assert (found["one"]["items"], found["one"]["n_hit"], found[None]["n_words"], found[None]["contaminated"]) == (["2"], 1, 0, False)


def test_quality_counts_and_monotonic_trees(documents):
    rows = {r["text"]: r for r in quality.judge_quality(documents, None).collect()}
    assert [rows["x " * 80][c] for c in quality.COUNTS] == [80, 80, 0, 0, 80] and rows["x " * 80]["base_failed"]
    assert not rows[None]["kept"] and rows[None]["n_words"] == 0
    rng = np.random.default_rng(0)
    x = rng.random((2000, 2))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) < 0.5).astype(float)
    trees = quality.boost(x, y, falling=[0])
    line = np.c_[np.linspace(0, 1, 200), np.full(200, 0.5)]
    assert (np.diff(trees.chance(line)) <= 1e-12).all() and ((trees.chance(x) > 0.5) == y).mean() > 0.9


def test_languages_are_told_apart_on_unseen_text(spark):
    rng, parts = random.Random(2), {"a": "the ing of and er".split(), "b": "schaft ung der und ei".split()}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(60))
    labelled = spark.createDataFrame([(text(lang), lang) for lang in "ab" * 150] + [(None, "a"), ("x", None)], "text string, lang string")
    unseen = [(text(lang), lang) for lang in "ab" * 20]
    found = language.identify_language(spark.createDataFrame([*unseen, (None, "und"), ("12 !", "und"), ("", "und")], "text string, lang string"), language.fit_language(labelled))
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in found.collect())


def test_toxic_clauses(spark, documents):
    model = toxicity.fit_toxicity(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    texts = ["you are an idiot", "you are not an idiot", "a fine day", None, "", "they will kill you. you clown"]
    rows = {r["text"]: r["score"] for r in toxicity.score_toxicity(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()}
    assert rows["you are an idiot"] > 0.3 > rows["you are not an idiot"] > rows["a fine day"] == rows[None] == rows[""]


def test_archives_round_trip(spark, tmp_path):
    web_archives.register(spark)
    large = "é<p>" * 400
    pages = [(1, "http://a b", large), (2, None, large), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (None, "u", large), (2, None, large)]
    records = web_archives.page_records(spark.createDataFrame(pages, "page_id long, url string, html string"))
    records.write.format("warc").mode("append").save(str(tmp_path))
    back = spark.read.format("warc").option("verify", "true").load(str(tmp_path))
    full = back.where(F.col("record_type") == "response").collect()
    assert sorted(bytes(r["payload"]).decode() for r in full) == sorted([large, large, "small", "small", ""])
    revisits = back.where(F.col("record_type") == "revisit").collect()
    assert {(r["record_id"], r["refers_to"]) for r in revisits} == {("urn:page:1", "urn:page:2"), ("urn:page:none", "urn:page:2")}
    assert {(r["payload_bytes"], r["payload_digest"]) for r in revisits} == {(len(large.encode()), hashlib.sha1(large.encode()).hexdigest())}


@pytest.mark.parametrize("by_word", [True, False])
def test_token_files_round_trip(spark, documents, tmp_path, by_word):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    extra = spark.createDataFrame([(20, "It's <|endoftext|> 12,5% I'll é   x", "")], DOCS)
    docs = documents.union(extra)
    token_files.write_token_files(docs, str(tmp_path / "t"), file, end_id=2, by_word=by_word)
    got = sorted(((r["doc_id"] is not None, r["doc_id"], r["start"], r["n_tokens"], r["ids_crc32"]) for r in token_files.read_token_files(spark, str(tmp_path / "t")).collect()), key=lambda r: r[2])
    tokenizer, start = Tokenizer.from_file(file), 0
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, (r["text"] or "").encode()))
    for row, found in zip(rows, got, strict=True):
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        assert found[1:] == (row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_grammar_decodes_any_document():
    rng = np.random.default_rng(3)
    phrases = rng.integers(5, 40, (20, 9))
    ids = np.concatenate([np.r_[phrases[rng.integers(0, 20, rng.integers(1, 9))].ravel(), 2] for _ in range(300)]).astype(np.uint32)
    grammar = token_files.pair_grammar(ids, 50, end_id=2)
    assert len(grammar.symbols) < len(ids) / 3 and (grammar.expand(grammar.symbols) == ids).all()
    ends = np.flatnonzero(ids == 2) + 1
    for a, b in zip(ends[:-1], ends[1:]):
        assert (grammar.document(int(a), int(b)) == ids[a:b]).all()


def test_segmentations_are_different_and_decode(documents):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, seen = sentencepiece.SentencePieceProcessor(model_file=file), {}
    texts = {r["doc_id"]: r["text"] for r in documents.where("doc_id < 14").collect()}
    for r in segmentation.sample_segmentations(documents.where("doc_id < 14"), file, samples=3).collect():
        assert model.decode(list(r["piece_ids"])) == (texts[r["doc_id"]] or "") and 0 <= r["inclusion"] <= 1
        seen.setdefault(r["doc_id"], []).append(tuple(r["piece_ids"]))
    assert seen.keys() == texts.keys() and all(len(set(x)) == len(x) for x in seen.values()) and len(seen[0]) == 3


def test_empty_tables(spark):
    none = keyed(spark.createDataFrame([], DOCS))
    assert passage_dedup.remove_repeated_passages(none).count() == 0
    assert byte_dedup.remove_repeated_bytes(none).count() == 0
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert decontamination.find_contamination(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert language.identify_language(none, None).count() == 0
