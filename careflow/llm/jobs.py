"""The corpus operators applied to delivered tables: one function per job, taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm import byte_dedup, decontamination, language, lexical_search, near_duplicates, passage_dedup, quality, segmentation, source_mix, token_files, toxicity, web_archives
from careflow.llm.stored import keyed, new_folder, stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _id_remainder(parts: int):
    """Deals documents to ``parts`` by the checksum of their id, for held-out evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives and lists the records read back, with their payloads checked."""
    web_archives.register(spark)
    folder = new_folder(spark, "archives")
    web_archives.page_records(_table(spark, data_dir, "pages")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").option("payload", "false").option("verify", "true").load(folder)
    ids = {"page_id": web_archives.page_number("record_id"), "refers_to": web_archives.page_number("refers_to")}
    return records.withColumns(ids).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents to token files and lists the documents read back from them."""
    folder = new_folder(spark, "tokens")
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    token_files.write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer, end_id=2, by_word=True)
    return token_files.read_token_files(spark, folder)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    trees = quality.fit_quality(documents, _table(spark, data_dir, "labels"))
    return quality.judge_quality(documents, trees).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that has not seen the held-out quarter."""
    held_out = _id_remainder(4) == 2
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(documents, _table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in every document, and how many of its words they cover."""
    found = decontamination.find_contamination(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a network that has not seen the held-out fifth."""
    held_out = _id_remainder(5) == 0
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    network = language.fit_language(documents.where(~held_out))
    found = language.identify_language(documents.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document; one document of each group is kept."""
    documents = keyed(_table(spark, data_dir, "documents").select("doc_id", "text"))
    groups = near_duplicates.group_near_duplicates(documents, shingle=3, percent=85)
    ids = documents.select("key", "doc_id")
    named = groups.join(ids, "key").join(ids.toDF("root", "component_id"), "root")
    return named.select("doc_id", "n_shingles", "component_id", (F.col("key") == F.col("root")).alias("kept"))


def sampled_segmentations(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two different sampled segmentations of every document, with the chances of drawing them."""
    model = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return segmentation.sample_segmentations(_table(spark, data_dir, "documents"), model)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages that stand earlier in the corpus."""
    cleaned = passage_dedup.remove_repeated_passages(keyed(_table(spark, data_dir, "documents").select("doc_id", "text")))
    return cleaned.select("doc_id", "n_words", "n_removed", "kept_sha256")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of bytes that stand earlier in the corpus."""
    cleaned = byte_dedup.remove_repeated_bytes(keyed(_table(spark, data_dir, "documents").select("doc_id", "text")))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the text of every benchmark item."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def weighted_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and the size and target of its source.

    Sources weigh 5, 2, 1, repeating; the mix has half as many words again as all documents.
    """
    sizes = stored(source_mix.document_sizes(_table(spark, data_dir, "documents")), "document-sizes")
    targets = source_mix.source_targets(sizes, source_mix.repeating_weights(sizes, [5, 2, 1]), share=1.5, most=2)
    taken = source_mix.mix_sources(sizes, targets).groupBy("key").agg(F.sum("n_words").alias("taken"))
    named = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).join(taken, "key", "left")
    return named.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
