"""From raw documents to training samples: filter, deduplicate, decontaminate, segment.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before it
kept. Stages return the columns of ``documents``, the last one piece ids.

Columns beside ``doc_id`` and ``text`` come through unchanged, whatever their names.
Documents without words fail the quality rules; the later stages would keep them.
Rows of equal or missing ids are documents of their own, and of equal texts the one
with the smallest id stays. Empty tables give empty tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm import byte_dedup, decontamination, near_duplicates, quality, segmentation
from careflow.llm.stored import keyed, stored


def _plain(docs: DataFrame) -> DataFrame:
    """``docs`` with neutral names for its further columns, so that none clashes with those that an operator adds."""
    return docs.toDF(*_plain_names(docs))


def _plain_names(docs: DataFrame) -> list[str]:
    return [name if name in ("doc_id", "text") else f"further_column_{i}" for i, name in enumerate(docs.columns)]


def _named_like(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The columns of ``docs`` in ``rows``, under their own names again."""
    return rows.select(_plain_names(docs)).toDF(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    trees = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _named_like(docs, quality.judge_quality(_plain(docs), trees).where("kept"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, that of the smallest id, of each group of near duplicates."""
    rows = keyed(_plain(docs))
    first = near_duplicates.group_near_duplicates(rows).where("key = root").select("key")
    return _named_like(docs, rows.join(first, "key", "left_semi"))


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts strings that stand earlier in the corpus, and drops documents of which nothing else is left.

    A column ``n_chars`` is counted again.
    """
    cleaned = byte_dedup.remove_repeated_bytes(keyed(_plain(docs))).where("n_removed = 0 OR kept_text RLIKE '[^ \\\\t-\\\\r]'")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    rest = _named_like(docs, cleaned.withColumn("text", text))
    return rest.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else rest


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of benchmark items."""
    found = decontamination.find_contamination(_plain(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _named_like(docs, found.where(~F.col("contaminated")))


def segmented(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled subword segmentations of what is left."""
    return segmentation.sample_segmentations(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("repeated text removal", repeated_text),
    ("benchmark decontamination", benchmark_leaks),
    ("subword segmentation", segmented),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
