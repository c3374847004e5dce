"""Exact ROC AUC, ROC points and threshold metrics for a score column.

Scores are first reduced to one row per distinct score with its positive and
negative counts. The cumulative counts then come from range partitions: each
partition's totals (one row per partition) give its offset, and a window runs
inside each partition only, so no single task holds all scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.session import materialized


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) != 1).cast("long").alias("neg"),
    )


def prefix_before(df: DataFrame, order_col: str, value_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Adds ``<v>_before``: the sum of ``v`` over rows with a smaller ``order_col``.

    ``order_col`` must be distinct per row.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from sampling, so the partition assignment is stored once
    # and both the totals and the in-partition sums read it.
    ranged = materialized(df.repartitionByRange(parts, order_col).withColumn("_pid", F.spark_partition_id()))
    totals = ranged.groupBy("_pid").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in value_cols]
    )
    inside = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"_loc_{v}") for v in value_cols]
    )
    joined = local.join(F.broadcast(offsets), on="_pid", how="inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_off_{v}") + F.col(f"_loc_{v}")).cast("long").alias(f"{v}_before") for v in value_cols],
    )


def roc_points(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row per distinct score ``threshold``: ``fpr`` and ``tpr`` of ``score >= threshold``."""
    counts = score_counts(df, label, score)
    cum = prefix_before(counts, "score", ["pos", "neg"])
    totals = df.agg(F.count_if(F.col(label) == 1).alias("_P"), F.count_if(F.col(label) != 1).alias("_N")).first()
    p_total, n_total = int(totals["_P"] or 0), int(totals["_N"] or 0)
    fpr = (F.lit(n_total) - F.col("neg_before")) / F.lit(n_total) if n_total else F.lit(None).cast("double")
    tpr = (F.lit(p_total) - F.col("pos_before")) / F.lit(p_total) if p_total else F.lit(None).cast("double")
    return cum.select(F.col("score").alias("threshold"), fpr.cast("double").alias("fpr"), tpr.cast("double").alias("tpr"))


def exact_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Exact area under the ROC curve (ties count half), as one row; null unless both classes are present."""
    counts = score_counts(df, label, score)
    cum = prefix_before(counts, "score", ["neg"])
    pairs = F.sum("pos").cast("double") * F.sum("neg").cast("double")
    ordered = F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg")))
    return cum.agg(F.when(pairs > 0, ordered / F.nullif(pairs, F.lit(0.0))).alias("auc"))


def threshold_metrics(df: DataFrame, label: str, predicted: str) -> DataFrame:
    """Confusion counts, accuracy, precision and recall (0.0 on a zero denominator)."""
    y, p = F.col(label) == 1, F.col(predicted) == 1
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(y & ~p).alias("fn"),
    )

    def ratio(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(num / den)

    return agg.select(
        "rows",
        "tp",
        "fp",
        "tn",
        "fn",
        ratio(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )
