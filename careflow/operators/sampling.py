"""Reproducible seeded selection: exact-size samples and stratified splits.

Rows are ordered by a seeded 64-bit hash of their identifying columns, which
depends only on the row, never on partitioning, so the same input and seed give
the same rows on any cluster. "The k smallest hashes" is found without a global
sort: the top bits of the hash cut rows into 65,536 ordered buckets, a small
count table gives each bucket's offset, buckets wholly below the quota are taken
whole, and only the one bucket straddling the quota is ranked row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def seeded_hash(id_cols: Sequence[str], seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in id_cols])


def select_smallest(
    df: DataFrame,
    id_cols: Sequence[str],
    seed: int,
    quota: Column | int,
    by: Sequence[str] = (),
    flag: str = "_selected",
) -> DataFrame:
    """Flag, per ``by`` group, the ``quota`` rows with the smallest seeded hash.

    ``quota`` is a number or a column of ``df`` that is constant within each
    group. Hash ties are broken by ``id_cols``, so the choice is exact.
    """
    by = list(by)
    quota_col = F.lit(int(quota)) if isinstance(quota, int) else quota
    rows = df.withColumn("_h", seeded_hash(id_cols, seed)).withColumns(
        {"_bucket": F.shiftright(F.col("_h"), 64 - BUCKET_BITS), "_quota": quota_col}
    )
    counts = rows.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_c"), F.first("_quota").alias("_q"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_q") - F.coalesce(F.sum("_c").over(before), F.lit(0))
    # Per group the first bucket that the quota does not take whole, and how many of its rows it takes.
    edge = F.min(F.when(F.col("_c") > F.col("_left"), F.struct("_bucket", "_left"))).alias("_edge")
    edges = counts.withColumn("_left", left).groupBy(*by).agg(edge).withColumnsRenamed({k: f"_by_{i}" for i, k in enumerate(by)})
    same_group = [F.col(k).eqNullSafe(F.col(f"_by_{i}")) for i, k in enumerate(by)] or [F.lit(True)]
    # One row per group: sent to all tasks, so that the rows stay where they are.
    placed = rows.join(F.broadcast(edges), same_group)
    on_edge = F.coalesce(F.col("_bucket") == F.col("_edge._bucket"), F.lit(False))
    rank = F.row_number().over(Window.partitionBy(*by, "_bucket").orderBy("_h", *id_cols))
    ranked = placed.where(on_edge).withColumn(flag, rank <= F.col("_edge._left"))
    rest = placed.where(~on_edge).withColumn(flag, F.coalesce(F.col("_bucket") < F.col("_edge._bucket"), F.lit(True)))
    return ranked.unionByName(rest).select(*df.columns, flag)


def seeded_sample(df: DataFrame, n: int, id_cols: Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows of ``df``, chosen by seeded hash."""
    return select_smallest(df, id_cols, seed, n).where("_selected").drop("_selected")


def stratified_split(
    df: DataFrame,
    label: str,
    id_cols: Sequence[str],
    test_fraction: float = 0.25,
    seed: int = 42,
) -> DataFrame:
    """Adds ``split`` ('train' or 'test'), keeping each class's share.

    Test size is ``ceil(test_fraction * n)``; class ``c`` gets its quota
    ``size * n_c / n`` rounded down, and the remaining seats go one each to the
    classes with the largest fractional parts (ties to the smaller label). The
    quota table has one row per class.
    """
    import math

    class_counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = class_counts.agg(F.sum("_nc")).first()[0] or 0
    seats = math.ceil(test_fraction * total)
    shares = class_counts.withColumn("_exact", F.col("_nc").cast("double") * F.lit(float(seats)) / F.lit(max(total, 1))).withColumn(
        "_floor", F.floor("_exact").cast("long")
    ).withColumn("_frac", F.col("_exact") - F.col("_floor"))
    left = seats - (shares.agg(F.sum("_floor")).first()[0] or 0)
    order = Window.orderBy(F.col("_frac").desc(), F.col(label).asc_nulls_first())
    quotas = shares.withColumn(
        "_seats", F.col("_floor") + F.when(F.row_number().over(order) <= F.lit(left), 1).otherwise(0)
    ).select(label, "_seats")
    quotas = F.broadcast(quotas.withColumnRenamed(label, "_class"))
    with_quota = df.join(quotas, F.col(label).eqNullSafe(F.col("_class"))).drop("_class")
    flagged = select_smallest(with_quota, id_cols, seed, F.col("_seats"), by=[label], flag="_test")
    return flagged.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_test", "_seats")
