"""Distributions: exact and approximate quantiles, shared-bin histograms and
Gaussian kernel density curves per group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(value: str, fractions: Sequence[float]) -> Column:
    """Array of exact quantiles, linear between order statistics at ``p(n-1)``.

    ``percentile`` keeps a count per distinct value, so whole-day stays cost
    little memory per group even for very large groups.
    """
    return F.percentile(F.col(value), F.array(*[F.lit(float(p)) for p in fractions]))


def approx_quantiles(value: str, fractions: Sequence[float], accuracy: int = 1000) -> Column:
    """Array of approximate quantiles; each is a value of the group whose rank is
    within ``n / accuracy`` of the exact one."""
    return F.percentile_approx(F.col(value), [float(p) for p in fractions], accuracy)


def shared_bin_histogram(
    df: DataFrame,
    value: str,
    label: str,
    bins: int = 49,
    weight: str | None = None,
) -> DataFrame:
    """Counts per ``label`` and bin on ``bins`` equal-width bins shared by all labels.

    ``lo`` and ``hi`` are the global minimum and maximum; bin ``k`` holds
    ``lo + (k-1)w <= x < lo + kw`` with ``hi`` in the last bin, and all values in
    bin 1 when ``hi == lo``. Empty bins are returned with count 0 for every label
    present. The two global bounds are collected as scalars (one aggregate row);
    the counts are a partial aggregate on ``(label, bin)``. A row counts ``weight`` times
    where that column is named.
    """
    rows = df.where(F.col(value).isNotNull()).select(F.col(label).alias("label"), F.col(value).cast("double").alias("_x"), (F.col(weight) if weight else F.lit(1)).alias("_n"))
    lo_value, hi_value = rows.agg(F.min("_x"), F.max("_x")).first()
    if lo_value is None:
        lo_value = hi_value = 0.0
    width = (hi_value - lo_value) / float(bins)
    x, lo, w = F.col("_x"), F.lit(float(lo_value)), F.lit(float(width))
    guess = F.floor((x - lo) / w).cast("int") + 1 if width > 0 else F.lit(1)
    # Correct floating-point rounding so the stated inequalities hold exactly.
    fixed = F.when(x < lo + (guess - 1) * w, guess - 1).when(x >= lo + guess * w, guess + 1).otherwise(guess)
    bin_no = F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)) if width > 0 else F.lit(1)
    counted = rows.groupBy("label", bin_no.alias("bin")).agg(F.sum("_n").alias("count"))
    grid = rows.select("label").distinct().select(
        "label", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    edges = grid.select(
        "label",
        "bin",
        (lo + (F.col("bin") - 1) * w).alias("bin_start"),
        (lo + F.col("bin") * w).alias("bin_end"),
    )
    cond = [edges["label"].eqNullSafe(counted["label"]), edges["bin"] == counted["bin"]]
    return edges.join(counted, on=cond, how="left").select(
        edges["label"],
        edges["bin"].cast("int").alias("bin"),
        "bin_start",
        "bin_end",
        F.coalesce(counted["count"], F.lit(0)).cast("long").alias("count"),
    )


def gaussian_density(
    df: DataFrame,
    value: str,
    group_cols: Sequence[str],
    points: int = 100,
) -> DataFrame:
    """Per group: ``n, mean, median, min, max`` and a ``points``-point Gaussian KDE.

    The grid runs from the group minimum to its maximum; the bandwidth is the
    sample standard deviation times ``n^(-1/5)``. Density is null when
    ``n < 2`` or the deviation is 0. The input is read once and reduced to
    distinct ``(group, value, count)`` rows; the group statistics (the median as
    a frequency-weighted exact percentile) and the kernel sums both come from
    that reduced table, so the kernel costs ``distinct values * points`` per
    group instead of one term per row.
    """
    keys = list(group_cols)
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    v, c = F.col("_v"), F.col("_c")
    group = Window.partitionBy(*keys)
    counted = counted.withColumn("_d", v - F.sum(v * c).over(group) / F.sum(c).over(group))
    stats = counted.groupBy(*keys).agg(
        F.sum(c).alias("n"),
        (F.sum(v * c) / F.sum(c)).alias("mean"),
        F.percentile(v, F.lit(0.5), c).alias("median"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.sum(F.col("_d") * F.col("_d") * c).alias("_squares"),
    )
    n = F.col("n").cast("double")
    variance = F.when(F.col("min") == F.col("max"), F.lit(0.0)).when(n >= 2, F.col("_squares") / (n - 1))
    stats = stats.withColumn("_h", F.sqrt(variance) * F.pow(n, F.lit(-0.2)))
    grid = stats.select(
        *keys, "n", "mean", "median", "min", "max", "_h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"),
    ).withColumn(
        "x", F.col("min") + F.col("point_index") * (F.col("max") - F.col("min")) / F.lit(float(points - 1))
    )
    key_alias = {k: f"_g{i}" for i, k in enumerate(keys)}
    values = counted.select(*[F.col(k).alias(key_alias[k]) for k in keys], "_v", "_c")
    usable = grid.where((F.col("n") >= 2) & (F.col("_h") > 0)).select(*keys, "point_index", "x", "n", "_h")
    cond = [usable[k].eqNullSafe(values[key_alias[k]]) for k in keys]
    z = (F.col("x") - F.col("_v")) / F.col("_h")
    kernel = F.col("_c") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    sums = (
        usable.join(values, on=cond, how="inner")
        .groupBy(*keys, "point_index")
        .agg((F.sum(kernel) / F.first(F.col("n") * F.col("_h"))).alias("density"))
        .select(*[F.col(k).alias(key_alias[k]) for k in keys], F.col("point_index").alias("_pi"), "density")
    )
    gcond = [grid[k].eqNullSafe(sums[key_alias[k]]) for k in keys] + [grid["point_index"] == sums["_pi"]]
    return grid.join(sums, on=gcond, how="left").select(
        *[grid[k] for k in keys],
        grid["point_index"].cast("int").alias("point_index"),
        grid["x"],
        sums["density"],
        grid["n"].cast("long").alias("n"),
        "mean",
        "median",
        "min",
        "max",
    )
