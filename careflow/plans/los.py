"""Length-of-stay reports: summaries by band, type and outcome; the 95th percentile
cap; capped distributions with density curves; approximate quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.codes import AGE_BAND_LABELS, age_band
from careflow.operators.distribution import approx_quantiles, exact_quantiles, gaussian_density

UNKNOWN = "Unknown"


def summary_by_groupings(valid: DataFrame) -> DataFrame:
    """``count, mean, median, q1, q3, iqr`` of ``final_los`` by age band, by type and by outcome.

    One scan with grouping sets; ``grouping_id`` tells the groupings apart. Age
    bands come back in full from the label list, empty ones with count 0.
    """
    spark = valid.sparkSession
    staged = valid.select(
        "final_los",
        age_band(F.col("age")).alias("_band"),
        F.coalesce(F.col("type_of_admission_emergency_opd"), F.lit(UNKNOWN)).alias("_type"),
        F.coalesce(F.col("outcome_norm"), F.lit(UNKNOWN)).alias("_outcome"),
    )
    staged.createOrReplaceTempView("_los_staged")
    grouped = spark.sql(
        """
        SELECT grouping_id(_band, _type, _outcome) AS _gid, _band, _type, _outcome,
               count(1) AS count, avg(final_los) AS mean,
               percentile(final_los, array(0.5D, 0.25D, 0.75D)) AS _q
        FROM _los_staged
        GROUP BY GROUPING SETS ((_band), (_type), (_outcome))
        """
    )
    # grouping_id bits: _band=4, _type=2, _outcome=1 (set when the column is aggregated away).
    labelled = grouped.select(
        F.when(F.col("_gid") == 3, "age_band").when(F.col("_gid") == 5, "admission_type").otherwise("outcome").alias(
            "grouping"
        ),
        F.when(F.col("_gid") == 3, F.col("_band")).when(F.col("_gid") == 5, F.col("_type")).otherwise(F.col("_outcome")).alias(
            "group_value"
        ),
        F.col("count").cast("long").alias("count"),
        "mean",
        F.col("_q")[0].alias("median"),
        F.col("_q")[1].alias("q1"),
        F.col("_q")[2].alias("q3"),
    ).where(~((F.col("grouping") == "age_band") & F.col("group_value").isNull()))
    bands = spark.createDataFrame([(b,) for b in AGE_BAND_LABELS], "group_value string").withColumn(
        "grouping", F.lit("age_band")
    )
    band_rows = bands.join(labelled.where(F.col("grouping") == "age_band"), ["grouping", "group_value"], "left")
    filled = band_rows.select(
        "grouping", "group_value", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "median", "q1", "q3"
    )
    out = filled.unionByName(labelled.where(F.col("grouping") != "age_band"))
    return out.withColumn("iqr", F.col("q3") - F.col("q1"))


def cap_value(valid: DataFrame, p: float = 0.95) -> float:
    """The exact p-th percentile of valid LOS (0.0 when there are none), as a scalar."""
    value = valid.agg(F.percentile("final_los", F.lit(p))).first()[0]
    return float(value) if value is not None else 0.0


def percentile_cap(valid: DataFrame, p: float = 0.95) -> DataFrame:
    """One row: ``valid_stays``, ``cap`` (exact p-th percentile, 0.0 when empty), ``capped_stays``."""
    cap = cap_value(valid, p)
    return valid.agg(
        F.count(F.lit(1)).cast("long").alias("valid_stays"),
        F.lit(cap).cast("double").alias("cap"),
        F.count_if(F.col("final_los") > F.lit(cap)).cast("long").alias("capped_stays"),
    )


def capped_density(valid: DataFrame, cap_value: float, points: int = 100) -> DataFrame:
    """Capped LOS per admission type and per outcome: summary values and a density curve."""
    capped = valid.select(
        F.least(F.col("final_los"), F.lit(float(cap_value))).alias("v"),
        F.inline(
            F.array(
                F.struct(
                    F.lit("admission_type").alias("grouping"),
                    F.coalesce(F.col("type_of_admission_emergency_opd"), F.lit(UNKNOWN)).alias("group_value"),
                ),
                F.struct(
                    F.lit("outcome").alias("grouping"),
                    F.coalesce(F.col("outcome_norm"), F.lit(UNKNOWN)).alias("group_value"),
                ),
            )
        ),
    )
    return gaussian_density(capped, "v", ["grouping", "group_value"], points)


def approx_quantiles_by_type(valid: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact count and approximate q25, q50, q75, q95 of LOS per admission type."""
    q = approx_quantiles("final_los", [0.25, 0.5, 0.75, 0.95], accuracy)
    grouped = valid.groupBy(
        F.coalesce(F.col("type_of_admission_emergency_opd"), F.lit(UNKNOWN)).alias("admission_type")
    ).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return grouped.select(
        "admission_type",
        F.col("n").cast("long"),
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["q25", "q50", "q75", "q95"])],
    )


__all__ = ["summary_by_groupings", "percentile_cap", "capped_density", "approx_quantiles_by_type", "exact_quantiles"]
