"""Readmissions: discharges followed by another admission of the same patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def readmission_rates(clean: DataFrame, days: int = 30) -> DataFrame:
    """Per admission type: discharges, those readmitted within ``days`` days, and their share.

    Admissions are reduced to one row per patient and day before the look-ahead, so
    its window holds days, not stays, however many one patient has.
    """
    stays = clean.where(F.col("mrd_no").isNotNull()).withColumn("sno", F.coalesce("sno", F.lit(-1)))
    discharges = stays.where(F.col("d_o_d").isNotNull())
    admitted = stays.where(F.col("d_o_a").isNotNull()).select("mrd_no", F.unix_date("d_o_a").alias("day"), "sno")
    left = discharges.select("mrd_no", F.unix_date("d_o_d").alias("day"), F.lit(None).cast("long").alias("sno"))
    by_day = admitted.union(left).groupBy("mrd_no", "day").agg(F.min("sno").alias("low"), F.max("sno").alias("high"))
    ahead = Window.partitionBy("mrd_no").orderBy("day").rangeBetween(0, days)
    following = by_day.select("mrd_no", "day", F.min("low").over(ahead).alias("low"), F.max("high").over(ahead).alias("high"))
    other = F.coalesce((F.col("low") != F.col("sno")) | (F.col("high") != F.col("sno")), F.lit(False))
    marked = discharges.withColumn("day", F.unix_date("d_o_d")).join(following, ["mrd_no", "day"])
    return (
        marked.groupBy(F.col("type_of_admission_emergency_opd").alias("admission_type"))
        .agg(F.count("*").alias("discharges"), F.count_if(other).alias("readmitted"))
        .withColumn("readmission_rate", F.col("readmitted") / F.col("discharges"))
    )
