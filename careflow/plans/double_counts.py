"""Beds counted for patients who already occupy one: overlapping stays inflate the census."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.operators.occupancy import daily_flow, net_flow


def census_double_counts(clean: DataFrame) -> DataFrame:
    """Per day with occupied beds: ``date, stays, patients, surplus`` (stays beyond one per patient).

    Counts stays with a patient number that end after the day they begin, from the admission day
    to the day before the discharge. Each patient's changes are summed per day first, so what is
    swept per patient follows the calendar, however many stays one patient number has.
    """
    stays = clean.where("mrd_no IS NOT NULL AND d_o_a < d_o_d")
    changes = net_flow(daily_flow(stays, "d_o_a", "d_o_d", ["mrd_no"]))
    own = Window.partitionBy("mrd_no").orderBy("date")
    present = (F.sum("net").over(own) > 0).cast("int")
    marked = changes.withColumn("present", present).withColumn("turn", F.col("present") - F.lag("present", 1, 0).over(own))
    days = marked.groupBy("date").agg(F.sum("net").alias("net"), F.sum("turn").alias("turn"))

    # One row per day on which something changes; each holds until the next.
    order = Window.orderBy("date")
    totals = days.select("date", F.sum("net").over(order).alias("stays"), F.sum("turn").over(order).alias("patients"), F.lead("date").over(order).alias("next"))
    filled = totals.where("stays > 0").withColumn("date", F.explode(F.sequence("date", F.date_sub("next", 1))))
    return filled.select("date", "stays", "patients", (F.col("stays") - F.col("patients")).alias("surplus"))
