"""The daily census kept current month by month: each monthly batch of admission
records changes only the days it touches.

The stored census has one row per day. A batch brings one row per event day, so a
merge costs as much as the calendar is long, however many stays lie behind it. Each
day also keeps the net change that every month has brought it so far. A month that
has grown since is completed by the difference, and one without news is skipped, also
after a run that stopped halfway, as the table is replaced atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.functions.dates import date_key, utc_day
from careflow.operators.occupancy import daily_flow, net_flow
from careflow.plans.cleaning import clean_admissions
from careflow.session import checkpoint_dir
from careflow.streaming.common import BatchTable

CENSUS_SCHEMA = "date date, beds long, touched date, merged map<int,bigint>"


def month_number(moment: str):
    """Calendar month (UTC) as ``yyyyMM``; 0 without a time, so that undated records load first."""
    return F.coalesce(F.date_format(utc_day(F.col(moment)), "yyyyMM").cast("int"), F.lit(0))


def merge_month(census: DataFrame, flow: DataFrame, month: int) -> DataFrame:
    """``census`` after adding one month's net bed changes per day (``date, net``).

    Days outside the stored calendar are added: before its first day there were no
    beds, after its last day the last total goes on. ``touched`` becomes the first of
    ``month`` on days that are new or change (null for undated records), unless a later
    month changed them before, and stays elsewhere. ``merged`` adds up the net changes
    by month. The window runs over one row per calendar day.
    """
    days = census.select("date", "beds", "touched", "merged").unionByName(
        flow.select("date", "net"), allowMissingColumns=True
    )
    bounds = days.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where("lo IS NOT NULL")
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    merged = days.unionByName(calendar, allowMissingColumns=True).groupBy("date").agg(
        F.max("beds").alias("stored"), F.max("touched").alias("touched"), F.first("merged", ignorenulls=True).alias("merged"), F.sum("net").alias("net")
    )
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.coalesce(F.last("stored", ignorenulls=True).over(so_far), F.lit(0))
    change = F.sum(F.coalesce("net", F.lit(0))).over(so_far)
    earlier = F.coalesce("merged", F.expr("map()").cast("map<int,bigint>"))
    total = F.col("net") + F.coalesce(F.try_element_at(earlier, F.lit(month)), F.lit(0))
    others = F.map_filter(earlier, lambda m, _: m != month)
    this_month = F.to_date(F.lit(f"{month}01" if month else None), "yyyyMMdd")
    return merged.select(
        "date",
        (before + change).cast("long").alias("beds"),
        F.when(F.col("stored").isNull() | (change != 0), F.greatest("touched", this_month)).otherwise(F.col("touched")).alias("touched"),
        F.when(F.col("net").isNull(), earlier).otherwise(F.map_concat(others, F.create_map(F.lit(month), total))).alias("merged"),
    )


def merge_new_months(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Merges what the census at ``path`` lacks of all ``raw`` admissions, by month, oldest first; returns the census.

    The admissions are cleaned and reduced to changes per month and day in one pass;
    only what differs from the changes merged before is merged.
    """
    stored = BatchTable(spark, path, CENSUS_SCHEMA)
    clean = clean_admissions(raw).table.withColumn("month", month_number("extracted_at"))
    checkpoint_dir(spark)
    now = net_flow(daily_flow(clean, "d_o_a", "d_o_d", ["month"])).select("month", "date", "net")
    before = stored.current().select("date", F.explode("merged").alias("month", "old"))
    news = now.join(before, ["month", "date"], "full").where("old IS NULL OR coalesce(net, 0) <> old")
    flow = news.select("month", "date", F.expr("coalesce(net, 0) - coalesce(old, 0)").alias("net")).checkpoint()
    for month in sorted(r["month"] for r in flow.select("month").distinct().collect()):
        stored.replace(merge_month(stored.current(), flow.where(F.col("month") == month), month), month)
    return stored.current().select(
        date_key(F.col("date")).alias("DateKey"), F.col("beds").alias("OccupiedBeds"), F.col("touched").alias("LastTouched")
    )
