"""Interval sweeps: daily admissions and discharges, and the running bed census.

A stay contributes +1 on its first day and -1 on the day it stops counting.
Summing those events per day and taking a running total gives the beds in use
without exploding stays into one row per bed-day. The two ends are
independent: a stay with no end never ends, and an end with no start still
subtracts. So the census is not the same as counting overlapping stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_flow(
    df: DataFrame,
    start: str,
    end: str,
    keys: Sequence[str] = (),
    end_offset_days: int = 0,
) -> DataFrame:
    """Per ``keys`` and day: ``admissions`` (non-null starts) and ``discharges``.

    Discharges are counted on ``end + end_offset_days``. Each end drops only its
    own nulls. Both events of a row come from one scan (``inline`` of a
    two-element array) and are summed with a map-side partial aggregate.
    """
    keys = list(keys)
    end_day = F.date_add(F.col(end), end_offset_days) if end_offset_days else F.col(end)
    events = df.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.col(start).alias("date"), F.lit(1).alias("a"), F.lit(0).alias("d")),
                F.struct(end_day.alias("date"), F.lit(0).alias("a"), F.lit(1).alias("d")),
            )
        ),
    ).where(F.col("date").isNotNull())
    return events.groupBy(*keys, "date").agg(
        F.sum("a").cast("long").alias("admissions"), F.sum("d").cast("long").alias("discharges")
    )


def net_flow(flow: DataFrame) -> DataFrame:
    return flow.withColumn("net", F.col("admissions") - F.col("discharges"))


def running_census(
    df: DataFrame,
    start: str,
    end: str,
    keys: Sequence[str] = (),
    end_inclusive: bool = False,
    clip_at_zero: bool = False,
    value_col: str = "occupied_beds",
) -> DataFrame:
    """Beds in use per ``keys`` and day, gap-free from the first to the last event day.

    ``end_inclusive`` counts the end day as occupied (the -1 lands the next day).
    ``clip_at_zero`` raises negative totals to 0 after summing; it does not
    reset the sum. The running total is a window over one row per event day
    and key, so its size follows the calendar, not the number of stays. Quiet
    days are filled from each event day up to the day before the next one
    (``lead`` and ``sequence``), which reads the daily flow once and keeps a
    null key as its own series.
    """
    keys = list(keys)
    flow = net_flow(daily_flow(df, start, end, keys, 1 if end_inclusive else 0))
    order = Window.partitionBy(*keys).orderBy("date")
    total = F.sum("net").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    following = F.lead("date").over(order)
    stepped = flow.select(*keys, "date", total.alias("_total"), following.alias("_next"))
    last_day = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("date"))
    filled = stepped.select(*keys, F.explode(F.sequence(F.col("date"), last_day)).alias("date"), "_total")
    value = F.greatest(F.col("_total"), F.lit(0)) if clip_at_zero else F.col("_total")
    return filled.select(*keys, "date", value.cast("long").alias(value_col))
