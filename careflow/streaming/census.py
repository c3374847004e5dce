"""Daily bed census kept current as admission records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.functions.dates import date_key
from careflow.operators.occupancy import daily_flow, net_flow
from careflow.plans.cleaning import admission_values
from careflow.streaming.common import BatchTable, parquet_stream, run_available


def census_from_flow(flow: DataFrame) -> DataFrame:
    """Census (admission day counted, discharge day not, unclipped) from per-day net changes.

    The window runs over one row per calendar day.
    """
    spine_input = flow.select("date", "net")
    bounds = spine_input.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    daily = spine.withColumn("net", F.lit(0).cast("long")).unionByName(spine_input).groupBy("date").agg(
        F.sum("net").alias("net")
    )
    window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(date_key(F.col("date")).alias("DateKey"), F.sum("net").over(window).cast("long").alias("OccupiedBeds"))


def daily_census_continuously(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the census while admission records stream in; return the final census.

    Records are cleaned as in the batch job and deduplicated on a SHA-256 of
    the whole cleaned row, kept in the state store for the whole history, so a
    re-delivered record adds nothing however late. Each batch adds its per-day
    admissions and discharges to a stored per-day flow table (one row per day),
    from which the census is recomputed, revising past days.
    """
    flow_table = BatchTable(spark, f"{table}/_flow", "date date, net long")
    census_table = BatchTable(spark, table, "DateKey int, OccupiedBeds long")

    def update(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= census_table.last_batch():
            return
        fresh = net_flow(daily_flow(batch, "d_o_a", "d_o_d")).select("date", "net")
        merged = (
            flow_table.current()
            .drop("batch_id")
            .unionByName(fresh)
            .groupBy("date")
            .agg(F.sum("net").cast("long").alias("net"))
        )
        if batch_id > flow_table.last_batch():
            flow_table.replace(merged, batch_id)
        census_table.replace(census_from_flow(flow_table.current().drop("batch_id")), batch_id)

    stream = parquet_stream(spark, source, glob, max_files_per_trigger)
    values = admission_values(stream)
    hashed = values.withColumn("_row_hash", F.sha2(F.to_json(F.struct(*[F.col(c) for c in values.columns])), 256))
    deduped = hashed.dropDuplicates(["_row_hash"]).select("d_o_a", "d_o_d")
    run_available(deduped.writeStream.foreachBatch(update).outputMode("append"), checkpoint)
    return census_table.current().drop("batch_id")

