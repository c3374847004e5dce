"""Appointment extracts as a stream: first row per key across all batches, and
running no-show counts per neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.plans.cleaning import APPOINTMENT_KEYS, APPOINTMENT_ORDER, appointment_values
from careflow.sources.tables import write_table
from careflow.streaming.common import BatchTable, batch_folder, parquet_stream, read_batches, run_available

STREAM_COLUMNS = (
    ("patientid", "string"),
    ("appointmentid", "long"),
    ("scheduledday", "timestamp"),
    ("appointmentday", "timestamp"),
    ("waitingdays", "long"),
    ("no_show_flag", "double"),
    ("neighbourhood", "string"),
    ("extracted_at", "timestamp"),
    ("source_file", "string"),
    ("line_no", "long"),
)
OUTPUT_SCHEMA = ", ".join(f"{n} {t}" for n, t in STREAM_COLUMNS)
OUTPUT_COLUMNS = [n for n, _ in STREAM_COLUMNS]


def first_rows_stream(stream: DataFrame) -> DataFrame:
    """Clean a stream of raw appointment lines and keep each key's first row, once. Run it in update mode.

    The state holds each key's first row and the time of the micro-batch that brought
    it, for the whole history. Update mode hands out every key that a batch mentions;
    only those whose first row came with this very batch are new, so a copy arriving
    however late is never emitted again and no row is dropped for lateness. Within a
    batch the earliest copy by (extracted_at, source_file, line_no) wins; the source
    delivers batches in extraction order. A replayed batch keeps its recorded time.
    Batch times must not run backwards between restarts.
    """
    values = appointment_values(stream).select(*[F.col(n).cast(t).alias(n) for n, t in STREAM_COLUMNS])
    arrived = values.withColumn("_arrived", F.current_timestamp())
    first = arrived.groupBy(*[F.col(k).alias(f"_{k}") for k in APPOINTMENT_KEYS]).agg(
        F.min_by(F.struct(*OUTPUT_COLUMNS), F.struct("_arrived", *APPOINTMENT_ORDER)).alias("_first"),
        F.min("_arrived").alias("_since"),
    )
    return first.where(F.col("_since") == F.current_timestamp()).select("_first.*")


def clean_appointments_continuously(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the first-row stream over everything available; return the rows written so far.

    Each batch is one committed folder under ``sink``. A batch replayed after a stop
    writes a newer version of its folder, and readers take the newest, so a restart
    neither loses nor repeats rows.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{sink}/{batch_folder(batch_id)}")

    stream = parquet_stream(spark, source, glob, max_files_per_trigger)
    run_available(first_rows_stream(stream).writeStream.foreachBatch(append).outputMode("update"), checkpoint)
    return read_batches(spark, sink, OUTPUT_SCHEMA)


def no_show_counts_continuously(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running appointments and no-shows per neighbourhood ('unknown' for null), per batch.

    Each batch's new first rows are counted per neighbourhood and added to the
    stored counts (one row per neighbourhood), which are replaced atomically.
    """
    counts = BatchTable(spark, table, "neighbourhood string, appointments long, no_shows long")

    def update(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= counts.last_batch():
            return
        fresh = batch.groupBy(F.coalesce(F.col("neighbourhood"), F.lit("unknown")).alias("neighbourhood")).agg(
            F.count(F.lit(1)).alias("appointments"), F.count_if(F.col("no_show_flag") == 1.0).alias("no_shows")
        )
        merged = (
            counts.current()
            .drop("batch_id")
            .unionByName(fresh)
            .groupBy("neighbourhood")
            .agg(F.sum("appointments").cast("long").alias("appointments"), F.sum("no_shows").cast("long").alias("no_shows"))
        )
        counts.replace(merged, batch_id)

    stream = parquet_stream(spark, source, glob, max_files_per_trigger)
    writer = first_rows_stream(stream).writeStream.foreachBatch(update).outputMode("update")
    run_available(writer, checkpoint)
    return counts.current().select(
        "neighbourhood",
        "appointments",
        "no_shows",
        (F.col("no_shows") / F.col("appointments")).alias("no_show_rate"),
    )
