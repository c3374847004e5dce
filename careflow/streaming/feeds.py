"""Feed CSV files ingested as they arrive, each file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.plans.feeds import conform_feed
from careflow.sources.tables import read_table, write_table
from careflow.streaming.common import batch_folder, parquet_stream, read_batches, run_available

INGESTED_COLUMNS = ("file_name", "line_no", "mrd_no", "d_o_a", "d_o_d", "final_los", "outcome_norm")


ROW_SCHEMA = (
    "file_name string, line_no long, mrd_no string, d_o_a date, d_o_d date, final_los double, outcome_norm string"
)
LOG_SCHEMA = "file_name string, received_at timestamp, rows long, batch_id long"


def ingest_feeds_continuously(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Conform arriving feed files into ``table``; return the ingested rows.

    A feed file may land whole, in parts or more than once: all of its lines that
    have landed are read together, so that parts find their header, and each line is
    ingested once. A batch writes its rows and its log entries as one committed folder
    per batch id; a replayed batch writes a newer version of the same folder,
    and readers take the newest, so nothing is lost or repeated after a restart.
    """
    rows_root, log_root = f"{table}/rows", f"{table}/log"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        earlier = {batch_folder(b) for b in range(batch_id)}
        done = read_batches(spark, rows_root, ROW_SCHEMA, only=earlier).select("file_name", "line_no")
        landed = spark.read.schema(batch.schema).option("pathGlobFilter", glob or "*").parquet(source)
        fresh = landed.join(batch.select("file_name").distinct(), "file_name", "left_semi").dropDuplicates(["file_name", "line_no"])
        conformed = conform_feed(fresh).select(*INGESTED_COLUMNS).join(done, ["file_name", "line_no"], "left_anti")
        write_table(conformed, f"{rows_root}/{batch_folder(batch_id)}")
        stored = read_table(spark, f"{rows_root}/{batch_folder(batch_id)}")
        counts = stored.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
        files = fresh.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
        log = files.join(counts, "file_name", "left").select(
            "file_name", "received_at", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            F.lit(int(batch_id)).cast("long").alias("batch_id"),
        )
        write_table(log, f"{log_root}/{batch_folder(batch_id)}")

    stream = parquet_stream(spark, source, glob, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(ingest), checkpoint)
    return read_batches(spark, rows_root, ROW_SCHEMA)
