"""Helpers shared by the streaming jobs: sources, triggers and idempotent batch tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.sources.tables import committed_versions, read_table, table_exists, write_table


def parquet_stream(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    schema=None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    schema = schema or reader.parquet(folder).schema
    stream = spark.readStream.schema(schema)
    if glob:
        stream = stream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return stream.parquet(folder)


def run_available(writer, checkpoint: str, trigger_available_now: bool = True):
    """Start a query that processes everything available, and wait for it to finish."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


def batch_folder(batch_id: int) -> str:
    return f"batch={batch_id:012d}"


def batch_paths(spark: SparkSession, root: str, only: set[str] | None = None) -> list[str]:
    """The newest committed version of each batch folder under ``root``, or of those in ``only``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())
    folders = [f"{root.rstrip('/')}/{n}" for n in names if n.startswith("batch=") and (only is None or n in only)]
    versions = [(folder, committed_versions(spark, folder)) for folder in folders]
    return [f"{folder}/_versions/{found[-1]}" for folder, found in versions if found]


def read_batches(spark: SparkSession, root: str, schema: str, only: set[str] | None = None) -> DataFrame:
    """Rows of all committed batches under ``root``, or of those in ``only``; a replayed batch counts once."""
    paths = batch_paths(spark, root, only)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


class BatchTable:
    """A small table replaced atomically after each micro-batch, tagged with the batch id.

    A batch whose id is not above the stored one is a replay after a restart and
    is skipped, which makes the update exactly-once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def current(self) -> DataFrame:
        if table_exists(self.spark, self.path):
            return read_table(self.spark, self.path)
        return self.spark.createDataFrame([], f"{self.schema}, batch_id long")

    def last_batch(self) -> int:
        if not table_exists(self.spark, self.path):
            return -1
        value = read_table(self.spark, self.path).agg(F.max("batch_id")).first()[0]
        return -1 if value is None else int(value)

    def replace(self, frame: DataFrame, batch_id: int) -> None:
        write_table(frame.withColumn("batch_id", F.lit(int(batch_id)).cast("long")), self.path)
