"""Intermediate tables in the cluster's shared folder, and unique keys for documents."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.session import output_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder for files of one run, where all executors can read them."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` computed once and read back: its lineage ends, and later steps read only the columns they need."""
    folder = new_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def keyed(documents: DataFrame) -> DataFrame:
    """``documents`` with a unique ``key`` in the order of ``doc_id``, in place of any column of that name.

    The key is the id itself where ids are unique. Otherwise rows are numbered by id
    (missing ones first), then text, so that repeated rows are documents of their own.
    """
    rows = documents.withColumn("key", F.col("doc_id").cast("long"))
    if rows.groupBy("key").count().where("count > 1 OR key IS NULL").isEmpty():
        return rows
    return stored(rows.orderBy(F.asc_nulls_first("key"), "text").withColumn("key", F.monotonically_increasing_id()), "numbered")
