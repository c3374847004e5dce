"""Merging appointment extract files into the clean appointments table by key.

Files are merged in order of their earliest ``extracted_at``, then name. A key
not yet in the target is inserted with its first row; an existing key is left
as it is. Merging many files in one commit gives the same target as merging
them one at a time: for each new key, the row of the earliest file holding it
wins, and within that file the first row by delivery order.

The target is append-only: each commit writes the inserted rows to a folder of its
own, then the list of files it merged. Only rows of commits in that list belong to
the target, so a merge that stops in between leaves no trace, the next one writes
the same commit anew, and re-merging a file is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.operators.dedup import first_by_key
from careflow.plans.cleaning import APPOINTMENT_KEYS, APPOINTMENT_ORDER, appointment_values
from careflow.sources.tables import write_table
from careflow.streaming.common import batch_folder, read_batches

TARGET_COLUMNS = (
    ("patientid", "string"),
    ("appointmentid", "long"),
    ("gender", "string"),
    ("scheduledday", "timestamp"),
    ("appointmentday", "timestamp"),
    ("age", "double"),
    ("neighbourhood", "string"),
    ("scholarship", "double"),
    ("hipertension", "double"),
    ("diabetes", "double"),
    ("alcoholism", "double"),
    ("handcap", "double"),
    ("sms_received", "double"),
    ("no_show", "string"),
    ("source_file", "string"),
    ("line_no", "long"),
    ("extracted_at", "timestamp"),
    ("waitingdays", "long"),
    ("no_show_flag", "double"),
)
TARGET_SCHEMA = ", ".join(f"{n} {t}" for n, t in TARGET_COLUMNS)
LOG_SCHEMA = "source_file string, file_rank long, commit_id long"


def file_order(raw: DataFrame) -> DataFrame:
    """One row per extract file with its merge rank (earliest extracted_at, then name).

    The ranking window sees one row per file.
    """
    files = raw.groupBy("source_file").agg(F.min("extracted_at").alias("_first_at"))
    return files.withColumn("file_rank", F.row_number().over(Window.orderBy("_first_at", "source_file")).cast("long"))


def rows_to_insert(raw: DataFrame, target: DataFrame, merged_files: DataFrame) -> DataFrame:
    """Clean rows of not-yet-merged files whose keys the target lacks: first per key by file order."""
    ranks = file_order(raw).join(merged_files.select("source_file"), "source_file", "left_anti")
    values = appointment_values(raw).join(ranks.select("source_file", "file_rank"), "source_file", "inner")
    first = first_by_key(values, list(APPOINTMENT_KEYS), ["file_rank", *APPOINTMENT_ORDER])
    return first.join(target.select(*APPOINTMENT_KEYS), list(APPOINTMENT_KEYS), "left_anti")


def read_target(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all finished commits."""
    done = {batch_folder(r["commit_id"]) for r in read_merge_log(spark, root).select("commit_id").distinct().collect()}
    return read_batches(spark, f"{root}/rows", TARGET_SCHEMA, only=done)


def read_merge_log(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/log", LOG_SCHEMA)


def merge_extracts(spark: SparkSession, raw: DataFrame, root: str, files_per_commit: int | None = None) -> DataFrame:
    """Merge the extract files of ``raw`` into the keyed target at ``root``; return the target.

    With ``files_per_commit`` the files are committed in groups of that many, in
    merge order; by default all pending files form one commit.
    """
    log = read_merge_log(spark, root)
    pending = file_order(raw).join(log.select("source_file"), "source_file", "left_anti")
    next_commit = (log.agg(F.max("commit_id")).first()[0] or 0) + 1
    if files_per_commit:
        ranks = [r["file_rank"] for r in pending.select("file_rank").orderBy("file_rank").collect()]
        groups = [ranks[i : i + files_per_commit] for i in range(0, len(ranks), files_per_commit)]
    else:
        groups = [None]
    for group in groups:
        target = read_target(spark, root)
        merged = read_merge_log(spark, root)
        chunk_files = pending if group is None else pending.where(F.col("file_rank").isin(group))
        chunk = raw.join(chunk_files.select("source_file"), "source_file", "left_semi")
        inserts = rows_to_insert(chunk, target, merged)
        folder = batch_folder(next_commit)
        write_table(inserts.select(*[F.col(n).cast(t) for n, t in TARGET_COLUMNS]), f"{root}/rows/{folder}")
        write_table(
            chunk_files.select("source_file", "file_rank", F.lit(next_commit).cast("long").alias("commit_id")),
            f"{root}/log/{folder}",
        )
        next_commit += 1
    return read_target(spark, root)
