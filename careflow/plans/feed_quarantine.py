"""Feed files ingested only when every line is as wide as the header.

A cell too many or too few shifts the cells after it into the wrong fields. Such a
file is refused whole and listed, with its number of wrong lines, for the unit that
sent it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.plans.feeds import conform_feed
from careflow.sources.feed import headers, split_cells
from careflow.sources.tables import write_table
from careflow.streaming.common import batch_folder, batch_paths, read_batches

ROW_SCHEMA = (
    "file_name string, line_no long, mrd_no string, d_o_a date, d_o_d date, age double, gender string, "
    "type_of_admission_emergency_opd string, computed_los double, final_los double, outcome_norm string"
)


def width_errors(lines: DataFrame) -> DataFrame:
    """Per file with data lines: how many of them differ from the header in their number of cells.

    Lines are counted per file and width before they meet the header. In a file
    without a header every line is wrong.
    """
    widths = (
        lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
        .groupBy("file_name", F.size(split_cells(F.col("line"))).alias("cells"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    head = headers(lines).groupBy("file_name").agg(F.min("header_cells").alias("header_cells"))
    wrong = ~F.col("cells").eqNullSafe(F.col("header_cells"))
    return widths.join(head, "file_name", "left").groupBy("file_name").agg(
        F.sum(F.when(wrong, F.col("n")).otherwise(0)).cast("long").alias("width_errors")
    )


def ingest_sound_files(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Appends the sound files of ``lines`` that are not ingested yet; returns all ingested rows.

    Each run appends its files in one commit under ``{root}/rows``; a run that stopped
    before it leaves no rows behind, and the next one takes the same files again. The
    list of refused files is replaced under ``{root}/quarantined_files``.
    """
    rows_root = f"{root}/rows"
    files = spark.read.parquet(write_table(width_errors(lines), f"{root}/checked_files"))
    write_table(files.where("width_errors > 0"), f"{root}/quarantined_files")
    done = read_batches(spark, rows_root, ROW_SCHEMA).select("file_name").distinct()
    fresh = files.where("width_errors = 0").join(done, "file_name", "left_anti")
    if not fresh.isEmpty():
        rows = conform_feed(lines.join(fresh, "file_name", "left_semi"))
        write_table(rows, f"{rows_root}/{batch_folder(len(batch_paths(spark, rows_root)))}")
    return read_batches(spark, rows_root, ROW_SCHEMA)
