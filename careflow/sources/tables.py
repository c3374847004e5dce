"""Table sink with an atomic replace.

``write_table`` writes each run's output into a new version folder under the
table path; Spark's output committer writes ``_SUCCESS`` only after every task
has committed, and readers pick the newest version that has it. A reader thus
sees either the previous table or the new one, never a half-written one, and a
rerun replaces the table instead of appending to it. A job that keeps rewriting a
table removes its own earlier versions, once readers had time to finish with them;
versions of other runs are left to whoever manages the storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSIONS = "_versions"
#: How long a replaced version stays for those who still read it.
KEEP_SECONDS = 3600.0
#: Versions written by this process: folder and when it was replaced, by table path, oldest first.
_own_versions: dict[str, list[list]] = {}
#: Outer spaces stay, and a missing value is told from empty text.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\\N"}
#: Quoted cells may hold line breaks, so a CSV file is read by one task: none has more rows than this.
CSV_FILE_ROWS = 250_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    fs, root = _fs(spark, f"{path.rstrip('/')}/{VERSIONS}")
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        if status.isDirectory():
            child = status.getPath()
            if fs.exists(child.suffix("/_SUCCESS")):
                names.append(child.getName())
    return sorted(names)


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(committed_versions(spark, path))


def current_version_path(spark: SparkSession, path: str) -> str:
    versions = committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed table at {path}")
    return f"{path.rstrip('/')}/{VERSIONS}/{versions[-1]}"


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    **options,
) -> str:
    """Replace the table at ``path`` with ``df``; returns the committed version folder."""
    spark = df.sparkSession
    version = f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}/{VERSIONS}/{version}"
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS)
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    _remove_replaced(spark, path.rstrip("/"), target)
    return target


def _remove_replaced(spark: SparkSession, path: str, target: str) -> None:
    """Notes that ``target`` is now the table, and removes this run's versions that were replaced long enough ago."""
    own, now = _own_versions.setdefault(path, []), time.monotonic()
    if own:
        own[-1][1] = now
    own.append([target, None])
    while own[0][1] is not None and own[0][1] <= now - KEEP_SECONDS:
        fs, folder = _fs(spark, own.pop(0)[0])
        fs.delete(folder, True)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """The newest committed version of the table at ``path``."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS, multiLine=True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(current_version_path(spark, path))


def write_report(bundle: dict[str, DataFrame], root: str, report: str, fmt: str = "parquet") -> list[tuple[str, str, int]]:
    """Write a named bundle of result tables, one folder per sheet: ``<root>/<report>/<sheet>/``.

    Returns ``(report, sheet, rows)`` per sheet, counted from what was written.
    """
    spark = next(iter(bundle.values())).sparkSession if bundle else None
    written = []
    for sheet, frame in bundle.items():
        target = f"{root.rstrip('/')}/{report}/{sheet}"
        write_table(frame, target, fmt=fmt)
        written.append((report, sheet, read_table(spark, target, fmt=fmt, schema=frame.schema).count()))
    return written
