"""Provenance manifest of a run's report files: SHA-256, size and modification time.

Input is a DataFrame of ``path, content, modified_at``; :func:`files_in_folder`
builds it from a folder with Spark's ``binaryFile`` source (which skips empty
files and names starting with ``_``, and reads files up to 2 GiB).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Report files recorded in the manifest ('*' matches any characters except '/').
SELECTED_PATTERNS = (
    r"^figures/RQ[^/]*_Fig[^/]*\.pdf$",
    r"^tables/RQ[^/]*_Table[^/]*\.xlsx$",
    r"^tables/RQ[^/]*_Table[^/]*\.csv$",
)
# The manifest's own file, never hashed while it is being written.
MANIFEST_PATH = "tables/RQ4_Table2.xlsx"


def new_run_id(now: _dt.datetime | None = None) -> str:
    """``run_<8 hex>_<yyyyMMdd_HHmmss>`` in UTC."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return f"run_{uuid.uuid4().hex[:8]}_{now.strftime('%Y%m%d_%H%M%S')}"


def files_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` (relative to ``folder``), ``content`` and ``modified_at`` of the files under it."""
    base = folder.rstrip("/")
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(base)
    rel = F.regexp_replace(F.col("path"), r"^.*?" + base.split("://")[-1].replace(".", r"\.") + "/", "")
    return raw.select(rel.alias("path"), "content", F.col("modificationTime").alias("modified_at"))


def selected_files(files: DataFrame) -> DataFrame:
    cond = None
    for pattern in SELECTED_PATTERNS:
        c = F.col("path").rlike(pattern)
        cond = c if cond is None else cond | c
    return files.where(cond & (F.col("path") != MANIFEST_PATH))


def content_run_id(files: DataFrame) -> str:
    """A run id determined by the selected files: a hash of their digests and their latest time."""
    sel = selected_files(files)
    row = sel.agg(
        F.sum(F.conv(F.substring(F.sha2(F.col("content"), 256), 1, 8), 16, 10).cast("long")).alias("h"),
        F.max("modified_at").alias("t"),
    ).first()
    digest = int(row["h"] or 0) % (1 << 32)
    stamp = (row["t"] or _dt.datetime(1970, 1, 1)).strftime("%Y%m%d_%H%M%S")
    return f"run_{digest:08x}_{stamp}"


def manifest(files: DataFrame, run_id: str | None = None) -> DataFrame:
    """One row per selected report file: ``run_id, file, path, sha256, size_bytes, modified_at``."""
    run_id = run_id or new_run_id()
    return selected_files(files).select(
        F.lit(run_id).alias("run_id"),
        F.regexp_extract(F.col("path"), r"([^/]*)$", 1).alias("file"),
        "path",
        F.sha2(F.col("content"), 256).alias("sha256"),
        F.length(F.col("content")).cast("long").alias("size_bytes"),
        F.col("modified_at").cast("timestamp").alias("modified_at"),
    )
