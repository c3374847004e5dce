"""Session settings and output locations shared by every job.

Jobs never create their own SparkSession; they receive one. ``prepare`` makes
the few settings the jobs depend on: UTC as the session time zone (dates are
cut at UTC midnight) and adaptive execution so skewed joins are split and
broadcasts are chosen from measured sizes at run time.

Output goes to a shared folder so that any executor can read it back after a
restart: the ``spark.careflow.output.dir`` setting when present, otherwise a
``careflow`` folder under the cluster's ``spark.checkpoint.dir``.  Only when
neither is set (a local test session) is a fresh temporary folder made and
registered as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "spark.careflow.output.dir"
#: Tables of up to this many rows are sent to all tasks that join them.
SENT_ROWS = 200_000


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; set one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="careflow-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for tables and reports written by the jobs.

    The configured ``spark.checkpoint.dir`` itself is used rather than the
    per-context subfolder Spark creates inside it, so a restarted application
    finds its stored tables and stream checkpoints again.
    """
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/careflow"


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared output folder, for jobs that read it several
    times: every branch then scans only the columns it needs instead of repeating
    the deduplication shuffle, and the lineage is cut."""
    folder = f"{output_root(df.sparkSession)}/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def sent_if_small(df: DataFrame, rows: int) -> DataFrame:
    """``df``, of at most ``rows`` rows, for a join with a large table, which then stays where it is if ``df`` is small.

    Spark takes the result of an aggregate for as large as its input, and would shuffle both sides.
    """
    return F.broadcast(df) if rows <= SENT_ROWS else df


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Output folder for one input data set, so runs on different inputs never mix."""
    name = os.path.basename(os.path.normpath(data_dir)) or "data"
    digest = hashlib.sha1((data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)).encode("utf-8")).hexdigest()[:10]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in name)
    return f"{output_root(spark)}/{safe}-{digest}"
