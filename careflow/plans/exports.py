"""Raw snapshots, processed-layer exports, seeded samples and the cleaning benchmark."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.operators.dedup import first_by_key
from careflow.operators.sampling import seeded_sample
from careflow.plans.cleaning import APPOINTMENT_KEYS, APPOINTMENT_ORDER, appointment_values
from careflow.sources.tables import read_table, write_table


def raw_snapshot(raw: DataFrame, order: list[str], path: str) -> DataFrame:
    """Store every delivered row and column unchanged plus ``scan_position``, and read it back.

    The position follows ``order``: a range-partitioned sort, then an id that
    increases with partition and row, so positions order rows without a
    single-task numbering pass. Identical rows take their positions in any order.
    """
    ordered = raw.orderBy(*order).withColumn("scan_position", F.monotonically_increasing_id())
    write_table(ordered, path)
    return read_table(raw.sparkSession, path)


def export_roundtrip(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table as Parquet and as headed CSV (atomic replace) and count what reads back."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, frame in tables.items():
        written = frame.count()
        for fmt, spark_fmt in (("columnar", "parquet"), ("csv", "csv")):
            target = f"{root}/{name}/{fmt}"
            write_table(frame, target, fmt=spark_fmt)
            back = read_table(spark, target, fmt=spark_fmt, schema=frame.schema if spark_fmt == "csv" else None)
            rows.append((name, fmt, written, back.count()))
    return spark.createDataFrame(rows, "table_name string, format string, rows_written long, rows_read long")


def seeded_appointment_sample(clean: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    return seeded_sample(clean, n, list(APPOINTMENT_KEYS), seed)


def core_cleaning(raw: DataFrame) -> DataFrame:
    """The benchmarked steps: the first-row-per-key dedup, timestamp parsing and waiting days."""
    return appointment_values(first_by_key(raw, list(APPOINTMENT_KEYS), list(APPOINTMENT_ORDER)))


def cleaning_benchmark(
    spark: SparkSession, raw: DataFrame, sizes=(5_000, 20_000, 50_000, 100_000), seed: int = 42, repeats: int = 3
) -> DataFrame:
    """Runtime and throughput of the core cleaning steps on seeded samples of each size.

    Sampling and caching happen outside the timer; each size runs ``repeats``
    times into Spark's ``noop`` sink and the median time is reported. The extract is read for
    the largest sample only: with one seed, each smaller sample is part of it.
    """
    rows = []
    largest = seeded_sample(raw, max(sizes), ["source_file", "line_no"], seed).cache()
    for n in sizes:
        sample = seeded_sample(largest, n, ["source_file", "line_no"], seed).cache()
        actual = sample.count()
        times = []
        for _ in range(repeats):
            start = time.perf_counter()
            core_cleaning(sample).write.format("noop").mode("overwrite").save()
            times.append(time.perf_counter() - start)
        sample.unpersist()
        runtime = sorted(times)[len(times) // 2]
        rows.append((int(n), int(actual), float(runtime), float(actual / runtime) if runtime > 0 else None))
    largest.unpersist()
    return spark.createDataFrame(
        rows, "requested_rows long, rows long, runtime_sec double, throughput_rows_per_sec double"
    )
