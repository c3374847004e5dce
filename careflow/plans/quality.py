"""Data-quality audit: row counts, duplicates, missingness, field mapping, headers.

Each measure over a table is one aggregate pass: null counts for every column
are computed together, then unpivoted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from careflow.functions.text import MISSING_TOKENS, normalize_name
from careflow.operators.dedup import duplicate_count


def _missing_cell(df: DataFrame, name: str, text_tokens: bool):
    col = F.col(name)
    if text_tokens and isinstance(df.schema[name].dataType, StringType):
        return col.isNull() | col.isin(*MISSING_TOKENS)
    return col.isNull()


def missing_counts(df: DataFrame, text_tokens: bool = False) -> DataFrame:
    """One row: ``rows`` and ``m_<i>``, the missing cells of the i-th column."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(_missing_cell(df, c, text_tokens)).alias(f"m_{i}") for i, c in enumerate(df.columns)],
    )


def avg_missing_pct(df: DataFrame, text_tokens: bool = False):
    """Column: 100 times the mean over columns of the share of missing cells; 0.0 when empty."""
    n_cols = len(df.columns)
    cells = sum((F.col(f"m_{i}") for i in range(n_cols)), F.lit(0))
    return F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(cells * 100.0 / (F.col("rows") * F.lit(n_cols)))


def _long_metrics(dataset: str, stats: DataFrame, metrics: list[tuple[str, str]]) -> DataFrame:
    return stats.select(
        F.lit(dataset).alias("Dataset"),
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("Metric"), F.col(c).cast("double").alias("Value")) for m, c in metrics])
        ),
    )


def missing_audit(raw_appointments, clean_appointments, raw_admissions, clean_admissions) -> DataFrame:
    """Row counts and average missingness of both sources before and after cleaning; no table is shuffled."""
    parts = [
        _long_metrics(
            dataset,
            missing_counts(table, text_tokens).select("rows", avg_missing_pct(table, text_tokens).alias("missing")),
            [(f"Rows_{stage}", "rows"), (f"AvgMissing_{when}Pct", "missing")],
        )
        for dataset, table, text_tokens, stage, when in (
            ("Kaggle", raw_appointments, True, "Raw", "Before"),
            ("Kaggle", clean_appointments, False, "Clean", "After"),
            ("HDHI", raw_admissions, True, "Raw", "Before"),
            ("HDHI", clean_admissions, False, "Clean", "After"),
        )
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_audit(raw_appointments, clean_appointments, raw_admissions, clean_admissions) -> DataFrame:
    """Repeated rows of both sources before cleaning (appointments: repeated keys) and after."""
    parts = [
        _long_metrics(dataset, table.agg(duplicate_count(table, keys).alias("dups")), [(metric, "dups")])
        for dataset, table, keys, metric in (
            ("Kaggle", raw_appointments, ["patientid", "appointmentid"], "Duplicates_Raw"),
            ("Kaggle", clean_appointments, None, "Duplicates_Clean"),
            ("HDHI", raw_admissions, None, "Duplicates_Raw"),
            ("HDHI", clean_admissions, None, "Duplicates_Clean"),
        )
    ]
    return reduce(DataFrame.unionByName, parts)


def quality_audit(raw_appointments, clean_appointments, raw_admissions, clean_admissions) -> DataFrame:
    """Audit both sources before and after cleaning, as one long table ``Dataset, Metric, Value``."""
    tables = (raw_appointments, clean_appointments, raw_admissions, clean_admissions)
    return missing_audit(*tables).unionByName(duplicate_audit(*tables))


def missingness_matrix(audit: DataFrame) -> DataFrame:
    """Dataset-by-stage matrix of average missingness."""
    return (
        audit.where(F.col("Metric").isin("AvgMissing_BeforePct", "AvgMissing_AfterPct"))
        .groupBy(F.col("Dataset").alias("dataset"))
        .pivot("Metric", ["AvgMissing_BeforePct", "AvgMissing_AfterPct"])
        .agg(F.first("Value"))
        .withColumnsRenamed({"AvgMissing_BeforePct": "before_pct", "AvgMissing_AfterPct": "after_pct"})
    )


def column_shares(df: DataFrame, source: str) -> DataFrame:
    """Per column: its share of null cells, rounded half-even to 3 places."""
    counts = missing_counts(df)
    rows = F.col("rows")
    return counts.select(
        F.lit(source).alias("source"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.when(rows == 0, F.lit(0.0)).otherwise(F.bround(F.col(f"m_{i}") / rows, 3)).alias("missing_share"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        ),
    )


def top_missing_columns(tables: dict[str, DataFrame], k: int = 8) -> DataFrame:
    """The ``k`` most-missing columns per table, ties by name; ranks 1..k."""
    shares = None
    for source, frame in tables.items():
        part = column_shares(frame, source)
        shares = part if shares is None else shares.unionByName(part)
    rank = Window.partitionBy("source").orderBy(F.col("missing_share").desc(), F.col("column_name").asc())
    return shares.withColumn("rank", F.row_number().over(rank).cast("int")).where(F.col("rank") <= k)


def non_null_counts(df: DataFrame, source: str) -> DataFrame:
    """Per column: the number of non-null values."""
    return df.agg(*[F.count(F.col(c)).alias(f"n_{i}") for i, c in enumerate(df.columns)]).select(
        F.lit(source).alias("source"),
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("field"), F.col(f"n_{i}").cast("long").alias("non_null")) for i, c in enumerate(df.columns)]
            )
        ),
    )


def field_mapping(catalog: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Catalogued fields present in their source's clean table, with non-null counts."""
    measured = None
    for source, frame in tables.items():
        part = non_null_counts(frame, source)
        measured = part if measured is None else measured.unionByName(part)
    return catalog.join(measured, on=["source", "field"], how="inner").select(
        "source", "field", "semantics", "target_model", "non_null"
    )


def header_report(spark: SparkSession, schemas: dict[str, list[str]]) -> DataFrame:
    """Per delivered column: position, raw and normalised name, and whether the name clashes."""
    rows = []
    for source, columns in schemas.items():
        names = [normalize_name(c) for c in columns]
        for pos, (raw, name) in enumerate(zip(columns, names), start=1):
            rows.append((source, pos, raw, name, names.count(name) > 1))
    return spark.createDataFrame(rows, "source string, position int, raw_name string, name string, clash boolean")
