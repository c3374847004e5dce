"""Keeping the first row per key, and dropping repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per distinct ``keys`` (null keys form one group): the row first by ``order``.

    Written as an aggregate, ``min_by`` of the whole row by the order tuple, so
    Spark combines rows map-side before the shuffle and a hot key (one patient
    holding a large share of rows) costs one row per partition, not one task.
    Rows tied on the whole order tuple are interchangeable copies.
    """
    columns = df.columns
    order_struct = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_cols(order))])
    row = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.min_by(row, order_struct).alias("_first"))
    return picked.select(*[F.col(f"_first.{c}").alias(c) for c in columns])


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column kept once (nulls compare equal)."""
    return df.dropDuplicates()


def row_digest(columns: Sequence[str]) -> Column:
    """128 bits that stand for a row's values; nulls are told from absent values."""
    cols = [F.col(c) for c in columns]
    nulls = F.array(*[c.isNull() for c in cols])
    return F.struct(F.xxhash64(*cols, nulls), F.xxhash64(nulls, *cols))


def duplicate_count(df: DataFrame, keys: Sequence[str] | None = None) -> Column:
    """Aggregate expression: rows beyond the first per key (or per whole row); nulls compare equal.

    Digests are compared instead of the values, so wide rows are not shuffled.
    """
    return F.count(F.lit(1)) - F.count_distinct(row_digest(list(keys) if keys else df.columns))
