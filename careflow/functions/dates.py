"""Timestamp and date parsing, UTC days, date keys and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"
DAY_FIRST_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
MICROS_PER_DAY = 86_400_000_000
PERIODS = ("month", "quarter", "year")


def iso_timestamp(col: Column) -> Column:
    """ISO date-time text (``T`` or space separator, optional ``Z``) as a UTC timestamp.

    The text is first checked against the accepted shape, then given an explicit
    ``Z`` and cast: the cast's built-in ISO parser is much faster than a
    pattern-based formatter, and the explicit zone makes the instant the same
    whatever the session time zone. Impossible dates and other text give null.
    """
    zoned = F.concat(F.regexp_replace(col, "Z$", ""), F.lit("Z"))
    return F.when(col.rlike(ISO_TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def day_first_date(col: Column) -> Column:
    """Date text read day-first (``d/M/yyyy``, one or two digits), else ``yyyy-MM-dd``.

    Impossible dates such as ``31/2/2023`` and any other text give null.
    """
    return F.when(col.rlike(DAY_FIRST_PATTERN), F.try_to_date(col, "d/M/yyyy")).when(
        col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd")
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down; null if either is null.

    Booking at 18:38 for the same day's midnight gives -1, unlike ``datediff``.
    """
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


def date_key(day: Column) -> Column:
    """``yyyyMMdd`` integer key of a date; null for a null date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def calendar_columns(day: Column) -> list[Column]:
    """Date, DateKey, Year, Month, Day and full English Weekday of a date column."""
    return [
        day.alias("Date"),
        date_key(day).alias("DateKey"),
        F.year(day).cast("int").alias("Year"),
        F.month(day).cast("int").alias("Month"),
        F.dayofmonth(day).cast("int").alias("Day"),
        F.date_format(day, "EEEE").alias("Weekday"),
    ]


def period_start(day: Column, period: str = "month") -> Column:
    """First day of the month, quarter or year holding ``day``."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    return F.trunc(day, period)


def key_to_date(key: Column) -> Column:
    """Inverse of :func:`date_key`."""
    return F.try_to_date(key.cast("string"), "yyyyMMdd")
