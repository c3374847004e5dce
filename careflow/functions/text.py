"""Text helpers: header names, whitespace, missing-value tokens and numbers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that CSV exports use for a missing value (the pandas defaults).
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NON_ALNUM = re.compile(r"[^0-9a-z]+")
# Characters trimmed as whitespace: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"
# Optional sign, digits, optional fraction.
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def normalize_name(name: str) -> str:
    """Lower-case, turn each run outside ``[0-9a-z]`` into ``_``, strip outer ``_``."""
    return _NON_ALNUM.sub("_", name.lower()).strip("_")


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing whitespace, tabs and line breaks included.

    A character-set ``trim`` rather than a regular expression: same result, cheaper.
    """
    return F.trim(col, F.lit(WHITESPACE))


def plain_number(col: Column) -> Column:
    """Trimmed text read as a double when it is a plain decimal number, else null.

    ``NaN``, ``1d``, ``3 days`` and similar give null rather than a number.
    """
    text = strip_whitespace(col.cast("string"))
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))


def is_missing_text(col: Column) -> Column:
    """True for null cells and for texts that CSV exports use to mean missing."""
    return col.isNull() | col.isin(*MISSING_TOKENS)
