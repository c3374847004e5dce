"""Domain codes: the no-show flag, outcome recoding and age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careflow.functions.text import strip_whitespace

# Left-closed age band edges and their labels: [0, 12) is "0-11", ..., [90, 120) is "90+".
AGE_BAND_EDGES = (0, 12, 18, 30, 45, 60, 75, 90, 120)
AGE_BAND_LABELS = ("0-11", "12-17", "18-29", "30-44", "45-59", "60-74", "75-89", "90+")

# Recoded discharge outcomes, after trimming and upper-casing.
OUTCOME_RECODES = {
    "EXPIRY": "DEATH",
    "DISCHARGE": "DISCHARGED",
    "DAMA": "LEFT_AGAINST_ADVICE",
    "LAMA": "LEFT_AGAINST_ADVICE",
}


def yes_no_flag(col: Column) -> Column:
    """Exactly ``No`` gives 0.0 and exactly ``Yes`` 1.0; any other text or null gives null."""
    return F.when(col == "No", F.lit(0.0)).when(col == "Yes", F.lit(1.0)).otherwise(F.lit(None).cast("double"))


def trim_upper(col: Column) -> Column:
    """Outer whitespace removed and upper-cased; null stays null."""
    return F.upper(strip_whitespace(col))


def normalize_outcome(col: Column) -> Column:
    """Trim, upper-case and recode an outcome; unknown values pass through, null stays null."""
    text = trim_upper(col)
    expr = None
    for raw, code in OUTCOME_RECODES.items():
        expr = F.when(text == raw, F.lit(code)) if expr is None else expr.when(text == raw, F.lit(code))
    return expr.otherwise(text)


def age_band(age: Column, edges=AGE_BAND_EDGES, labels=AGE_BAND_LABELS) -> Column:
    """Label of the left-closed band holding ``age``; null outside the edges or for null."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (age >= lo) & (age < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
