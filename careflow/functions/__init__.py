"""Column expressions used by the cleaning and reporting jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it stays inside whole-stage code generation.
"""

from careflow.functions.text import (
    MISSING_TOKENS,
    is_missing_text,
    normalize_name,
    plain_number,
    strip_whitespace,
)
from careflow.functions.dates import (
    calendar_columns,
    date_key,
    iso_timestamp,
    day_first_date,
    period_start,
    utc_day,
    whole_days_between,
)
from careflow.functions.codes import (
    AGE_BAND_EDGES,
    AGE_BAND_LABELS,
    OUTCOME_RECODES,
    age_band,
    normalize_outcome,
    yes_no_flag,
)

__all__ = [
    "MISSING_TOKENS",
    "is_missing_text",
    "normalize_name",
    "plain_number",
    "strip_whitespace",
    "calendar_columns",
    "date_key",
    "iso_timestamp",
    "day_first_date",
    "period_start",
    "utc_day",
    "whole_days_between",
    "AGE_BAND_EDGES",
    "AGE_BAND_LABELS",
    "OUTCOME_RECODES",
    "age_band",
    "normalize_outcome",
    "yes_no_flag",
]
