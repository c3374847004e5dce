"""Cleaning, conforming and validating the appointment and admission extracts.

``clean_appointments`` and ``clean_admissions`` are the two cleaning recipes;
everything downstream (quality audit, star schema, reports, model) reads their
output. Both are single-pass projections plus one shuffle for deduplication.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.codes import normalize_outcome, trim_upper, yes_no_flag
from careflow.functions.dates import (
    DAY_FIRST_PATTERN,
    ISO_DATE_PATTERN,
    day_first_date,
    iso_timestamp,
    utc_day,
    whole_days_between,
)
from careflow.functions.text import plain_number
from careflow.operators.dedup import drop_repeated_rows, first_by_key
from careflow.sources.extracts import SCAN_ORDER, standardize_columns

APPOINTMENT_KEYS = ("patientid", "appointmentid")
APPOINTMENT_ORDER = ("extracted_at", "source_file", "line_no")
APPOINTMENT_TIMES = ("scheduledday", "appointmentday")
# Numeric appointment columns; both spellings of hypertension are accepted.
APPOINTMENT_NUMERIC = (
    "age",
    "scholarship",
    "hipertension",
    "hypertension",
    "diabetes",
    "alcoholism",
    "handcap",
    "sms_received",
)
APPOINTMENT_INDICATORS = ("scholarship", "hipertension", "hypertension", "diabetes", "alcoholism", "handcap", "sms_received")

# Canonical admission fields and their accepted names, in priority order.
ADMISSION_ALIASES = {
    "d_o_a": ("d_o_a", "doa", "date_of_admission", "admission_date"),
    "d_o_d": ("d_o_d", "dod", "date_of_discharge", "discharge_date"),
    "duration_of_stay": ("duration_of_stay", "duration"),
    "duration_of_intensive_unit_stay": ("duration_of_intensive_unit_stay", "icu_stay", "icu_days"),
    "outcome": ("outcome", "disposition"),
}
ADMISSION_ORDER = ("extracted_at", "sno")


@dataclass
class CleanResult:
    """A cleaned table and the number of rows its deduplication removed."""

    table: DataFrame
    input_rows: DataFrame

    def removed_rows(self) -> int:
        return self.input_rows.count() - self.table.count()


def resolve_aliases(df: DataFrame, aliases: dict[str, tuple[str, ...]]) -> DataFrame:
    """Give each canonical field that ``df`` lacks the column whose name ranks first among its aliases."""
    rank = {alias: (place, canonical) for canonical, known in aliases.items() for place, alias in enumerate(known)}
    by_rank = sorted((c for c in df.columns if c in rank), key=lambda c: rank[c], reverse=True)
    chosen = {rank[c][1]: c for c in by_rank}
    return df.withColumnsRenamed({c: name for name, c in chosen.items() if name not in df.columns})


# ---------------------------------------------------------------- appointments


def appointment_values(raw: DataFrame) -> DataFrame:
    """Appointment value rules, before deduplication.

    Times become UTC timestamps, numbers become doubles (plain decimals only),
    and ``waitingdays`` and ``no_show_flag`` are added. Other columns pass through.
    """
    df = standardize_columns(raw)
    exprs = []
    for name in df.columns:
        col = F.col(name)
        if name in APPOINTMENT_TIMES:
            exprs.append(iso_timestamp(col.cast("string")).alias(name))
        elif name in APPOINTMENT_NUMERIC:
            exprs.append(plain_number(col).alias(name))
        else:
            exprs.append(col)
    typed = df.select(*exprs)
    if all(c in typed.columns for c in APPOINTMENT_TIMES):
        waiting = whole_days_between(F.col("scheduledday"), F.col("appointmentday"))
    else:
        waiting = F.lit(None).cast("long")
    flag = yes_no_flag(F.col("no_show")) if "no_show" in typed.columns else F.lit(None).cast("double")
    return typed.withColumns({"waitingdays": waiting, "no_show_flag": flag})


def appointment_order(df: DataFrame) -> list[Column]:
    """The order that decides which copy of a key is "first"."""
    if all(c in df.columns for c in APPOINTMENT_ORDER):
        return [F.col(c) for c in APPOINTMENT_ORDER]
    if all(c in df.columns for c in SCAN_ORDER):
        return [F.col(c) for c in SCAN_ORDER]
    raise ValueError("appointments need extracted_at, source_file and line_no, or a scan position")


def clean_appointments(raw: DataFrame) -> CleanResult:
    """Clean appointments: one row per ``(patientid, appointmentid)``, first by delivery order.

    Later re-sent copies of a key lose to the first delivered one. The key and
    the delivery order are raw columns, so the deduplication runs first, on the
    delivered text, and the value rules then parse only the surviving rows, in
    the partitions produced by the deduplication's shuffle. When neither key
    column exists, full-row duplicates are dropped (after parsing) instead.
    """
    delivered = standardize_columns(raw)
    keys = [k for k in APPOINTMENT_KEYS if k in delivered.columns]
    if keys:
        table = appointment_values(first_by_key(delivered, keys, appointment_order(delivered))).drop(*SCAN_ORDER)
    else:
        table = drop_repeated_rows(appointment_values(delivered.drop(*SCAN_ORDER)))
    return CleanResult(table=table, input_rows=delivered)


def no_show_restatement(raw: DataFrame) -> DataFrame:
    """Monthly no-show rates by the first delivered status of each visit, which the cleaning keeps, and by the latest.

    Per month of the first delivered visit day (null has its own row): ``month_start, appointments,
    missed_first, missed_latest, changed, rate_first, rate_latest``. A status that is not "Yes" counts as
    attended. Both rows of a visit come from one aggregate, combined before the shuffle.
    """
    delivered = standardize_columns(raw)
    order = F.struct(*appointment_order(delivered))
    ends = delivered.groupBy(*APPOINTMENT_KEYS).agg(
        F.min_by(F.struct("appointmentday", "no_show"), order).alias("first"), F.max_by(F.struct("no_show"), order).alias("latest")
    )
    missed = lambda status: F.coalesce(yes_no_flag(status) == 1, F.lit(False))
    day = utc_day(iso_timestamp(F.col("first.appointmentday").cast("string")))
    visits = ends.select(F.trunc(day, "month").alias("month_start"), missed(F.col("first.no_show")).alias("first"), missed(F.col("latest.no_show")).alias("latest"))
    counts = visits.groupBy("month_start").agg(
        F.count("*").alias("appointments"), F.count_if("first").alias("missed_first"), F.count_if("latest").alias("missed_latest"),
        F.count_if(F.col("first") != F.col("latest")).alias("changed"),
    )
    return counts.select("*", *[(F.col(f"missed_{end}") / F.col("appointments")).alias(f"rate_{end}") for end in ("first", "latest")])


# ------------------------------------------------------------------ admissions


def admission_values(raw: DataFrame) -> DataFrame:
    """Admission value rules, before removing repeated rows.

    Dates are read day-first (else ISO), ``computed_los`` is discharge minus
    admission in days, ``final_los`` is the recorded duration when it is a
    plain number (else ``computed_los``), ``outcome_norm`` is the recoded
    outcome, gender is trimmed and upper-cased and age becomes a number.
    """
    df = resolve_aliases(standardize_columns(raw), ADMISSION_ALIASES)
    exprs = []
    for name in df.columns:
        col = F.col(name)
        if name in ("d_o_a", "d_o_d"):
            exprs.append(day_first_date(col.cast("string")).alias(name))
        elif name == "age":
            exprs.append(plain_number(col).alias(name))
        elif name == "gender":
            exprs.append(trim_upper(col.cast("string")).alias(name))
        else:
            exprs.append(col)
    typed = df.select(*exprs)
    for name in ("d_o_a", "d_o_d"):
        if name not in typed.columns:
            typed = typed.withColumn(name, F.lit(None).cast("date"))
    computed = F.datediff(F.col("d_o_d"), F.col("d_o_a")).cast("double")
    recorded = plain_number(F.col("duration_of_stay")) if "duration_of_stay" in typed.columns else F.lit(None)
    outcome = (
        normalize_outcome(F.col("outcome").cast("string")) if "outcome" in typed.columns else F.lit(None).cast("string")
    )
    return typed.withColumn("computed_los", computed).withColumns(
        {"final_los": F.coalesce(recorded.cast("double"), F.col("computed_los")), "outcome_norm": outcome}
    )


def clean_admissions(raw: DataFrame) -> CleanResult:
    """Clean admissions: value rules, then rows equal in every column kept once.

    The value rules run where the rows are read, so copies are combined before the one
    shuffle: an admission delivered very often costs one row per task.
    """
    delivered = resolve_aliases(standardize_columns(raw), ADMISSION_ALIASES).drop(*SCAN_ORDER)
    return CleanResult(table=drop_repeated_rows(admission_values(delivered)), input_rows=delivered)


CONFORMED_ADMISSION_COLUMNS = (
    ("sno", "long"),
    ("mrd_no", "string"),
    ("d_o_a_dt", "date"),
    ("d_o_d_dt", "date"),
    ("final_los", "double"),
    ("type_of_admission_emergency_opd", "string"),
    ("outcome_norm", "string"),
    ("age", "double"),
)


def conform_admissions(clean: DataFrame) -> DataFrame:
    """The fields the length-of-stay and occupancy reports use, with day-level dates.

    A clean table without ``final_los`` takes it from ``computed_los``; absent
    type, outcome or age columns give nulls. Dates are taken as already parsed.
    """
    cols = set(clean.columns)
    source = {"d_o_a_dt": "d_o_a", "d_o_d_dt": "d_o_d"}
    exprs = []
    for name, dtype in CONFORMED_ADMISSION_COLUMNS:
        src = source.get(name, name)
        if name == "final_los" and "final_los" not in cols:
            expr = F.col("computed_los") if "computed_los" in cols else F.lit(None)
        elif src in cols:
            expr = F.to_date(F.col(src)) if dtype == "date" else F.col(src)
        else:
            expr = F.lit(None)
        exprs.append(expr.cast(dtype).alias(name))
    return clean.select(*exprs)


def valid_stays(conformed: DataFrame) -> DataFrame:
    """Stays usable for length-of-stay statistics: non-null ``final_los`` of at least 0."""
    return conformed.where(F.col("final_los").isNotNull() & (F.col("final_los") >= 0))


# ------------------------------------------------------------------ validation

def admission_checks() -> list[tuple[str, Column]]:
    """Validation checks of a clean admission, in reporting order."""
    return [
        ("admit_date_missing", F.col("d_o_a").isNull()),
        ("los_missing", F.col("final_los").isNull()),
        ("los_negative", F.col("final_los") < 0),
    ]


def failed_checks(checks) -> Column:
    """Array of the names of the checks a row fails, in check order."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())


def split_admissions(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``: quarantined rows carry ``reasons``; a missing discharge is fine."""
    tagged = clean.withColumn("reasons", failed_checks(admission_checks()))
    valid = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = tagged.where(F.size("reasons") > 0)
    return valid, quarantined


def appointment_parse_problems(raw: DataFrame) -> DataFrame:
    """Lines whose delivered text fails the appointment value rules.

    One row per ``(source_file, line_no)`` with the ``problems`` that apply; a
    null raw value is missing, not a problem.
    """
    df = standardize_columns(raw)
    cols = set(df.columns)
    checks = []
    for name in APPOINTMENT_TIMES:
        if name in cols:
            checks.append((f"{name}_unparsed", F.col(f"raw_{name}").isNotNull() & F.col(name).isNull()))
    if "age" in cols:
        checks.append(("age_unparsed", F.col("raw_age").isNotNull() & F.col("age").isNull()))
    if "no_show" in cols:
        checks.append(("no_show_unrecognised", F.col("raw_no_show").isNotNull() & F.col("no_show_flag").isNull()))
    indicators = [c for c in APPOINTMENT_INDICATORS if c in cols]
    if indicators:
        bad = None
        for c in indicators:
            cond = F.col(f"raw_{c}").isNotNull() & F.col(c).isNull()
            bad = cond if bad is None else (bad | cond)
        checks.append(("indicator_unparsed", bad))
    watched = [*APPOINTMENT_TIMES, "age", "no_show", *indicators]
    raw_cols = [F.col(c).cast("string").alias(f"raw_{c}") for c in watched if c in cols]
    # Raw text and parsed value side by side, from one projection of the scan.
    combined = df.select(
        "source_file",
        "line_no",
        *raw_cols,
        *[
            (iso_timestamp(F.col(c).cast("string")) if c in APPOINTMENT_TIMES else plain_number(F.col(c))).alias(c)
            for c in watched
            if c in cols and c != "no_show"
        ],
        (yes_no_flag(F.col("no_show")) if "no_show" in cols else F.lit(None).cast("double")).alias("no_show_flag"),
    )
    problems = combined.select("source_file", "line_no", failed_checks(checks).alias("problems"))
    return problems.where(F.size("problems") > 0).dropDuplicates(["source_file", "line_no"])


def date_format_profile(raw: DataFrame) -> DataFrame:
    """Per extract file and date column: rows by text pattern, and how many parse."""
    df = resolve_aliases(standardize_columns(raw), ADMISSION_ALIASES)
    stacked = df.select(
        "source_file",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text"))
                    for c in ("d_o_a", "d_o_d")
                    if c in df.columns
                ]
            )
        ),
    )
    text = F.col("text")
    pattern = (
        F.when(text.isNull(), "null")
        .when(text.rlike(DAY_FIRST_PATTERN), "day_first")
        .when(text.rlike(ISO_DATE_PATTERN), "iso")
        .otherwise("other")
    )
    return (
        stacked.withColumn("pattern", pattern)
        .groupBy("source_file", "column_name", "pattern")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(day_first_date(text)).alias("parsed"),
        )
    )


def duplicate_key_report(raw: DataFrame) -> DataFrame:
    """Appointment keys delivered more than once: copies, variants and the kept line.

    ``variants`` counts distinct rows ignoring the delivery columns. Counting is
    an aggregate per key, so a patient with many visits is spread over their
    appointment ids.
    """
    df = standardize_columns(raw)
    delivery = set(APPOINTMENT_ORDER)
    content = [c for c in df.columns if c not in delivery]
    order = F.struct(*[F.col(c) for c in APPOINTMENT_ORDER])
    grouped = df.groupBy(*APPOINTMENT_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in content])).alias("variants"),
        F.min_by(F.struct(F.col("source_file").alias("f"), F.col("line_no").alias("l")), order).alias("_kept"),
    )
    return grouped.where(F.col("rows") > 1).select(
        *APPOINTMENT_KEYS,
        F.col("rows").cast("long").alias("rows"),
        F.col("variants").cast("long").alias("variants"),
        F.col("_kept.f").alias("kept_file"),
        F.col("_kept.l").alias("kept_line"),
    )
