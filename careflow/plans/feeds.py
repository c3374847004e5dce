"""Admission feed files from other units: parse, conform to canonical fields, profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.codes import normalize_outcome, trim_upper
from careflow.functions.dates import day_first_date
from careflow.functions.text import plain_number
from careflow.plans.cleaning import ADMISSION_ALIASES
from careflow.sources.feed import headers, parse_cells, split_cells, with_headers

# Canonical fields that feed files deliver, under the same accepted names as in admission extracts.
FEED_FIELDS = {
    name: ADMISSION_ALIASES.get(name, (name,))
    for name in (
        "mrd_no", "d_o_a", "d_o_d", "age", "gender", "type_of_admission_emergency_opd", "duration_of_stay", "outcome",
    )
}

CONFORMED_FEED_COLUMNS = (
    "file_name",
    "line_no",
    "mrd_no",
    "d_o_a",
    "d_o_d",
    "age",
    "gender",
    "type_of_admission_emergency_opd",
    "computed_los",
    "final_los",
    "outcome_norm",
)


def alias_position(names: Column, aliases: tuple[str, ...]) -> Column:
    """1-based position in ``names`` of the first alias present, or null."""
    positions = [F.array_position(names, F.lit(a)) for a in aliases]
    found = [F.when(p > 0, p) for p in positions]
    return F.coalesce(*found) if len(found) > 1 else found[0]


def feed_csv_parse(lines: DataFrame) -> DataFrame:
    return parse_cells(lines)


def conform_feed(lines: DataFrame) -> DataFrame:
    """Canonical admission fields per non-empty data line, cleaned like admission extracts.

    Each field reads the cell at its file's first matching alias; the alias
    lookup is an array search per line, so no pivot or extra shuffle is needed.
    """
    joined = with_headers(lines)
    fields = {
        name: F.try_element_at(F.col("cells"), alias_position(F.col("names"), aliases).cast("int"))
        for name, aliases in FEED_FIELDS.items()
    }
    raw = joined.select("file_name", "line_no", *[v.alias(k) for k, v in fields.items()])
    d_o_a, d_o_d = day_first_date(F.col("d_o_a")), day_first_date(F.col("d_o_d"))
    typed = raw.select(
        "file_name",
        "line_no",
        "mrd_no",
        d_o_a.alias("d_o_a"),
        d_o_d.alias("d_o_d"),
        plain_number(F.col("age")).alias("age"),
        trim_upper(F.col("gender")).alias("gender"),
        "type_of_admission_emergency_opd",
        "duration_of_stay",
        normalize_outcome(F.col("outcome")).alias("outcome_norm"),
    )
    computed = F.datediff(F.col("d_o_d"), F.col("d_o_a")).cast("double")
    return typed.withColumn("computed_los", computed).withColumn(
        "final_los", F.coalesce(plain_number(F.col("duration_of_stay")), F.col("computed_los"))
    ).select(*CONFORMED_FEED_COLUMNS)


def file_profile(lines: DataFrame) -> DataFrame:
    """Per feed file: header width, data lines, repeats of the previous line, width errors, missing fields.

    "Repeated" compares each line with line ``line_no - 1`` of the same file by
    an equi-join on ``(file_name, line_no)``, which spreads a large file over
    many tasks instead of ordering all its lines in one window.
    """
    head = headers(lines)
    body = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_name", "line_no", "line", F.size(split_cells(F.col("line"))).alias("cells")
    )
    previous = lines.select(
        F.col("file_name").alias("_pf"), (F.col("line_no") + 1).alias("_pl"), F.col("line").alias("_prev")
    )
    flagged = body.join(
        previous, (body["file_name"] == previous["_pf"]) & (body["line_no"] == previous["_pl"]), "left"
    ).join(head.select("file_name", "header_cells"), "file_name", "left")
    counts = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("line") == F.col("_prev")).alias("repeated_lines"),
        F.count_if(F.col("cells") != F.col("header_cells")).alias("width_errors"),
    )
    missing = F.filter(
        F.array(
            *[
                F.when(alias_position(F.col("names"), aliases).isNull(), F.lit(name))
                for name, aliases in FEED_FIELDS.items()
            ]
        ),
        lambda x: x.isNotNull(),
    )
    out = head.join(counts, "file_name", "left")
    return out.select(
        "file_name",
        "received_at",
        F.col("header_cells").cast("int").alias("header_columns"),
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("repeated_lines", F.lit(0)).cast("long").alias("repeated_lines"),
        F.coalesce("width_errors", F.lit(0)).cast("long").alias("width_errors"),
        missing.alias("missing_fields"),
    )
