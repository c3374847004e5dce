"""Raw CSV feed files delivered as lines: ``(file_name, line_no, line, received_at)``.

Cells are split with one regular expression per line, in the JVM. A cell is
either a double-quoted run (commas allowed, ``""`` standing for one quote) or
anything up to the next comma. Prefixing each line with a comma makes every
cell match start at its separator, so empty cells are never skipped. The
quantifiers are possessive: a run of text is consumed in one step, so a quoted
cell of many thousands of characters does not deepen the regex engine's stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.text import MISSING_TOKENS

CELL_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'


def split_cells(line: Column) -> Column:
    """Array of raw cells of a CSV line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL_PATTERN), 1)


def unquote(cell: Column) -> Column:
    """Strip the outer quotes of a quoted cell and turn ``""`` into ``"``."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.regexp_replace(F.substring(cell, 2, F.greatest(F.length(cell) - 2, F.lit(0))), '""', '"')
    return F.when(quoted, inner).otherwise(cell)


def cell_values(line: Column, missing_tokens=MISSING_TOKENS) -> Column:
    """Unquoted cell texts of a line; missing-value tokens become null."""
    tokens = F.array(*[F.lit(t) for t in missing_tokens])
    return F.transform(
        split_cells(line),
        lambda c: F.when(~F.array_contains(tokens, unquote(c)), unquote(c)),
    )


def header_names(line: Column) -> Column:
    """Normalised header names of a header line (lower case, runs outside ``[0-9a-z]`` as ``_``)."""
    return F.transform(
        split_cells(line),
        lambda c: F.regexp_replace(
            F.regexp_replace(F.lower(unquote(c)), "[^0-9a-z]+", "_"), "^_+|_+$", ""
        ),
    )


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name, received_at, names`` (normalised), ``header_cells``."""
    head = lines.where(F.col("line_no") == 1)
    return head.select(
        "file_name",
        "received_at",
        header_names(F.col("line")).alias("names"),
        F.size(split_cells(F.col("line"))).alias("header_cells"),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, with their unquoted cells."""
    body = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    return body.select("file_name", "line_no", "line", cell_values(F.col("line")).alias("cells"))


def with_headers(lines: DataFrame) -> DataFrame:
    """Data lines joined to their file's header by file name.

    A very large file is one hot join key; adaptive execution splits that skewed
    partition and replicates the one matching header row.
    """
    head = headers(lines).select("file_name", "names", "header_cells")
    return data_lines(lines).join(head, on="file_name", how="inner")


def parse_cells(lines: DataFrame) -> DataFrame:
    """Long form: one row per non-empty data line and header column, with the cell value."""
    joined = with_headers(lines)
    pairs = F.transform(
        F.col("names"),
        lambda name, i: F.struct(name.alias("column_name"), F.try_element_at(F.col("cells"), i + 1).alias("value")),
    )
    return joined.select("file_name", "line_no", F.inline(pairs))
