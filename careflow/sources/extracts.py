"""Reading hospital extracts.

Extracts arrive either as Parquet tables (one per source, text columns holding
the delivered text) or as headed CSV files. Both readers keep every value as
text; the cleaning plans parse and type it.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.functions.text import MISSING_TOKENS, normalize_name
from careflow.session import checkpoint_dir


class HeaderClashError(ValueError):
    """Two delivered headers normalise to the same column name."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet`` as delivered."""
    return spark.read.parquet(table_path(data_dir, name))


def normalized_headers(columns: list[str]) -> list[str]:
    """Normalised names for delivered headers; raises when two collide."""
    names = [normalize_name(c) for c in columns]
    seen: dict[str, str] = {}
    for raw, name in zip(columns, names):
        if name in seen:
            raise HeaderClashError(f"headers {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
    return names


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name, by position (names like ``D.O.A`` need no quoting)."""
    return df.toDF(*normalized_headers(df.columns))


#: Where a CSV row stood: its file, and its place in it. They order rows and are no values of theirs.
SCAN_ORDER = ("file_path", "scan_position")


#: Files are cut into ranges by this many tasks at least; kept, so that later reads cut them alike.
MIN_RANGES = "spark.sql.files.minPartitionNum"
_ROWS_AT_ONCE = 10_000


def parse_record(record: str) -> list[str]:
    """The cells of one CSV row; its quoted cells may hold line breaks."""
    csv.field_size_limit(2**31 - 1)
    return next(csv.reader([record]), [])


def csv_records(lines: Iterable[str], quoted: bool = False) -> Iterator[tuple[int, str, bool, bool]]:
    """Joins lines into CSV rows: ``(number of the first line, text, has its beginning, has its end)``.

    A row ends where a line ends outside quotes. ``quoted`` tells that the lines begin inside a quoted cell.
    """
    held: list[str] = []
    first, begun = 0, not quoted
    for number, line in enumerate(lines):
        held.append(line)
        if line.count('"') % 2:
            quoted = not quoted
        if not quoted:
            yield first, "\n".join(held), begun, True
            held, first, begun = [], number + 1, True
    if held:
        yield first, "\n".join(held), begun, False


def header_layouts(headers: DataFrame) -> tuple[list[str], dict[str, list[int]]]:
    """The columns of all files, and by header text where a file has each of them (-1: nowhere)."""
    texts = sorted(r["header"] for r in headers.where("header <> ''").select("header").distinct().collect())
    names = {text: normalized_headers(parse_record(text)) for text in texts}
    columns = list(dict.fromkeys(name for own in names.values() for name in own))
    return columns, {text: [own.index(c) if c in own else -1 for c in columns] for text, own in names.items()}


def _named_cells(rows: DataFrame, columns: list[str], missing_tokens) -> DataFrame:
    """``rows`` with named columns in place of ``cells``, and nulls for missing-value tokens."""
    cells = rows.select(*SCAN_ORDER, *[F.get("cells", F.lit(i)).alias(name) for i, name in enumerate(columns)])
    return cells.select(*SCAN_ORDER, *[F.when(~F.col(c).isin(*missing_tokens), F.col(c)).alias(c) for c in columns])


def _batches(rows: Iterable[tuple], schema: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, _ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.values())], list(schema))


_CELLS = {"file_path": pa.string(), "scan_position": pa.int64(), "cells": pa.list_(pa.string())}
_CELL_COLUMNS = "file_path string, scan_position long, cells array<string>"


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, Iterator[str]]]:
    """File, first byte and lines of one file range after the other."""
    lines = (line for b in batches for line in zip(*(b[c].to_pylist() for c in ("file_path", "start", "value"))))
    for (path, start), own in groupby(lines, key=itemgetter(0, 1)):
        yield path, start, map(itemgetter(2), own)


def _range_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of every range, whether its number of quotes is odd, and the header if a file begins there."""

    def counted() -> Iterator[tuple]:
        for path, start, lines in _ranges(batches):
            quotes, header = 0, None
            if start == 0:
                _, header, _, ended = next(csv_records(lines))
                if not ended:
                    raise ValueError(f"the header of {path} does not end; is a quote missing?")
                quotes = header.count('"')
            yield path, start, (quotes + sum(line.count('"') for line in lines)) % 2, header and header.removeprefix("\ufeff").rstrip("\r")

    yield from _batches(counted(), {"file_path": pa.string(), "start": pa.int64(), "odd": pa.int64(), "header": pa.string()})


def read_csv_extract(spark: SparkSession, path: str, missing_tokens=MISSING_TOKENS) -> DataFrame:
    """Read headed CSV as text, normalise headers and turn missing-value tokens into nulls.

    Large files are read in ranges, by many tasks. A range can begin inside a quoted cell
    with line breaks. So the quotes of each range are counted first, whose running sum tells
    where that is, and rows cut between ranges are put together from their parts. Quotes may
    stand in quoted cells only, doubled.

    Every file is read by its own header, and the columns are those of all files: null where
    a file lacks one. Cells missing at the end of a row are null, those beyond the header are
    left out. ``file_path`` and ``scan_position`` keep the order of files and rows, for "first
    row" rules. The files must not change while the result is in use.
    """
    if spark.conf.get(MIN_RANGES, None) is None:
        spark.conf.set(MIN_RANGES, str(spark.sparkContext.defaultParallelism))
    checkpoint_dir(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select("_metadata.file_path", F.col("_metadata.file_block_start").alias("start"), "value")
    ranges = lines.mapInArrow(_range_quotes, "file_path string, start long, odd long, header string").checkpoint()
    before = F.sum("odd").over(Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    # Few and short: one entry at most for every range of many megabytes.
    quoted = {(r["file_path"], r["start"]) for r in ranges.withColumn("before", before).where("before % 2 = 1").collect()}
    columns, layouts = header_layouts(ranges)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (file, start + line, parse_record(text) if begun and ended else None, None if begun and ended else text, begun)
            for file, start, own in _ranges(batches)
            for line, text, begun, ended in csv_records(own, (file, start) in quoted)
            if text.strip("\r") or not (begun and ended)
        )
        yield from _batches(rows, _CELLS | {"part": pa.string(), "begun": pa.bool_()})

    found = lines.mapInArrow(parsed, f"{_CELL_COLUMNS}, part string, begun boolean")
    rows = found.where("part IS NULL").select(*_CELLS)
    if quoted:
        rows = rows.unionByName(_joined_parts(found.where("part IS NOT NULL")))
    rows = rows.where("scan_position > 0")
    if len(layouts) > 1:
        places = spark.createDataFrame(list(layouts.items()), "header string, places array<int>")
        rows = rows.join(ranges.join(places, "header").select("file_path", "places"), "file_path")
        rows = rows.withColumn("cells", F.transform("places", lambda i: F.get("cells", i)))
    return _named_cells(rows, columns, missing_tokens)


def _joined_parts(parts: DataFrame) -> DataFrame:
    """Rows that were cut between ranges: a part with a beginning and all parts up to the next such part."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _batches(((f, p, parse_record(t)) for f, p, t in zip(*(c.to_pylist() for c in batch.columns))), _CELLS)

    row = F.sum(F.col("begun").cast("int")).over(Window.partitionBy("file_path").orderBy("scan_position"))
    whole = parts.withColumn("row", row).groupBy("file_path", "row").agg(F.sort_array(F.collect_list(F.struct("scan_position", "part"))).alias("parts"))
    texts = whole.select("file_path", F.get("parts.scan_position", F.lit(0)).alias("scan_position"), F.array_join("parts.part", "\n").alias("text"))
    return texts.mapInArrow(parsed, _CELL_COLUMNS)


def parse_csv_files(files: DataFrame, missing_tokens=MISSING_TOKENS) -> DataFrame:
    """Rows of whole CSV files given as ``file_name`` and ``content``, as :func:`read_csv_extract` gives them.

    Null and empty contents have no rows.
    """
    # The first row: all up to a line break that is not between quotes.
    headers = files.select(F.regexp_extract("content", r'\A(?:[^"\n]++|"[^"]*+")*+', 0).alias("header"))
    columns, layouts = header_layouts(headers)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                yield from _batches(_file_rows(name, content.as_py() or "", layouts), _CELLS)

    return _named_cells(files.select("file_name", "content").mapInArrow(parsed, _CELL_COLUMNS), columns, missing_tokens)


def _file_rows(name: str, content: str, layouts: dict[str, list[int]]) -> Iterator[tuple[str, int, list[str | None]]]:
    """The rows after the header, with their cells in the order of all columns."""
    records = csv_records(line.removesuffix("\n") for line in io.StringIO(content, newline="\n"))
    header = next(records, (0, ""))[1]
    places = layouts[header] if header else []
    for line, text, _, _ in records:
        if text.strip("\r"):
            cells = parse_record(text)
            yield name, line, [cells[i] if 0 <= i < len(cells) else None for i in places]
