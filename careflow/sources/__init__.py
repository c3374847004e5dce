"""Sources and sinks: extract scans, feed CSV parsing, atomic tables, manifests."""

from careflow.sources.extracts import read_csv_extract, read_extract, normalized_headers, HeaderClashError
from careflow.sources.tables import read_table, table_exists, write_table, write_report

__all__ = [
    "read_csv_extract",
    "read_extract",
    "normalized_headers",
    "HeaderClashError",
    "read_table",
    "table_exists",
    "write_table",
    "write_report",
]
