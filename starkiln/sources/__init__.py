"""Table sources and the CSV line scanners."""

from starkiln.sources.csv_files import read_delivered_files
from starkiln.sources.csv_lines import (
    file_headers,
    scan_header,
    scan_positional,
    split_fields,
)
from starkiln.sources.tables import read_table

__all__ = ["file_headers", "read_delivered_files", "read_table", "scan_header", "scan_positional", "split_fields"]
