"""Sources: raw table scans and header normalisation."""

from kgloom.sources.catalog import (
    catalog_stats,
    header_name,
    header_report,
    load_catalog,
    normalize_headers,
    read_raw,
    read_table,
)
from kgloom.sources.csv import scan_csv

__all__ = [
    "catalog_stats",
    "header_name",
    "header_report",
    "load_catalog",
    "normalize_headers",
    "read_raw",
    "read_table",
    "scan_csv",
]
