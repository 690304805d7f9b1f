"""Readers and writers: raw tables, delivered files and named tables."""

from tillroll.sources.raw import RAW_TABLES, read_raw
from tillroll.sources.csv_files import read_quoted_csv
from tillroll.sources.workbooks import read_workbooks
from tillroll.sources.tables import TableStore

__all__ = [
    "RAW_TABLES",
    "read_raw",
    "read_quoted_csv",
    "read_workbooks",
    "TableStore",
]
