"""Reading and writing tables: raw extracts, curated Parquet, stored versions."""

from ledgerline.sources.csv import HeaderMismatch, read_csv, read_header
from ledgerline.sources.tables import raw_table, read_raw, read_table, write_table
from ledgerline.sources.versioned import VersionedTable
from ledgerline.sources.workspace import Workspace

__all__ = [
    "HeaderMismatch",
    "VersionedTable",
    "Workspace",
    "raw_table",
    "read_csv",
    "read_header",
    "read_raw",
    "read_table",
    "write_table",
]
