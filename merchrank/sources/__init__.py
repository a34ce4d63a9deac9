"""Sources and sinks: declared schemas, Parquet and delimited readers, writers."""

from merchrank.sources.schemas import RAW_TABLES
from merchrank.sources.tables import (
    path_exists,
    read_delimited,
    read_lookup,
    read_raw,
    read_snapshots,
    read_table,
    table_path,
    union_all,
    write_by_segment,
    write_delimited,
    write_table,
)

__all__ = [
    "RAW_TABLES", "path_exists", "read_delimited", "read_lookup", "read_raw",
    "read_snapshots", "read_table", "table_path", "union_all",
    "write_by_segment", "write_delimited", "write_table",
]
