"""Readers that register source relations as named views."""

from docforge.sources.readers import (
    SourceReadError,
    cached_view,
    read_query,
    read_query_in_slices,
    read_table,
    run_sql,
    table_path,
)

__all__ = ["SourceReadError", "cached_view", "read_query", "read_query_in_slices", "read_table", "run_sql", "table_path"]
