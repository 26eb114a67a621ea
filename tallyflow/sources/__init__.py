"""Readers and writers: Parquet, JSON Lines, folders of text files, catalog tables and JDBC."""

from tallyflow.sources.catalog import (
    ensure_database,
    load_into_table,
    load_text_into_table,
    recreate_table,
    save_table,
)

__all__ = [
    "ensure_database", "load_into_table", "load_text_into_table",
    
    "recreate_table", "save_table",
    
]
