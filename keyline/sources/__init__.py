"""Readers for the input tables, as batch tables or as file streams."""

from keyline.sources.tables import (
    read_table,
    stream_table,
    table_path,
)

__all__ = ["read_table", "stream_table", "table_path"]
