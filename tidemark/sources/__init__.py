"""Readers for the raw analytics tables, always with a declared schema."""

from tidemark.sources.tables import SCHEMAS, read_table, read_tables, table_path

__all__ = ["SCHEMAS", "read_table", "read_tables", "table_path"]
