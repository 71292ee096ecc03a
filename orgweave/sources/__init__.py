"""Readers for the landing record tables, raw landing files and the change feed."""

from orgweave.sources.tables import RecordTables, load_tables, read_table

__all__ = ["RecordTables", "load_tables", "read_table"]
