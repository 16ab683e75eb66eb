"""Readers and writers: raw Parquet tables, CSV exports, raw namespaces and published marts."""

from subrev.sources.tables import RAW_TABLES, RawTables, read_raw

__all__ = ["RAW_TABLES", "RawTables", "read_raw"]
