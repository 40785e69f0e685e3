"""Sources and sinks: Parquet tables, CSV export files, result folders."""

from tabreg.sources.tables import read_table

__all__ = ["read_table"]
