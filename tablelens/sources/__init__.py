"""Sources: Parquet tables, CSV export files and change feeds."""

from tablelens.sources.tables import csv_scan, read_table, table_path

__all__ = ["csv_scan", "read_table", "table_path"]
