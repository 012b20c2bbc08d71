"""Readers for Parquet tables, the SQL warehouse, CSV files and Excel workbooks."""
