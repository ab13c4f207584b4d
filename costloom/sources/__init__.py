"""Data sources and sinks: Parquet tables, CSV files, workbooks and SQL databases."""
