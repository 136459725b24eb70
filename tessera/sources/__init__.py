"""Readers and writers: Parquet tables, CSV files, raw snapshot lines, HTML pages."""
