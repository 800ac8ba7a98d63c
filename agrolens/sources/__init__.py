"""Readers and writers: Parquet tables, CSV, JSON reports, workbooks and the session catalog."""
