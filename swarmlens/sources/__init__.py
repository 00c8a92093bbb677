"""Readers and writers: Parquet tables, landed CSV files, event CSV text and reports."""
