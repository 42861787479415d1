"""Readers and writers: Parquet tables, landed CSV batch files, marker files."""
