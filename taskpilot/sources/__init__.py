"""Readers and writers: Parquet tables, CSV exports and CSV sinks."""
