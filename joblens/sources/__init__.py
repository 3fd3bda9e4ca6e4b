"""Readers and writers: Parquet and CSV dumps, monthly folders, sorted output."""
