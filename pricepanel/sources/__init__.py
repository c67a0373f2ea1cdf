"""Readers and writers: Parquet tables, zip archives, stage folders, run logs."""
