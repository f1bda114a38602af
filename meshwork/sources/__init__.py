"""Readers and writers: Parquet tables, landed text lines, delimited text and saved state."""
