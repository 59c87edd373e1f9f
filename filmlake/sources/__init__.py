"""Readers and writers: raw Parquet tables, staging loads, CSV and TSV files."""
