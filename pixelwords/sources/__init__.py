"""Readers and writers: Parquet tables and stages, binary file listings, text formats."""
