"""Readers and writers: Parquet tables, JSON feed lines, CSV archives and text lines."""
