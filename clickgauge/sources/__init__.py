"""Readers and sinks: files, versioned Parquet tables and relational databases."""
