"""Readers and writers: Parquet tables, feed pages, CSV exports, JDBC."""
