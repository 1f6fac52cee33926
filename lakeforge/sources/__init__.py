"""Readers and writers: parquet tables, files, JDBC range reads, stream sources and sinks."""
