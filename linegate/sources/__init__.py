"""Readers and writers: Parquet tables, raw export files, processed CSV, JDBC."""
