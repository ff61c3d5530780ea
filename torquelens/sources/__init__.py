"""Readers and writers at the edges: Parquet tables, landing CSV, JDBC."""
