"""Readers and writers: Parquet, tab-separated text, catalog tables and JDBC databases."""
