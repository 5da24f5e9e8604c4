"""Readers and writers: Parquet tables, CSV product lists, CSV reports and JDBC databases."""
