"""Readers and writers: raw tables, CSV, Parquet, external tables, JDBC, paged APIs."""
