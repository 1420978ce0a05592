"""Readers and writers: raw Parquet exports, headed CSV, the table catalog and JDBC targets."""
