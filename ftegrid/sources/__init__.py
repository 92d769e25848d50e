"""Readers: staging tables stored as Parquet, delimited text files and JDBC databases."""
