"""Readers and writers for text files, Parquet tables, keyed tables and exports."""
