"""Readers: Parquet tables, landed extract files and file inventories."""
