"""Readers that load tables, folders, databases and raw bytes into DataFrames."""
