"""Ingest provider files from drop folders and mail."""
