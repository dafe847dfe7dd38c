"""Spark pipelines that ingest provider sales files, load them into a warehouse and build reports."""

__version__ = "0.1.0"
