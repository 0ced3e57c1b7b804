"""Mortgage-application analytics on Spark: ingest, warehouse, dashboard and report jobs."""

__version__ = "0.1.0"
