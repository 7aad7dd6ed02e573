"""Ingest, curate and analyse stock quotes with Spark."""

__version__ = "0.1.0"
