"""Normalization of ticker symbols and sector names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_ticker(col_name: str = "ticker") -> Column:
    """Trim surrounding spaces and convert to upper case."""
    return F.upper(F.trim(col_name))


def normalize_sector(col_name: str = "sector") -> Column:
    """Convert each space-separated word to title case."""
    return F.initcap(col_name)
