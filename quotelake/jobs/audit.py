"""Reconcile the curated table with the raw data to find what needs rebuilding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.plans.indicators import curate
from quotelake.schemas import CURATED_SCHEMA
from quotelake.sources.curated import curated_table

MISSING = "MISSING"
ORPHANED = "ORPHANED"
STALE = "STALE"

_TICKER_MONTH_KEYS = ["year", "month", "ticker"]


def audit_table(raw_quotes: DataFrame, table_path: str) -> DataFrame:
    """Return the ticker-months in which the table at ``table_path`` differs from a full rebuild.

    The status is ``MISSING`` (not in the table), ``ORPHANED`` (no raw quotes) or ``STALE`` (rows differ,
    even if only in an indicator whose lookback includes a late quote). Only row counts and checksums are
    compared, so the stored rows are scanned but not shuffled. Nothing is written.
    """
    stored_checksums = _compute_checksums(
        curated_table(raw_quotes.sparkSession, table_path).read(), "stored"
    )
    status = (
        F.when(F.isnull("stored"), MISSING)
        .when(F.isnull("expected"), ORPHANED)
        .otherwise(STALE)
    )
    return (
        stored_checksums.join(
            _compute_checksums(curate(raw_quotes), "expected"),
            _TICKER_MONTH_KEYS,
            "full",
        )
        .filter(~F.col("stored").eqNullSafe(F.col("expected")))
        .select(
            *_TICKER_MONTH_KEYS,
            status.alias("status"),
            F.zeroifnull("stored.rows").alias("stored_rows"),
            F.zeroifnull("expected.rows").alias("expected_rows"),
        )
    )


def _compute_checksums(curated_quotes: DataFrame, output_col: str) -> DataFrame:
    # xxhash64 skips nulls, so include null flags to detect a value shifting to an adjacent column.
    checksum = F.bit_xor(
        F.xxhash64(*CURATED_SCHEMA.names, *map(F.isnull, CURATED_SCHEMA.names))
    )
    summary = F.struct(F.count("*").alias("rows"), checksum.alias("checksum"))
    return curated_quotes.groupBy(*_TICKER_MONTH_KEYS).agg(summary.alias(output_col))
