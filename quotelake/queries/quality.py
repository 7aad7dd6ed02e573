"""Data quality checks for quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.jobs.validate import validate_records
from quotelake.plans import quality
from quotelake.queries import inputs
from quotelake.workspace import new_shared_path


def validate_quote_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail the producer's validation rules and return one row per violation."""
    quarantine_df = validate_records(
        inputs.load_raw_quotes(spark, data_dir), new_shared_path(spark, "validated")
    )
    return quarantine_df.select(
        "record_id", F.explode("reasons").alias("rule_name"), "ticker"
    )


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows dropped by each quality check per day."""
    return quality.quality_counts(inputs.load_raw_quotes(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate quotes and flag those with conflicting values."""
    return quality.duplicate_conflicts(inputs.load_raw_quotes(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday gaps in each ticker's feed."""
    return quality.feed_gaps(inputs.load_quote_timeline(spark, data_dir))


def frozen_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of stale quotes that repeat the same bar."""
    return quality.frozen_quotes(inputs.load_quote_timeline(spark, data_dir))


def bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close prices that are outliers relative to neighbouring quotes."""
    return quality.bad_ticks(inputs.load_quote_timeline(spark, data_dir))
