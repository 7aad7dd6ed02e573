"""Shared input loaders and the default reporting period for the built-in queries."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.timeline import Timeline
from quotelake.plans import cleaning, daily, indicators, watchlists
from quotelake.schemas import INPUT_SCHEMAS
from quotelake.sources.raw_zone import restore_files
from quotelake.sources.tables import load, table_path
from quotelake.streaming.feed import Feed, cluster_batch_bytes
from quotelake.workspace import new_shared_path

DATE = datetime.date(2026, 3, 13)
YEAR, MONTH = DATE.year, DATE.month


def load_raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_quotes")


def load_clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_quotes(load_raw_quotes(spark, data_dir))


def load_quote_timeline(spark: SparkSession, data_dir: str) -> Timeline:
    return cleaning.build_quote_timeline(load_raw_quotes(spark, data_dir))


def load_curated_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.curate(load_raw_quotes(spark, data_dir))


def load_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_closes(load_raw_quotes(spark, data_dir))


def load_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_returns(load_daily_closes(spark, data_dir))


def load_watchlist_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return watchlists.get_distinct_members(load(spark, data_dir, "watchlists"))


def create_feed(spark: SparkSession, data_dir: str, table: str) -> Feed:
    """Create a streaming feed from a table, for jobs that do not depend on record order."""
    path = table_path(data_dir, table)
    return Feed(
        spark, path, INPUT_SCHEMAS[table], batch_bytes=cluster_batch_bytes(spark)
    )


def create_quote_replay_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Replay raw quotes by arrival time, so that lateness is predictable for jobs that use a watermark."""
    return Feed.replay(
        spark,
        table_path(data_dir, "raw_quotes"),
        INPUT_SCHEMAS["raw_quotes"],
        "arrived_at",
    )


def restore_raw_zone(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived raw files, as originally delivered, to a new directory and return its path."""
    raw_zone_dir = new_shared_path(spark, "raw-zone")
    restore_files(load(spark, data_dir, "raw_files"), raw_zone_dir)
    return raw_zone_dir
