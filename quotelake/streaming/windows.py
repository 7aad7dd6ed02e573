"""Event-time window aggregations over finalized quotes. Each job returns its output table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.times import format_interval
from quotelake.streaming.feed import Feed
from quotelake.streaming.running import Until
from quotelake.streaming.settling import read_finalized_quotes, write_finalized_rows


def candles(
    feed: Feed, target: str, until: Until, length: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Aggregate close prices into one OHLCV candle per ticker and tumbling window."""
    candles_df = (
        read_finalized_quotes(feed, target, "close", "volume")
        .groupBy("ticker", F.window("timestamp", format_interval(length)))
        .agg(
            F.min_by("close", "timestamp").alias("open"),
            F.max("close").alias("high"),
            F.min("close").alias("low"),
            F.max_by("close", "timestamp").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("quotes"),
        )
    )
    return write_finalized_rows(
        _with_window_start(candles_df, "period_start"), [feed], target, until
    )


def sector_activity(
    feed: Feed,
    target: str,
    until: Until,
    length: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Compute quote count, distinct tickers, volume and turnover per sector over sliding windows.

    Streaming does not support exact distinct counts, so each window is pre-aggregated by ticker. This also
    spreads a large sector's state across many keys.
    """
    activity_df = (
        read_finalized_quotes(feed, target, "close", "volume", "sector")
        .groupBy(
            "sector",
            "ticker",
            F.window("timestamp", format_interval(length), format_interval(slide)),
        )
        .agg(
            F.count("*").alias("quotes"),
            F.sum("volume").alias("total_volume"),
            F.sum(F.col("close") * F.col("volume")).alias("turnover"),
        )
        .groupBy("sector", "window")
        .agg(
            F.sum("quotes").alias("quotes"),
            F.count("*").alias("tickers"),
            F.sum("total_volume").alias("total_volume"),
            F.sum("turnover").alias("turnover"),
        )
    )
    return write_finalized_rows(
        _with_window_start(activity_df, "window_start"), [feed], target, until
    )


def feed_sessions(
    feed: Feed, target: str, until: Until, gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Group each ticker's quotes into sessions in which consecutive quotes are at most ``gap`` apart."""
    sessions_df = (
        read_finalized_quotes(feed, target, "close", "volume")
        .groupBy("ticker", F.session_window("timestamp", format_interval(gap)))
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count("*").alias("quotes"),
            F.min_by("close", "timestamp").alias("first_close"),
            F.max_by("close", "timestamp").alias("last_close"),
            F.sum("volume").alias("total_volume"),
        )
    )
    return write_finalized_rows(
        sessions_df.drop("session_window"), [feed], target, until
    )


def _with_window_start(df: DataFrame, output_col: str) -> DataFrame:
    return df.withColumn("window", F.col("window.start")).withColumnRenamed(
        "window", output_col
    )
