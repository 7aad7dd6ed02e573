"""Transformations for one-minute bars from the quote service, which may send revisions of a bar."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numbers import is_positive
from quotelake.functions.times import period_start
from quotelake.schemas import OHLCV_COLUMNS, PRICE_COLUMNS

MINUTE = timedelta(minutes=1)


def get_latest_valid_bars(bars: DataFrame) -> DataFrame:
    """Return the latest revision of each bar if it is valid, with no fallback to older revisions."""
    latest_bars = bars.groupBy("ticker", "bar_time").agg(
        *[F.max_by(name, "bar_id").alias(name) for name in OHLCV_COLUMNS]
    )
    is_valid = F.col("volume") >= 0
    for price_col in PRICE_COLUMNS:
        is_valid &= is_positive(price_col)
    return latest_bars.filter(is_valid).withColumn("date", F.to_date("bar_time"))


def daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate minute bars into daily OHLCV and volume-weighted average price (VWAP)."""
    turnover = F.sum(F.col("close") * F.col("volume"))
    return (
        get_latest_valid_bars(bars)
        .groupBy("ticker", "date")
        .agg(
            F.min_by("open", "bar_time").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "bar_time").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bars"),
            F.try_divide(turnover, F.sum("volume")).alias("vwap"),
        )
    )


def forward_fill_minute_bars(bars: DataFrame) -> DataFrame:
    """Forward-fill the close for missing minutes between a ticker's first and last bar of each day.

    A ticker's day has at most 1,440 minutes, which bounds both the window and the generated rows.
    """
    one_minute = F.lit(MINUTE)
    next_bar_time = F.lead("bar_time").over(
        Window.partitionBy("ticker", "date").orderBy("bar_time")
    )
    is_filled = F.col("minute") != F.col("bar_time")
    return (
        get_latest_valid_bars(
            bars.withColumn("bar_time", period_start("bar_time", MINUTE))
        )
        .withColumn("holds_until", F.coalesce(next_bar_time - one_minute, "bar_time"))
        .withColumn(
            "minute", F.explode(F.sequence("bar_time", "holds_until", one_minute))
        )
        .select(
            "ticker",
            F.col("minute").alias("bar_time"),
            "close",
            F.when(is_filled, 0).otherwise(F.col("volume")).alias("volume"),
            is_filled.alias("is_filled"),
        )
    )
