"""Standardize, validate and deduplicate raw records into clean quotes.

Standardization runs first so that ``' aapl'`` and ``'AAPL'``, or ``Z`` and ``+00:00``, are recognised as
duplicates of one quote. Among valid duplicates, the earliest arrival is kept.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.evaluation import evaluate_once
from quotelake.functions.numbers import is_finite, is_positive
from quotelake.functions.text import normalize_sector, normalize_ticker
from quotelake.functions.times import calendar_columns, parse_iso_timestamp
from quotelake.operators.skew import HotKeys
from quotelake.operators.timeline import DEFAULT_OVERLAP, Timeline
from quotelake.operators.top import first_per_key

QUOTE_KEY = ("ticker", "timestamp")
ARRIVAL_ORDER = ("arrived_at", "record_id")


def standardize(raw_df: DataFrame) -> DataFrame:
    """Normalize ticker and sector, and parse ``timestamp`` (null if it cannot be parsed)."""
    normalized_df = raw_df.withColumns(
        {"ticker": normalize_ticker(), "sector": normalize_sector()}
    )
    return normalized_df.withColumn(
        "timestamp", evaluate_once(parse_iso_timestamp("timestamp"))
    )


def has_quote_key() -> Column:
    """Check that a standardized record has a ticker and a timestamp. Never null."""
    return (F.coalesce("ticker", F.lit("")) != "") & F.isnotnull("timestamp")


def is_complete() -> Column:
    """Check that a standardized record has all required quote fields. Never null."""
    return F.isnotnull("close") & F.isnotnull("volume") & has_quote_key()


def is_valid() -> Column:
    """Check that a record is complete, with positive open, close and volume and no NaN or infinite price.

    The result is never null.
    """
    return (
        F.isnotnull("open")
        & is_positive("open")
        & is_positive("close")
        & (F.col("volume") > 0)
        & (F.isnull("high") | is_finite("high"))
        & (F.isnull("low") | is_finite("low"))
        & is_complete()
    )


def valid_quotes(raw_df: DataFrame) -> DataFrame:
    """Return standardized records that pass validation, including duplicates. Supports streaming."""
    return standardize(raw_df).filter(is_valid())


def deduplicate_quotes(
    quotes: DataFrame, arrival_order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Keep one row per ticker and timestamp. Sorting by timestamp first leaves few ties to compare."""
    return first_per_key(quotes, ["timestamp", "ticker"], arrival_order)


def clean_quotes(
    raw_df: DataFrame, arrival_order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return one valid quote per ticker and timestamp, with calendar columns added."""
    return deduplicate_quotes(valid_quotes(raw_df), arrival_order).withColumns(
        calendar_columns()
    )


def find_hot_tickers(raw_df: DataFrame) -> HotKeys:
    """Find the tickers with too many rows for one task, reading only the ticker column."""
    return HotKeys.find(raw_df.select(normalize_ticker().alias("ticker")), "ticker")


def build_quote_timeline(
    raw_df: DataFrame,
    arrival_order: Sequence[str] = ARRIVAL_ORDER,
    overlap: int = DEFAULT_OVERLAP,
    before: date | None = None,
    since: date | None = None,
    lookback: int = DEFAULT_OVERLAP,
    observe: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Timeline:
    """Build a per-ticker timeline of clean quotes that supports frames of up to ``overlap`` rows.

    Quotes on or after the date ``before`` are filtered out ahead of the shuffle, as are quotes earlier
    than ``since``, except for each ticker's last ``lookback``. ``observe`` is a hook for observing the
    standardized records before validation.
    """
    quotes = observe(standardize(raw_df)).filter(is_valid())
    return Timeline.of(
        quotes.filter(F.col("timestamp") < before) if before else quotes,
        find_hot_tickers(raw_df),
        "timestamp",
        keep_first_by=arrival_order,
        overlap=overlap,
        sampler=lambda fraction: valid_quotes(raw_df.sample(fraction, seed=0)),
        prune=(
            partial(_filter_with_lookback, since=since, count=lookback)
            if since
            else None
        ),
    )


def _filter_with_lookback(quotes: DataFrame, since: date, count: int) -> DataFrame:
    """Keep quotes on or after ``since``, plus those at each ticker's last ``count`` earlier timestamps.

    Every map task applies the limit before the shuffle. Each timestamp within the period forms its own
    window partition, so it always passes the limit and both parts come from a single scan.
    """
    in_period_timestamp = F.when(F.col("timestamp") >= since, F.col("timestamp"))
    recency_rank = F.dense_rank().over(
        Window.partitionBy("ticker", in_period_timestamp).orderBy(F.desc("timestamp"))
    )
    return (
        quotes.withColumn("_recency", recency_rank)
        .filter(F.col("_recency") <= count)
        .drop("_recency")
    )
