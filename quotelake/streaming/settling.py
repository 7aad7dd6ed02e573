"""Deduplicate the quote stream by ticker and timestamp, emitting final quotes in event-time order.

A quote is accepted if it arrives within ``ALLOWED_DELAY`` of its timestamp. This rule depends only on
the record, so unlike watermark-based dropping it is independent of batch boundaries. The watermark
only determines when a timestamp is *finalized*: no more quotes at or before it can be accepted.
Until then, the earliest arrival is held in the state store, keyed by ticker and timestamp to avoid hot keys.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotelake.functions.times import format_interval, to_micros, micros_between
from quotelake.plans.cleaning import ARRIVAL_ORDER, QUOTE_KEY, valid_quotes
from quotelake.sources import files
from quotelake.streaming.feed import Feed
from quotelake.streaming.running import Until, append_to, run, state_folder

ALLOWED_DELAY = timedelta(hours=24)

# Epoch seconds far beyond the year 9999, the maximum year of a quote timestamp.
_END_OF_STREAM_TIME = 10**12


def is_late() -> Column:
    return micros_between("timestamp", "arrived_at") > to_micros(ALLOWED_DELAY)


def with_flushable_watermark(
    df: DataFrame, time_col: str, feed: Feed, target: str
) -> DataFrame:
    """Add a watermark that allows for delayed rows and advances past all data at the end of the stream.

    The end-of-stream marker is a far-future sentinel row. The watermark never reaches it, so it is never
    emitted. Its other columns are null, so predicate pushdown could filter it out. Callers should
    aggregate the result and expose only ``time_col`` and aggregates, which block pushdown.
    """
    files.make_folder(feed.spark, _end_marker_folder(target))
    marker_df = feed.spark.readStream.text(_end_marker_folder(target))
    sentinel_df = marker_df.select(
        F.timestamp_seconds(F.col("value").cast("long")).alias(time_col)
    )
    delay = format_interval(ALLOWED_DELAY + feed.disorder + timedelta(seconds=1))
    return df.unionByName(sentinel_df, allowMissingColumns=True).withWatermark(
        time_col, delay
    )


def finalize_quotes(
    records_df: DataFrame,
    to_quotes: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
    feed: Feed,
    target: str,
    arrival_cols: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return the ticker, timestamp and ``columns`` of each valid quote's earliest arrival, once finalized.

    Spark uses the minimum of a query's watermarks. A second watermark tracks arrival time, so a
    future-dated quote cannot finalize current ones early. It reads only ``arrived_at`` and needs no parsing.
    """
    on_time_df = to_quotes(records_df).filter(~is_late())
    arrivals_df = records_df.select(F.col("arrived_at").alias("timestamp"))
    watermarked_arrivals_df = with_flushable_watermark(
        arrivals_df, "timestamp", feed, target
    )
    watermark_only_df = watermarked_arrivals_df.filter(
        F.unix_seconds("timestamp") > _END_OF_STREAM_TIME
    )
    # ``min_by`` already shuffles and stores its ordering key. These fields remain for checkpoint compatibility.
    placeholders = [
        F.lit(None).cast(on_time_df.schema[name].dataType).alias(name)
        for name in arrival_cols
    ]
    return (
        with_flushable_watermark(
            on_time_df.select(*QUOTE_KEY, *arrival_cols, *columns),
            "timestamp",
            feed,
            target,
        )
        .unionByName(watermark_only_df, allowMissingColumns=True)
        .groupBy(*QUOTE_KEY)
        .agg(
            F.min_by(
                F.struct("ticker", *columns, *placeholders), F.struct(*arrival_cols)
            ).alias("first")
        )
        .select("timestamp", "first.*")
        .select(*QUOTE_KEY, *columns)
    )


def read_finalized_quotes(feed: Feed, target: str, *columns: str) -> DataFrame:
    """Read a feed of raw quote records and return its finalized quotes."""
    return finalize_quotes(feed.read(), valid_quotes, columns, feed, target)


def run_watermarked_queries(
    writers: Mapping[str, DataStreamWriter],
    feeds: Sequence[Feed],
    target: str,
    until: Until,
) -> None:
    """Run queries using ``with_flushable_watermark``, writing the end marker if the feeds have ended."""
    if until is Until.ENDED:
        # The end marker must not be processed before pending data. An unlimited batch reads both together.
        if any(feed.batch_bytes for feed in feeds):
            run(writers, target, Until.CAUGHT_UP)
        files.write_text_file(
            feeds[0].spark,
            f"{_end_marker_folder(target)}/end",
            str(_END_OF_STREAM_TIME),
        )
    run(writers, target, until)


def write_finalized_rows(
    df: DataFrame, feeds: Sequence[Feed], target: str, until: Until
) -> DataFrame:
    """Append a query's finalized rows to the table at ``target`` and return that table."""
    run_watermarked_queries({"results": append_to(df, target)}, feeds, target, until)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def _end_marker_folder(target: str) -> str:
    return f"{state_folder(target)}/end_of_stream"
