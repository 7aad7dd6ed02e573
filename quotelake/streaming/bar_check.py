"""Validate the quote stream against the stream of minute bars.

A bar may be revised at any time, so no watermark can finalize a minute. Both streams are appended to a
date-partitioned log, and each batch revalidates only the (ticker, minute) keys it has a quote or bar for.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.numbers import is_positive
from quotelake.functions.text import normalize_ticker
from quotelake.functions.times import to_micros
from quotelake.plans.bars import MINUTE
from quotelake.plans.cleaning import (
    ARRIVAL_ORDER,
    QUOTE_KEY,
    deduplicate_quotes,
    valid_quotes,
)
from quotelake.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, TIMESTAMP, struct
from quotelake.sources.stored import StoredTable
from quotelake.streaming.feed import Feed
from quotelake.streaming.running import Until, run, state_folder
from quotelake.streaming.settling import is_late

_QUOTE_SCHEMA = struct(ticker=STRING, timestamp=TIMESTAMP, close=DOUBLE)
_BAR_SCHEMA = struct(bar_id=LONG, bar_low=DOUBLE, bar_high=DOUBLE)
_LOG_SCHEMA = struct(
    _QUOTE_SCHEMA,
    _BAR_SCHEMA,
    arrived_at=TIMESTAMP,
    record_id=LONG,
    bar_time=TIMESTAMP,
    minute=LONG,
    date=DATE,
)
_RESULT_SCHEMA = struct(_QUOTE_SCHEMA, _BAR_SCHEMA, is_outside=BOOLEAN, date=DATE)
_TICKER_MINUTE_KEY = ["ticker", "minute"]


def check_against_bars(
    quote_feed: Feed,
    bar_feed: Feed,
    target: str,
    until: Until,
    tolerance: float = 0.001,
) -> DataFrame:
    """Maintain and return a table joining each quote to the latest revision of the bar that covers it.

    ``is_outside`` flags a close outside the bar's range by more than ``tolerance``. A row is written once
    both sides have arrived, and is updated if a bar revision or an earlier duplicate is processed later.
    """
    on_time_df = (
        valid_quotes(quote_feed.read())
        .filter(~is_late())
        .select(*_QUOTE_SCHEMA.names, *ARRIVAL_ORDER)
    )
    start = F.unix_micros("bar_time")
    # A bar is logged once for each clock minute it overlaps.
    minutes = F.explode(
        F.sequence(
            _to_epoch_minute(start), _to_epoch_minute(start + to_micros(MINUTE) - 1)
        )
    )
    revisions_df = (
        bar_feed.read()
        .withColumnsRenamed({"low": "bar_low", "high": "bar_high"})
        .select(
            normalize_ticker().alias("ticker"),
            *_BAR_SCHEMA.names,
            "bar_time",
            minutes.alias("minute"),
        )
    )
    union_df = (
        on_time_df.withColumn("minute", _to_epoch_minute(F.unix_micros("timestamp")))
        .unionByName(revisions_df, allowMissingColumns=True)
        .withColumn(
            "date", F.to_date(F.timestamp_micros(F.col("minute") * to_micros(MINUTE)))
        )
    )
    writer = union_df.writeStream.foreachBatch(
        partial(_check_batch, target=target, tolerance=tolerance)
    )
    run({"checks": writer}, target, until)
    return _get_results_table(quote_feed.spark, target).read().drop("date")


def _check_batch(
    batch: DataFrame, _batch_id: int, target: str, tolerance: float
) -> None:
    """Log a batch and revalidate the affected (ticker, minute) keys.

    A replayed batch is logged twice, but that changes neither the earliest quote nor the latest bar revision.
    """
    spark = batch.sparkSession
    log = StoredTable(
        spark,
        f"{state_folder(target)}/log",
        _LOG_SCHEMA,
        ["date"],
        order=_TICKER_MINUTE_KEY,
    )
    log.append(log.clustered(batch))
    affected_df = log.read_partitions_of(batch).join(
        batch.select(*_TICKER_MINUTE_KEY).distinct(), _TICKER_MINUTE_KEY
    )
    latest_bars_df = (
        affected_df.filter(F.isnotnull("bar_time"))
        .groupBy(*_TICKER_MINUTE_KEY, "bar_time")
        .agg(F.max(F.struct(*_BAR_SCHEMA.names)).alias("bar"))
    )
    quote_time = F.col("timestamp")
    close = F.col("close")
    bar_time = F.col("bar_time")
    is_outside = (close < (1 - tolerance) * F.col("bar_low")) | (
        close > (1 + tolerance) * F.col("bar_high")
    )
    results_df = (
        deduplicate_quotes(affected_df.filter(quote_time.isNotNull()))
        .select(*_QUOTE_SCHEMA.names, "minute", "date")
        .join(latest_bars_df, _TICKER_MINUTE_KEY)
        .filter((quote_time >= bar_time) & (quote_time < bar_time + F.lit(MINUTE)))
        .groupBy(*_QUOTE_SCHEMA.names, "minute", "date")
        .agg(F.max("bar").alias("bar"))
        .select(*_QUOTE_SCHEMA.names, "bar.*", "date")
        .withColumn(
            "is_outside",
            F.when(is_positive("bar_low") & is_positive("bar_high"), is_outside),
        )
    )
    _get_results_table(spark, target).merge(results_df, QUOTE_KEY)


def _to_epoch_minute(epoch_micros: Column) -> Column:
    return F.floor(epoch_micros.cast("decimal(19)") / to_micros(MINUTE)).cast("long")


def _get_results_table(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(
        spark, f"{target}/table", _RESULT_SCHEMA, ["date"], order=QUOTE_KEY
    )
