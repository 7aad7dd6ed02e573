"""Maintain a table of the latest quote per ticker from the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.text import normalize_ticker
from quotelake.operators.top import top_n_per_key
from quotelake.plans.cleaning import deduplicate_quotes, valid_quotes
from quotelake.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, struct
from quotelake.sources.stored import StoredTable
from quotelake.streaming.feed import Feed
from quotelake.streaming.running import Until, run

_QUOTE_SCHEMA = struct(
    timestamp=TIMESTAMP, close=DOUBLE, volume=LONG, record_id=LONG, arrived_at=TIMESTAMP
)
_LATEST_SCHEMA = struct(
    ticker=STRING, latest=_QUOTE_SCHEMA, previous=_QUOTE_SCHEMA, bucket=INT
)


def latest_prices(feed: Feed, target: str, until: Until) -> DataFrame:
    """Upsert every batch into the table at ``target``; return each ticker's latest quote."""
    writer = feed.read().writeStream.foreachBatch(
        lambda batch, _: upsert_latest(batch, target)
    )
    run({"latest": writer}, target, until)
    table_df = _table(feed.spark, target).read()
    latest_df = table_df.select(
        "ticker", "latest.*", F.col("previous.close").alias("previous_close")
    )
    return latest_df.drop("arrived_at")


def upsert_latest(raw_df: DataFrame, target: str) -> None:
    """Merge ``raw_df`` into the table, keeping the two latest quotes per ticker.

    The result is independent of processing order and duplicate delivery, so there is no lateness cutoff
    and replaying a batch is idempotent. Only changed buckets are rewritten.
    """
    table = _table(raw_df.sparkSession, target)
    table.recover()
    bucket = table.ticker_bucket()
    tickers_df = (
        raw_df.select(normalize_ticker().alias("ticker"))
        .distinct()
        .withColumn("bucket", bucket)
    )
    existing_df = (
        table.read_partitions_of(tickers_df)
        .join(tickers_df, "ticker", "left_semi")
        .select("ticker", F.inline(F.array_compact(F.array("latest", "previous"))))
    )
    quotes_df = deduplicate_quotes(
        existing_df.union(valid_quotes(raw_df).select(*existing_df.columns))
    )
    latest, previous = (
        F.max(F.when(F.col("recency") == rank, F.struct(*_QUOTE_SCHEMA.names)))
        for rank in (1, 2)
    )
    latest_df = (
        top_n_per_key(quotes_df, ["ticker"], [F.desc("timestamp")], 2, "recency")
        .groupBy("ticker")
        .agg(latest.alias("latest"), previous.alias("previous"))
        .withColumn("bucket", bucket)
    )
    table.merge(latest_df, ["ticker"])


def _table(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(spark, f"{target}/table", _LATEST_SCHEMA, ["bucket"])
