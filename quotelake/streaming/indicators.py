"""Streaming rolling indicators and volatility alerts.

Finalized quotes arrive in event-time order across batches, so each batch needs only the previous
``LOOKBACK`` quotes for its tickers. The batch operators are reused, so the formulas and the skew
handling for hot tickers are the same as for the curated table.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.operators.skew import HotKeys
from quotelake.operators.timeline import Timeline
from quotelake.operators.top import first_per_key, top_n_per_key
from quotelake.plans.cleaning import valid_quotes
from quotelake.plans.indicators import LOOKBACK, with_indicators
from quotelake.plans.risk import volatility_alerts
from quotelake.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, struct
from quotelake.sources.stored import StoredTable
from quotelake.streaming.feed import Feed
from quotelake.streaming.running import Until, state_folder
from quotelake.streaming.settling import (
    is_late,
    run_watermarked_queries,
    read_finalized_quotes,
)
from quotelake.workspace import materialize, scratch

_QUOTE_SCHEMA = struct(ticker=STRING, timestamp=TIMESTAMP, close=DOUBLE)
_HISTORY_SCHEMA = struct(_QUOTE_SCHEMA, volume=LONG, batch=LONG, bucket=INT)

INDICATORS_SCHEMA = struct(
    _QUOTE_SCHEMA,
    price_change_pct=DOUBLE,
    ma_7=DOUBLE,
    ma_30=DOUBLE,
    volatility_7d=DOUBLE,
    value_at_risk_1d=DOUBLE,
    risk_tier=STRING,
)
ALERTS_SCHEMA = struct(_QUOTE_SCHEMA, volatility_7d=DOUBLE, risk_tier=STRING)


def indicators(feed: Feed, target: str, until: Until) -> DataFrame:
    """Write each quote's indicators to ``table`` and late quotes to ``quarantine``; return the table."""
    sink = _RollingSink(
        target, INDICATORS_SCHEMA, lambda timeline: with_indicators(timeline).rows()
    )
    late_df = (
        valid_quotes(feed.read()).filter(is_late()).withColumn("reason", F.lit("late"))
    )
    writers = {
        "indicators": read_finalized_quotes(
            feed, target, "close", "volume"
        ).writeStream.foreachBatch(sink),
        "quarantine": late_df.writeStream.foreachBatch(
            lambda batch, _: _quarantine_late_records(batch, target)
        ),
    }
    run_watermarked_queries(writers, [feed], target, until)
    return sink.read(feed.spark)


def alerts(feed: Feed, target: str, until: Until) -> DataFrame:
    """Write an alert to ``table`` whenever a ticker rises to the ELEVATED or HIGH tier; return the table."""
    sink = _RollingSink(target, ALERTS_SCHEMA, volatility_alerts)
    writer = read_finalized_quotes(
        feed, target, "close", "volume"
    ).writeStream.foreachBatch(sink)
    run_watermarked_queries({"alerts": writer}, [feed], target, until)
    return sink.read(feed.spark)


def _quarantine_late_records(late_df: DataFrame, target: str) -> None:
    """Append late records to the quarantine table, deduplicating redeliveries by ``record_id``."""
    records_df = first_per_key(late_df, ["record_id"], ["arrived_at"])
    records_df = records_df.withColumn("arrival_date", F.to_date("arrived_at"))
    table = StoredTable(
        late_df.sparkSession,
        f"{target}/quarantine",
        records_df.schema,
        ["arrival_date"],
    )
    table.append_missing(records_df, ["record_id"])


@dataclass(frozen=True)
class _RollingSink:
    """A sink that applies ``compute`` to each batch plus its history and writes one partition per batch.

    The history is bucketed by ticker, and a batch accesses only the buckets of its own tickers. The lookback
    quotes a batch used are retained alongside its latest quotes, so a replay after a restart is idempotent.
    """

    target: str
    schema: StructType
    compute: Callable[[Timeline], DataFrame]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        history_table = StoredTable(
            spark, f"{state_folder(self.target)}/history", _HISTORY_SCHEMA, ["bucket"]
        )
        history_table.recover()
        metadata_cols = {
            "batch": F.lit(batch_id).cast("long"),
            "bucket": history_table.ticker_bucket(),
        }
        is_new = F.col("batch") == batch_id
        with scratch(spark):
            new_df = materialize(
                batch.withColumns(metadata_cols).select(*_HISTORY_SCHEMA.names), "batch"
            )
            if new_df.isEmpty():
                return
            tickers_df = new_df.select("ticker").distinct()
            history_df = history_table.read_partitions_of(new_df).join(
                tickers_df, "ticker", "left_semi"
            )
            quotes_df = history_df.filter(~is_new).unionByName(new_df)
            results_df = self.compute(
                Timeline.of(quotes_df, HotKeys.find(new_df, "ticker"), "timestamp")
            )
            self._table(spark).overwrite_partitions(results_df.filter(is_new))
            latest_df = top_n_per_key(
                quotes_df,
                ["ticker", is_new],
                [F.desc("timestamp")],
                LOOKBACK,
                "recency",
            )
            history_table.upsert(materialize(latest_df, "history"), ["ticker"])

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table(spark).read().drop("batch")

    def _table(self, spark: SparkSession) -> StoredTable:
        return StoredTable(
            spark, f"{self.target}/table", struct(self.schema, batch=LONG), ["batch"]
        )
