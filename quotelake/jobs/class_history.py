"""Maintain the SCD Type 2 history of each ticker's sector and industry."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.plans.companies import (
    build_classification_history,
    filter_classified_snapshots,
)
from quotelake.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP, struct
from quotelake.sources.stored import StoredTable
from quotelake.workspace import materialize, scratch

SNAPSHOT_SCHEMA = struct(
    ticker=STRING,
    fetched_at=TIMESTAMP,
    info_id=LONG,
    sector=STRING,
    industry=STRING,
    bucket=INT,
)
HISTORY_SCHEMA = struct(
    ticker=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    sector=STRING,
    industry=STRING,
    snapshots=LONG,
    is_current=BOOLEAN,
    bucket=INT,
)


def merge_snapshots(snapshots: DataFrame, target: str) -> None:
    """Merge a batch of company snapshots into the history at ``target``.

    A late-arriving snapshot can split a validity period, so snapshots are stored alongside the history
    and used to rebuild the periods of every ticker in the batch. The merge is therefore idempotent and
    batches may arrive in any order.
    """
    spark = snapshots.sparkSession
    snapshot_table = StoredTable(
        spark, f"{target}/snapshots", SNAPSHOT_SCHEMA, ["bucket"]
    )
    bucket = snapshot_table.ticker_bucket()
    incoming_snapshots = filter_classified_snapshots(snapshots).withColumn(
        "bucket", bucket
    )
    snapshot_table.append_missing(incoming_snapshots, ["info_id"])

    tickers = incoming_snapshots.select("ticker").distinct()
    with scratch(spark):
        rebuilt_history = build_classification_history(
            snapshot_table.read_partitions_of(incoming_snapshots).join(
                tickers, "ticker", "left_semi"
            )
        )
        rebuilt_history = materialize(
            rebuilt_history.withColumn("bucket", bucket), "renewed-periods"
        )
        _history_table(spark, target).upsert(rebuilt_history, ["ticker"])


def read_history(spark: SparkSession, target: str) -> DataFrame:
    return _history_table(spark, target).read().drop("bucket")


def _history_table(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(spark, f"{target}/history", HISTORY_SCHEMA, ["bucket"])
