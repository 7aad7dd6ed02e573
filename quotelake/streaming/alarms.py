"""Raise alarms on a metrics stream when a rule is breached in two consecutive periods.

Data points may arrive days late and must still be counted, but alarms must fire immediately. No watermark
satisfies both, so period totals are stored in a date-partitioned table that each batch updates incrementally.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.plans.monitoring import PERIOD_KEY, AlarmRule, period_totals
from quotelake.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, TIMESTAMP, struct
from quotelake.sources.stored import StoredTable
from quotelake.streaming.feed import Feed
from quotelake.streaming.running import Until, run

_TOTAL_COLUMNS = ("total", "previous_total")
_PERIOD_SCHEMA = struct(
    resource_name=STRING,
    period_start=TIMESTAMP,
    total=DOUBLE,
    previous_total=DOUBLE,
    in_alarm=BOOLEAN,
    last_batch=LONG,
    date=DATE,
)


def detect_consecutive_breaches(
    feed: Feed, rule: AlarmRule, target: str, until: Until
) -> DataFrame:
    """Maintain the period totals at ``target`` and return one row per period in alarm."""
    writer = feed.read().writeStream.foreachBatch(
        lambda metrics_df, batch_id: upsert_period_totals(
            metrics_df, batch_id, rule, target
        )
    )
    run({"alarms": writer}, target, until)
    return (
        _table(feed.spark, target)
        .read()
        .filter("in_alarm")
        .select(*PERIOD_KEY, *_TOTAL_COLUMNS)
    )


def upsert_period_totals(
    metrics_df: DataFrame, batch_id: int, rule: AlarmRule, target: str
) -> None:
    """Add a batch's sums to each period's ``total`` and to the next period's ``previous_total``.

    Each period records the last batch ID applied to it, so a replayed batch is not double-counted.
    """
    start = F.col("period_start")
    total = F.col("total")
    null_total = F.lit(None).cast("double")
    increments = F.stack(
        F.lit(2),
        start,
        total,
        null_total,
        start + F.lit(rule.period),
        null_total,
        total,
    )
    increments_df = (
        period_totals(metrics_df, rule)
        .select("resource_name", increments.alias("period_start", *_TOTAL_COLUMNS))
        .withColumns({"last_batch": F.lit(batch_id), "date": F.to_date("period_start")})
    )
    table = _table(metrics_df.sparkSession, target)
    table.recover()
    existing_df = table.read_partitions_of(increments_df).drop("in_alarm")
    already_applied_df = existing_df.filter(F.col("last_batch") >= batch_id)
    in_alarm = rule.is_breached_by("total") & rule.is_breached_by("previous_total")
    table.rewrite_partitions(
        existing_df.unionByName(
            increments_df.join(already_applied_df, list(PERIOD_KEY), "left_anti")
        )
        .groupBy(*PERIOD_KEY, "date")
        .agg(
            *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS],
            F.max("last_batch").alias("last_batch"),
        )
        .withColumn("in_alarm", F.coalesce(in_alarm, F.lit(False)))
    )


def _table(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(spark, f"{target}/table", _PERIOD_SCHEMA, ["date"])
