"""Feed health monitoring: alarms, shard throughput, arrival lag, hot keys and schema drift."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numbers import is_finite
from quotelake.functions.shapes import infer_json_schema, explode_schema_fields
from quotelake.functions.text import normalize_ticker
from quotelake.functions.times import (
    MICROS_PER_SECOND,
    to_micros,
    micros_between,
    period_start,
)
from quotelake.operators.ranks import (
    percentile_rank,
    value_at_rank,
    compute_value_ranks,
)
from quotelake.plans.cleaning import standardize
from quotelake.workspace import materialize

ALARM, OK = "ALARM", "OK"
PERIOD_KEY = ("resource_name", "period_start")


@dataclass(frozen=True)
class AlarmRule:
    """Alarm rule that is breached when a resource's ``metric`` total for a period exceeds ``threshold``."""

    metric: str
    period: timedelta
    threshold: float

    def is_breached_by(self, total_column: str) -> Column:
        """Compare the total to the threshold, rounding off order-dependent floating-point error."""
        return F.round(total_column, 9) > self.threshold


THROTTLING_RULE = AlarmRule("throttled_writes", timedelta(minutes=5), 10)
FAILED_TASKS_RULE = AlarmRule("failed_tasks", timedelta(hours=1), 5)


def period_totals(points: DataFrame, rule: AlarmRule) -> DataFrame:
    """Count and sum the finite data points of the rule's metric per resource and event-time period."""
    return (
        points.filter((F.col("metric_name") == rule.metric) & is_finite("amount"))
        .withColumn("period_start", period_start("observed_at", rule.period))
        .groupBy(*PERIOD_KEY)
        .agg(F.count("*").alias("points"), F.sum("amount").alias("total"))
    )


def alarm_states(points: DataFrame, rule: AlarmRule) -> DataFrame:
    """Return the alarm state (ALARM or OK) for each resource and period with data points."""
    state = F.when(rule.is_breached_by("total"), ALARM).otherwise(OK)
    return period_totals(points, rule).withColumn("state", state)


def shard_throughput(records: DataFrame) -> DataFrame:
    """Compute each shard's hourly throughput, peak bytes per second and most frequent partition key."""
    group_keys = ["shard_id", "hour_start"]
    record_sizes = records.select(
        "sequence_number",
        "shard_id",
        "partition_key",
        period_start("arrived_at", timedelta(hours=1)).alias("hour_start"),
        F.unix_seconds("arrived_at").alias("second"),
        F.octet_length("data").alias("size"),
    ).distinct()
    per_second_or_key = record_sizes.groupingSets(
        [[*group_keys, "second"], [*group_keys, "partition_key"]],
        *group_keys,
        "second",
        "partition_key",
    ).agg(F.count("*").alias("records"), F.sum("size").alias("size"))

    def per_second_value(column: str) -> Column:
        return F.when(F.isnotnull("second"), F.col(column))

    key_rank = F.when(F.isnull("second"), F.struct(-F.col("records"), "partition_key"))
    return per_second_or_key.groupBy(*group_keys).agg(
        F.sum(per_second_value("records")).alias("records"),
        F.sum(per_second_value("size")).alias("data_bytes"),
        F.max(per_second_value("size")).alias("peak_second_bytes"),
        F.min_by("partition_key", key_rank).alias("top_key"),
        F.min_by("records", key_rank).alias("top_key_records"),
    )


def arrival_lag(raw: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag from event time to arrival, in seconds, per arrival date."""
    lags = (
        standardize(raw)
        .select(
            "record_id",
            F.to_date("arrived_at").alias("arrival_date"),
            micros_between("timestamp", "arrived_at").alias("lag"),
        )
        .filter(F.isnotnull("lag"))
        .distinct()
    )
    ranks = {
        "median_lag": percentile_rank(50),
        "p95_lag": percentile_rank(95),
        "p99_lag": percentile_rank(99),
        "max_lag": F.col("total"),
    }
    percentiles = (
        compute_value_ranks(lags, ["arrival_date"], "lag", near=list(ranks.values()))
        .groupBy("arrival_date")
        .agg(
            *[
                (value_at_rank("lag", rank) / MICROS_PER_SECOND).alias(name)
                for name, rank in ranks.items()
            ]
        )
    )
    counts = lags.groupBy("arrival_date").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("lag") > to_micros(timedelta(hours=1))).alias("over_hour"),
        F.count_if(F.col("lag") > to_micros(timedelta(days=1))).alias("over_day"),
    )
    return counts.join(percentiles, "arrival_date").select(
        "arrival_date", "records", *ranks, "over_hour", "over_day"
    )


def hot_keys(raw: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find tickers with about ``min_share`` or more of a month's raw rows, using a frequent-items sketch.

    With 4,096 counters the sketch's count error is below 0.1% of the month's rows, and each task
    shuffles one sketch per month regardless of ticker cardinality.
    """
    top_k = F.expr(
        f"approx_top_k(ticker, {int(2 / min_share)}, {max(4096, int(60 / min_share))})"
    )
    return (
        raw.select(*_arrival_month(), normalize_ticker().alias("ticker"))
        .filter(F.col("ticker") != "")
        .groupBy("year", "month")
        .agg(F.count("*").alias("month_rows"), top_k.alias("leaders"))
        .select(
            "year",
            "month",
            F.inline("leaders").alias("ticker", "approx_rows"),
            "month_rows",
        )
        .filter(F.col("approx_rows") >= min_share * F.col("month_rows"))
    )


def schema_profile(records: DataFrame) -> DataFrame:
    """Count the stream's JSON objects by month, field name and JSON type.

    Most objects share a handful of schemas, so schemas are shuffled instead of payloads and are
    counted before being exploded into fields.
    """
    month_keys = ["year", "month"]
    schema_counts = (
        records.select(
            "sequence_number",
            *_arrival_month(),
            infer_json_schema("data").alias("shape"),
        )
        .distinct()
        .groupBy(*month_keys, "shape")
        .agg(F.count("*").alias("records"))
    )
    schema_counts = materialize(schema_counts, "shapes").dropna(subset="shape")
    totals = schema_counts.groupBy(*month_keys).agg(F.sum("records").alias("objects"))
    return (
        schema_counts.select(*month_keys, explode_schema_fields("shape"), "records")
        .groupBy(*month_keys, "field_name", "json_type")
        .agg(F.sum("records").alias("records"))
        .join(totals, month_keys)
        .withColumn("share", F.col("records") / F.col("objects"))
        .drop("objects")
    )


def _arrival_month() -> list[Column]:
    return [F.year("arrived_at").alias("year"), F.month("arrived_at").alias("month")]
