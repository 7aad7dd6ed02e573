"""Queries that run and monitor ingestion, from polling to the raw zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.jobs.compact import compact
from quotelake.jobs.produce import produce
from quotelake.plans import monitoring, producer
from quotelake.plans.cleaning import QUOTE_KEY
from quotelake.queries import inputs
from quotelake.schemas import OHLCV_COLUMNS
from quotelake.sources.raw_zone import FILE_ORDER, HOUR_FOLDERS, parse_files, scan_files
from quotelake.sources.tables import load, read_input
from quotelake.streaming.alarms import detect_consecutive_breaches
from quotelake.streaming.delivery import deliver, zone_contents
from quotelake.streaming.running import Until
from quotelake.workspace import new_shared_path


def produce_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish quotes for all polls to a new stream and return the quotes decoded from its messages."""
    stream_path = new_shared_path(spark, "stream")
    tables = [
        load(spark, data_dir, name) for name in ("polls", "minute_bars", "company_info")
    ]
    produce(*tables, stream_path)
    return producer.from_messages(read_input(spark, stream_path, "stream_records"))


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each producer's daily polls by outcome: a quote, or the reason none was returned."""
    return producer.poll_outcomes(
        load(spark, data_dir, "polls"), load(spark, data_dir, "minute_bars")
    )


def producer_send_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent, rejected and lost records per producer."""
    return producer.send_totals(load(spark, data_dir, "send_calls"))


def failed_send_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual records that failed to send and need a retry."""
    return producer.failed_records(load(spark, data_dir, "send_calls"))


def deliver_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stream to a new raw zone and return the contents of each directory."""
    output_path = new_shared_path(spark, "landed")
    deliver(
        inputs.create_feed(spark, data_dir, "stream_records"),
        output_path,
        Until.CAUGHT_UP,
    )
    return zone_contents(spark, output_path)


def read_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all JSON objects and fragments in the delivered gzip files into typed, uncleaned rows."""
    records = parse_files(scan_files(spark, inputs.restore_raw_zone(spark, data_dir)))
    return records.select(
        *FILE_ORDER, *HOUR_FOLDERS, "is_fragment", *QUOTE_KEY, *OHLCV_COLUMNS, "sector"
    )


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the delivered files and return daily input and output statistics."""
    raw_files = load(spark, data_dir, "raw_files").withColumns(
        {
            "delivery_date": F.to_date("delivered_at"),
            "content": F.col("body").cast("binary"),
        }
    )
    return compact(raw_files, new_shared_path(spark, "compacted"))


def raw_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types seen on the stream each month."""
    return monitoring.schema_profile(load(spark, data_dir, "stream_records"))


def shard_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly throughput of each stream shard."""
    return monitoring.shard_throughput(load(spark, data_dir, "stream_records"))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag from quote event time to arrival, per arrival date."""
    return monitoring.arrival_lag(inputs.load_raw_quotes(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent tickers in the feed for each month."""
    return monitoring.hot_keys(inputs.load_raw_quotes(spark, data_dir))


def throttling_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metrics and return the periods with consecutive throttling breaches."""
    points = inputs.create_feed(spark, data_dir, "metric_points")
    output_path = new_shared_path(spark, "alarms")
    return detect_consecutive_breaches(
        points, monitoring.THROTTLING_RULE, output_path, Until.CAUGHT_UP
    )


def failed_tasks_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly failed-task alarm state for each batch job."""
    return monitoring.alarm_states(
        load(spark, data_dir, "metric_points"), monitoring.FAILED_TASKS_RULE
    )
