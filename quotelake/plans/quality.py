"""Data quality reports on rejected records and on anomalies that pass validation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.evaluation import evaluate_once
from quotelake.functions.numbers import is_finite, is_positive, percent_change
from quotelake.functions.times import MICROS_PER_SECOND, to_micros, micros_between
from quotelake.operators.timeline import Timeline
from quotelake.operators.top import first_per_key
from quotelake.plans.cleaning import (
    QUOTE_KEY,
    is_complete,
    has_quote_key,
    is_valid,
    standardize,
)
from quotelake.plans.producer import SOURCE
from quotelake.schemas import OHLCV_COLUMNS, PRICE_COLUMNS

POLL_INTERVAL = timedelta(seconds=60)


def build_validation_rules(source: str = SOURCE) -> dict[str, Column]:
    """Map each validation rule for producer records to a condition that is true when it is violated."""
    return {
        "missing_field": F.greatest(
            *[F.isnull(name) for name in (*QUOTE_KEY, *OHLCV_COLUMNS)]
        ),
        "bad_price": F.greatest(*[~is_positive(price) for price in PRICE_COLUMNS]),
        "high_below_low": is_finite("high")
        & is_finite("low")
        & (F.col("high") < F.col("low")),
        "bad_volume": F.col("volume") <= 0,
        "ticker_case": F.col("ticker") != F.upper("ticker"),
        "wrong_source": ~F.col("source").eqNullSafe(source),
        "no_version": F.isnull("pipeline_version"),
    }


def with_rule_violations(raw: DataFrame, source: str = SOURCE) -> DataFrame:
    """Deduplicate raw records by ``record_id`` and add ``reasons``, the names of the violated rules."""
    violations = [
        F.when(is_violated, name)
        for name, is_violated in build_validation_rules(source).items()
    ]
    records = first_per_key(raw, ["record_id"], ["arrived_at"])
    return records.withColumn("reasons", F.array_compact(F.array(*violations)))


def quality_counts(raw: DataFrame) -> DataFrame:
    """Count incomplete, invalid, duplicate and retained raw rows per arrival date."""
    records = standardize(raw).withColumn("arrival_date", F.to_date("arrived_at"))
    validation_counts = records.groupBy("arrival_date").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(is_complete()).alias("complete"),
        F.count_if(is_valid()).alias("valid"),
    )
    deduplicated_counts = (
        records.filter(is_valid())
        .groupBy(*QUOTE_KEY)
        .agg(F.min("arrival_date").alias("arrival_date"))
        .groupBy("arrival_date")
        .count()
    )
    retained_count = F.zeroifnull("count")
    return validation_counts.join(deduplicated_counts, "arrival_date", "left").select(
        "arrival_date",
        "raw_rows",
        (F.col("raw_rows") - F.col("complete")).alias("missing_rows"),
        (F.col("complete") - F.col("valid")).alias("invalid_rows"),
        (F.col("valid") - retained_count).alias("duplicate_rows"),
        retained_count.alias("kept_rows"),
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Find quotes sent under multiple record IDs and count their distinct OHLCV variants."""
    finite_close = F.when(is_finite("close"), F.col("close"))
    return (
        standardize(raw)
        .filter(has_quote_key())
        .select("record_id", "arrived_at", *QUOTE_KEY, *OHLCV_COLUMNS)
        .distinct()
        .groupBy(*QUOTE_KEY, *OHLCV_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .groupBy(*QUOTE_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.min(finite_close).alias("min_close"),
            F.max(finite_close).alias("max_close"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .filter(F.col("copies") > 1)
    )


def feed_gaps(
    quotes: Timeline, threshold: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find gaps longer than ``threshold`` between a ticker's consecutive quotes on the same day."""
    gap_micros = micros_between("gap_start", "timestamp")
    is_gap = (gap_micros > to_micros(threshold)) & (
        F.to_date("gap_start") == F.to_date("timestamp")
    )
    return (
        quotes.previous(gap_start=F.col("timestamp"))
        .rows()
        .filter(is_gap)
        .select(
            "ticker",
            "gap_start",
            F.col("timestamp").alias("gap_end"),
            (gap_micros / MICROS_PER_SECOND).alias("gap_seconds"),
            (F.floor(gap_micros / to_micros(POLL_INTERVAL)) - 1).alias("missed_polls"),
        )
    )


def frozen_quotes(quotes: Timeline, min_quotes: int = 3) -> DataFrame:
    """Find runs of stale quotes, where the same OHLCV bar repeats with new timestamps."""
    return (
        quotes.runs(F.struct(*OHLCV_COLUMNS), start="run_start")
        .rows()
        .groupBy("ticker", "run_start")
        .agg(
            F.max("timestamp").alias("run_end"),
            F.count("*").alias("quotes"),
            F.max("close").alias("close"),
            F.max("volume").alias("volume"),
        )
        .filter(F.col("quotes") >= min_quotes)
    )


def bad_ticks(
    quotes: Timeline,
    half_window: int = 3,
    min_neighbors: int = 4,
    tolerance_pct: float = 20,
) -> DataFrame:
    """Find outlier closes relative to the median of the ``half_window`` quotes on either side."""

    def add_neighbors(df: DataFrame, window: WindowSpec) -> DataFrame:
        offsets = [offset for offset in range(-half_window, half_window + 1) if offset]
        closes = [F.lag("close", offset).over(window) for offset in offsets]
        return df.withColumns(
            {
                "neighbors": F.array(*closes),
                "count": F.count("*")
                .over(window.rowsBetween(-half_window, half_window))
                .cast("int")
                - 1,
            }
        )

    # A descending sort puts nulls (missing neighbors) last, so they do not shift the median indices.
    count = F.col("count")
    median_high, median_low = (
        F.get("neighbors", F.shiftright(index, 1)) for index in (count - 1, count)
    )
    return (
        quotes.rolling(add_neighbors, before=half_window, after=half_window)
        .rows()
        .filter(count >= min_neighbors)
        .withColumn("neighbors", evaluate_once(F.sort_array("neighbors", asc=False)))
        .select(
            *QUOTE_KEY,
            "close",
            ((median_high + median_low) / 2).alias("neighbor_median")
        )
        .withColumn(
            "deviation_pct", percent_change(F.col("close"), F.col("neighbor_median"), 2)
        )
        .filter(F.abs("deviation_pct") > tolerance_pct)
    )
