"""Statistics over a trailing time window, at constant cost per row.

Spark re-evaluates a sliding range frame for every row, which is quadratic for a hot key. Here time is
split into blocks of one span each, so a frame is a suffix of one block plus a prefix of the next. Every
row gets a copy shifted one span later (``is_echo``), which puts both parts in the current row's block:

* the prefix is a running aggregate over the original rows up to the current row;
* the suffix is a reverse running aggregate over the shifted copies after it.

A hot key's blocks are sliced like its timeline, and each slice merges in the others' partial aggregates.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.times import period_start
from quotelake.operators.slices import SLICE_COLUMN
from quotelake.operators.timeline import Timeline


def compute_trailing_statistics(
    timeline: Timeline, value_col: str, amount_col: str, span: timedelta
) -> DataFrame:
    """Compute trailing window statistics for each row.

    Returns the ``count``, ``mean``, ``min``, ``max`` and ``stddev`` of ``value_col`` and the ``total`` of
    ``amount_col``. For a row at time ``t``, the frame covers the key's rows in ``(t - span, t]``. Each
    key must have at most one row per timestamp, and inputs must not be null.
    """
    key = timeline.key
    time_col = timeline.time
    is_shifted = F.col("is_echo")
    points_df = (
        timeline.rows()
        .select(
            key,
            time_col,
            F.col(value_col).alias("value"),
            F.col(amount_col).alias("amount"),
        )
        .withColumn("is_echo", F.explode(F.lit([False, True])))
        .withColumn(
            time_col,
            F.when(is_shifted, F.col(time_col) + F.lit(span)).otherwise(
                F.col(time_col)
            ),
        )
        .withColumn("block", period_start(time_col, span))
    )
    partition_cols, stats_cols = [*timeline.slice_key, "block"], ["oldest", "newest"]
    if timeline.slices:
        points_df = timeline.slices.with_echo(span).assign(points_df)

    window = Window.partitionBy(*partition_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stats_df = (
        points_df.withColumn(
            "oldest",
            _partial_statistics(
                is_shifted, window.orderBy(F.desc(time_col), is_shifted)
            ),
        )
        .filter(~is_shifted)
        .withColumn(
            "newest", _partial_statistics(~is_shifted, window.orderBy(time_col))
        )
    )
    if timeline.slices:
        hot_points_df = points_df.filter(timeline.slices.hot.is_hot())
        stats_df = stats_df.join(
            _aggregate_other_slices(hot_points_df, key), partition_cols, "left"
        )
        stats_cols += ["earlier_slices", "later_slices"]
    return stats_df.select(
        key, time_col, *_merged([F.col(name) for name in stats_cols])
    )


def _partial_statistics(condition: Column, window: WindowSpec | None = None) -> Column:
    """Build a struct of partial aggregates over the rows matching ``condition``.

    Unlike sums of squares, mean and variance can be merged without losing precision on a small variance.
    """
    value = F.when(condition, F.col("value"))
    aggregates = {
        "count": F.count(value),
        "mean": F.avg(value),
        "variance": F.var_pop(value),
        "min": F.min(value),
        "max": F.max(value),
        "total": F.sum(F.when(condition, F.col("amount"))),
    }
    return F.struct(
        *[
            (agg.over(window) if window else agg).alias(name)
            for name, agg in aggregates.items()
        ]
    )


def _merged(partials: list[Column]) -> list[Column]:
    """Merge partial aggregates, which may be empty or null, into the final statistics."""
    count = sum(F.zeroifnull(stats["count"]) for stats in partials)
    mean = (
        sum(F.zeroifnull(stats["count"] * stats["mean"]) for stats in partials) / count
    )
    sum_squared_deviations = sum(
        F.zeroifnull(stats["count"] * (stats["variance"] + (stats["mean"] - mean) ** 2))
        for stats in partials
    )
    return [
        count.alias("count"),
        mean.alias("mean"),
        F.least(*[stats["min"] for stats in partials]).alias("min"),
        F.greatest(*[stats["max"] for stats in partials]).alias("max"),
        F.sqrt(F.try_divide(sum_squared_deviations, count - 1)).alias("stddev"),
        sum(F.zeroifnull(stats["total"]) for stats in partials).alias("total"),
    ]


def _aggregate_other_slices(points_df: DataFrame, key: str) -> DataFrame:
    """For each slice, compute partial aggregates over the other slices in its block.

    ``earlier_slices`` covers the original rows before it, and ``later_slices`` the shifted copies after.
    """
    is_shifted = F.col("is_echo")
    block_window = Window.partitionBy(key, "block")
    slices_df = points_df.groupBy(key, "block", SLICE_COLUMN).agg(
        _partial_statistics(~is_shifted).alias("earlier_slices"),
        _partial_statistics(is_shifted).alias("later_slices"),
    )
    slices_df = _accumulate(
        slices_df, "earlier_slices", block_window.orderBy(SLICE_COLUMN)
    )
    return _accumulate(
        slices_df, "later_slices", block_window.orderBy(F.desc(SLICE_COLUMN))
    )


def _accumulate(slices_df: DataFrame, stats_col: str, window: WindowSpec) -> DataFrame:
    """Replace ``stats_col`` with the merged partial aggregates of all preceding slices in ``window``."""
    stats = F.col(stats_col)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    count = F.sum(stats["count"]).over(preceding)
    deviation = stats["mean"] - F.col("pivot")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(stats["count"] * value).over(preceding), count)

    variance = (
        weighted_mean(stats["variance"] + deviation**2) - weighted_mean(deviation) ** 2
    )
    merged_stats = F.struct(
        count.alias("count"),
        weighted_mean(stats["mean"]).alias("mean"),
        F.abs(variance).alias("variance"),
        F.min(stats["min"]).over(preceding).alias("min"),
        F.max(stats["max"]).over(preceding).alias("max"),
        F.sum(stats["total"]).over(preceding).alias("total"),
    )
    # Centre on one of the means being merged to keep deviations small and avoid catastrophic cancellation.
    reference_mean = F.first(stats["mean"], ignorenulls=True).over(window)
    return (
        slices_df.withColumn("pivot", reference_mean)
        .withColumn(stats_col, merged_stats)
        .drop("pivot")
    )
