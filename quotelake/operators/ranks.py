"""Exact ranks and quantiles for groups of any size.

Rows are first aggregated into counts per distinct value, and the values are assigned to narrow,
order-preserving buckets. A cumulative sum over a group's buckets gives each bucket's rank offset, so
values only need to be sorted within a bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A bucket's width is about 0.1% of the magnitude of its values.
_BUCKETS_PER_LOG_UNIT = 1024


def compute_value_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    near: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group and distinct value, with the counts ``below``, ``ties`` and ``total``.

    Values must be finite or null; nulls are dropped. Group columns must not be null. If ``near`` lists
    rank expressions in terms of ``total``, only the buckets containing those ranks are returned.
    """
    bucket = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )
    value_counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("ties"))
        .withColumn("_bucket", F.coalesce(bucket, F.lit(0)))
    )
    group_window = Window.partitionBy(*group_cols)
    buckets = (
        value_counts.groupBy(*group_cols, "_bucket")
        .agg(F.sum("ties").alias("_size"))
        .withColumns(
            {
                "_end": F.sum("_size").over(group_window.orderBy("_bucket")),
                "total": F.sum("_size").over(group_window),
            }
        )
        .withColumn("_start", F.col("_end") - F.col("_size"))
    )
    if near:
        buckets = buckets.filter(
            F.exists(
                F.array(*near),
                lambda rank: rank.between(F.col("_start") + 1, F.col("_end")),
            )
        )
    cumulative_count = F.sum("ties").over(
        Window.partitionBy(*group_cols, "_bucket").orderBy(value_col)
    )
    count_below = F.col("_start") + cumulative_count - F.col("ties")
    return value_counts.join(buckets, [*group_cols, "_bucket"]).select(
        *group_cols, value_col, count_below.alias("below"), "ties", "total"
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Return the value at a 1-based ascending rank, as an aggregate over ``compute_value_ranks`` output."""
    count_below = F.col("below")
    return F.max(
        F.when(
            rank.between(count_below + 1, count_below + F.col("ties")), F.col(value_col)
        )
    )


def middle_ranks() -> list[Column]:
    """Return the two middle ranks of a group, which are equal when the count is odd."""
    total = F.col("total")
    return [F.floor((total + 1) / 2), F.floor(total / 2) + 1]


def median_of(value_col: str) -> Column:
    """Return the mean of the two middle values, as an aggregate over ``compute_value_ranks`` output."""
    lower, upper = (
        value_at_rank(value_col, rank).cast("double") for rank in middle_ranks()
    )
    return (lower + upper) / 2


def percentile_rank(percent: int) -> Column:
    """Return the rank of a percentile using the nearest-rank method (no interpolation)."""
    return F.ceil(F.col("total") * percent / 100)
