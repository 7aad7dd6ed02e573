"""Top-N per key, deduplication and result sorting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each key, numbered from 1 in ``rank_col``.

    Spark applies the limit in every map task before the shuffle (``WindowGroupLimit``), so even a hot
    key shuffles at most ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def sort_small_result(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a result that is small but expensive to compute.

    A global sort runs the preceding stage twice, the first time to sample its range boundaries. With a
    shuffle in between, only the shuffle read is repeated.
    """
    return df.hint("rebalance").orderBy(*order_by)
