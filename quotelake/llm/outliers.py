"""Robust Mahalanobis distances within groups of any size, using a minimum covariance determinant (MCD) fit.

The fit searches for the half of a group whose covariance has the smallest determinant. It starts from the
group's medians and repeats the concentration step of Rousseeuw and Van Driessen ("A fast algorithm for
the minimum covariance determinant estimator", 1999): select the rows closest to the current estimate and
refit on them. A final reweighting step refits on all inliers.

Every step uses all rows. They are pre-aggregated into narrow distance buckets (``shell``) before the
shuffle, so a task receives only a few hundred aggregates per group, regardless of group size.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache, partial, reduce
from itertools import combinations_with_replacement, pairwise, product
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import columns_to_numpy, run_offsets, rebatch_by_group
from quotelake.llm.corpus import store
from quotelake.operators.skew import HotKeys, salted_join
from quotelake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Features are quantized to this many steps per scale floor. Integer sums are exact, so the fit does
# not depend on how the rows are partitioned.
STEPS_PER_FLOOR = 32
SHELLS_PER_E_FOLD = 64

# Minimum rows per salt bucket when a large group is joined with its model.
MIN_PIECE_ROWS = 64

# A group has converged once a step reduces its log-determinant by less than this.
MIN_GAIN = 0.01
INLIER_QUANTILE = 0.975

_MODEL_SCHEMA = "group string, center array<double>, whitening array<double>, log_det double, settled boolean"


def add_robust_distances(
    df: DataFrame,
    features: Sequence[Column],
    scale_floors: Sequence[float],
    dedup_key: str,
    salt_key: str,
) -> DataFrame:
    """Add ``distance``: the squared Mahalanobis distance of each row of the stored ``df`` from its ``group``.

    Groups must be non-null strings and features must be finite. Rows with the same ``dedup_key`` are
    duplicates and count once in the fit. A feature's scale floor is its smallest meaningful spread: its
    square is added to the variance, which keeps the fit defined when most rows are identical. A group
    with at most ``len(features) + 2`` distinct rows is fitted on all of them.
    """
    size = len(features)
    feature_cols = [f"feature_{index}" for index in range(size)]
    quantized = [
        F.rint(feature * STEPS_PER_FLOOR / floor)
        for feature, floor in zip(features, scale_floors)
    ]
    features_df = df.withColumns(dict(zip(feature_cols, quantized)))
    distinct_df = features_df.select(
        "group", F.col(dedup_key).alias(salt_key), *feature_cols
    ).distinct()
    points_df = store(distinct_df, "points")
    hot_keys = HotKeys.find(df, "group", floor=MIN_PIECE_ROWS)

    def score(models_df: DataFrame, input_df: DataFrame = points_df) -> DataFrame:
        return salted_join(
            input_df, models_df, ["group"], hot_keys, salt_key
        ).withColumn("distance", _squared_mahalanobis(feature_cols))

    active_df = store(_initial_median_model(points_df, feature_cols), "medians")
    converged_dfs = []
    while True:
        models_df = store(
            _refit(score(active_df), feature_cols, concentrate=True), "estimates"
        )
        converged_dfs.append(models_df.filter("settled"))
        active_df = models_df.filter(~F.col("settled"))
        if active_df.isEmpty():
            break

    is_inlier = F.col("distance") <= chi_square_quantile(INLIER_QUANTILE, size)
    inliers_df = score(reduce(DataFrame.union, converged_dfs)).filter(is_inlier)
    final_models_df = store(
        _refit(inliers_df, feature_cols, concentrate=False), "reweighted"
    )
    return score(final_models_df, features_df).select(*df.columns, "distance")


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using its recurrence over the degrees of freedom."""
    half = value / 2
    base_cdf = math.erf(math.sqrt(half)) if dof % 2 else 1.0
    orders = (lower_dof / 2 for lower_dof in range(dof % 2, dof, 2))
    return base_cdf - math.exp(-half) * sum(
        half**order / math.gamma(order + 1) for order in orders
    )


def _initial_median_model(
    points_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Build each group's initial model from its medians and interquartile ranges.

    The cost of exact percentiles depends on the number of distinct values, which quantization keeps low.
    """
    quartiles = [F.percentile(name, [0.25, 0.5, 0.75]) for name in feature_cols]
    scales = [
        F.hypot((quartile[2] - quartile[0]) / 1.349, STEPS_PER_FLOOR)
        for quartile in quartiles
    ]
    diagonal = [
        int(row == column) / scales[row]
        for row, column in product(range(len(feature_cols)), repeat=2)
    ]
    return points_df.groupBy("group").agg(
        F.array(*(quartile[1] for quartile in quartiles)).alias("center"),
        F.array(*diagonal).alias("whitening"),
        F.lit(math.inf).alias("log_det"),
    )


def _squared_mahalanobis(feature_cols: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance from ``center``.

    ``whitening`` holds the inverse Cholesky factor of the covariance in row-major order.
    """
    size = len(feature_cols)
    whitened_exprs = (
        " + ".join(
            f"whitening[{i * size + j}] * ({feature_cols[j]} - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(size)
    )
    return reduce(add, (F.expr(expr) ** 2 for expr in whitened_exprs))


def _refit(
    scored_df: DataFrame, feature_cols: Sequence[str], concentrate: bool
) -> DataFrame:
    distance_bucket = F.floor(F.log(F.col("distance") + 1e-3) * SHELLS_PER_E_FOLD)
    products = combinations_with_replacement(["1D", *feature_cols], 2)
    moments = ", ".join(f"sum({left} * {right})" for left, right in products)
    return (
        scored_df.groupBy("group", "log_det", distance_bucket.alias("shell"))
        .agg(F.expr(f"array({moments})").alias("moments"))
        .repartition("group")
        .sortWithinPartitions("group", "shell")
        .mapInArrow(
            partial(_estimate_models, size=len(feature_cols), concentrate=concentrate),
            _MODEL_SCHEMA,
        )
    )


def _estimate_models(
    batches: Iterator[pa.RecordBatch], size: int, concentrate: bool
) -> Iterator[pa.RecordBatch]:
    @cache
    def get_consistency_factor(fraction: float) -> float:
        """Return the correction for a covariance fitted on the central ``fraction`` of a normal population."""
        return fraction / _chi_square_cdf(chi_square_quantile(fraction, size), size + 2)

    for batch in rebatch_by_group(batches, "group"):
        groups, prev_log_dets = columns_to_numpy(batch, "group", "log_det")
        moments = batch["moments"].flatten().to_numpy().reshape(len(batch), -1)
        models = []
        for start, end in pairwise(run_offsets(groups)):
            counts = moments[start:end, 0]
            total = counts.sum()
            support_size = min(total, (total + size + 2) // 2) if concentrate else total
            bucket_weights = (
                np.clip(support_size - (np.cumsum(counts) - counts), 0, counts) / counts
            )
            center, covariance = _mean_and_covariance(
                bucket_weights @ moments[start:end], size
            )
            covariance *= get_consistency_factor(
                round(support_size / total, 3) if concentrate else INLIER_QUANTILE
            )
            cholesky_factor = np.linalg.cholesky(
                covariance + STEPS_PER_FLOOR**2 * np.eye(size)
            )
            log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
            models.append(
                {
                    "group": groups[start],
                    "center": center,
                    "whitening": np.linalg.inv(cholesky_factor).ravel(),
                    "log_det": log_det,
                    "settled": bool(log_det > prev_log_dets[start] - MIN_GAIN),
                }
            )
        yield pa.RecordBatch.from_pylist(models)


def _mean_and_covariance(
    moments: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    upper = np.zeros((size + 1, size + 1))
    upper[np.triu_indices(size + 1)] = moments / moments[0]
    means = upper + np.triu(upper, 1).T
    return means[0, 1:], means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
