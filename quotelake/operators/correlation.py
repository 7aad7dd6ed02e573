"""Pairwise Pearson correlations between sparse series in the same group.

A self-join would shuffle two full series for every pair. Instead, each group is split into tiles of
bounded size, and each task correlates a pair of tiles. A series is shuffled once per tile of its group,
large groups are distributed over many tasks, and only qualifying pairs are emitted.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.components import find_component_roots
from quotelake.operators.vectors import to_packed_matrix
from quotelake.session import get_shuffle_partitions
from quotelake.tasks import pickle_module_by_value
from quotelake.workspace import materialize

pickle_module_by_value(__name__)

TILE_SIZE = 256

_EDGE_SCHEMA = "first string, second string"
_PAIR_SCHEMA = f"{_EDGE_SCHEMA}, overlap long, correlation double"


@dataclass(frozen=True)
class _CorrelatedPairs:
    """The qualifying pairs of one task. ``first`` and ``second`` are indices into the sorted ``names``."""

    names: pa.ChunkedArray
    first: np.ndarray
    second: np.ndarray
    overlap: np.ndarray
    correlation: np.ndarray

    def table(
        self, first: np.ndarray, second: np.ndarray, **metrics: np.ndarray | pa.Array
    ) -> pa.Table:
        return pa.table(
            {
                "first": self.names.take(first),
                "second": self.names.take(second),
                **metrics,
            }
        )


def correlate_within_groups(
    series: DataFrame,
    group_col: str,
    name_col: str,
    min_overlap: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Correlate each pair of series that share a group and at least ``min_overlap`` positions.

    ``series`` has one row per ``group_col`` and ``name_col``, with ``positions`` and ``values``. The
    result has one row per pair, with ``first`` < ``second`` and the number of shared ``groups`` and
    positions (``overlap``). ``correlation`` is computed over the shared positions and is null if either
    series is constant on them.
    """

    def to_pair_table(pairs: _CorrelatedPairs) -> pa.Table:
        correlation = pa.array(pairs.correlation, mask=np.isnan(pairs.correlation))
        return pairs.table(
            pairs.first, pairs.second, overlap=pairs.overlap, correlation=correlation
        )

    return (
        _map_tile_pairs(
            series,
            group_col,
            name_col,
            min_overlap,
            tile_size,
            to_pair_table,
            _PAIR_SCHEMA,
        )
        .groupBy("first", "second")
        .agg(
            F.count("*").alias("groups"),
            F.max("overlap").alias("overlap"),
            F.max("correlation").alias("correlation"),
        )
    )


def build_correlation_edges(
    series: DataFrame,
    group_col: str,
    name_col: str,
    min_overlap: int,
    min_correlation: float,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges with the same connected components as all pairs at or above ``min_correlation``.

    Each task emits at most one edge per series, avoiding all-pairs output when many series are correlated.
    """

    def to_edge_table(pairs: _CorrelatedPairs) -> pa.Table:
        is_strong = pairs.correlation >= min_correlation
        roots = find_component_roots(
            pairs.first[is_strong], pairs.second[is_strong], len(pairs.names)
        )
        non_root_idx = np.flatnonzero(roots != np.arange(len(roots)))
        return pairs.table(roots[non_root_idx], non_root_idx)

    return _map_tile_pairs(
        series, group_col, name_col, min_overlap, tile_size, to_edge_table, _EDGE_SCHEMA
    ).distinct()


def _map_tile_pairs(
    series: DataFrame,
    group_col: str,
    name_col: str,
    min_overlap: int,
    tile_size: int,
    to_table: Callable[[_CorrelatedPairs], pa.Table],
    schema: str,
) -> DataFrame:
    """Correlate series within and between the tiles of each group, applying ``to_table`` to each result."""

    def process_tile_pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, low_tile, high_tile = key
        return to_table(_correlate_tiles(table, low_tile == high_tile, min_overlap))

    series = materialize(
        series.select(
            F.col(group_col).alias("group"),
            F.col(name_col).alias("name"),
            "positions",
            "values",
        ),
        "grouped-series",
    )
    multi_series_groups = series.groupBy("group").count().filter(F.col("count") > 1)
    tile_counts = multi_series_groups.select(
        "group", F.ceil(F.col("count") / tile_size).alias("tiles")
    )
    partition_cols = ["group", "low", "high"]
    return (
        series.join(tile_counts, "group")
        .withColumn("tile", F.pmod(F.xxhash64("name"), "tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .select(*partition_cols, "tile", "name", "positions", "values")
        .repartition(get_shuffle_partitions(series.sparkSession), *partition_cols)
        .groupBy(*partition_cols)
        .applyInArrow(process_tile_pair, schema)
    )


def _correlate_tiles(
    table: pa.Table, is_same_tile: bool, min_overlap: int
) -> _CorrelatedPairs:
    table = table.sort_by("name")
    matrix = to_packed_matrix(table, fill=np.nan)
    observed = (~np.isnan(matrix)).astype(float)
    overlaps = observed @ observed.T
    tile_ids = table["tile"].to_numpy()
    is_eligible = (overlaps >= min_overlap) & (
        is_same_tile | (tile_ids[:, None] != tile_ids)
    )
    first, second = np.nonzero(np.triu(is_eligible, k=1))
    correlations = _correlate_pairs(matrix, overlaps, first, second)
    return _CorrelatedPairs(
        table["name"],
        first,
        second,
        overlaps[first, second].astype(np.int64),
        correlations,
    )


def _correlate_pairs(
    matrix: np.ndarray, overlaps: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute correlations using matrix products to sum over each pair's shared positions.

    This loses precision when a series is nearly constant on those positions, so such pairs are
    recomputed with a numerically stable method.
    """
    observed = (~np.isnan(matrix)).astype(float)
    centred = np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
    sums = centred @ observed.T
    sum_sq = centred**2 @ observed.T
    with np.errstate(invalid="ignore", divide="ignore"):
        sum_sq_dev = sum_sq - sums**2 / overlaps
        corr_matrix = (centred @ centred.T - sums * sums.T / overlaps) / np.sqrt(
            sum_sq_dev * sum_sq_dev.T
        )
    correlations = corr_matrix[first, second].clip(-1, 1)

    is_stable = sum_sq_dev > 1e-3 * sum_sq
    unstable_idx = np.flatnonzero(~(is_stable & is_stable.T)[first, second])
    for row in np.unique(first[unstable_idx]):
        pair_idx = unstable_idx[first[unstable_idx] == row]
        correlations[pair_idx] = _correlate_one_to_many(
            matrix[row], matrix[second[pair_idx]]
        )
    return correlations


def _correlate_one_to_many(series: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlate ``series`` with each row of ``others``.

    Each pair is mean-centred over its shared positions. NaN marks a missing value.
    """
    overlap_mask = ~np.isnan(series) & ~np.isnan(others)
    first_shared_idx = overlap_mask.argmax(axis=1, keepdims=True)

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract one of the series' own values first, so that a constant series becomes exactly zero.
        shifted = np.where(
            overlap_mask,
            values - np.take_along_axis(values, first_shared_idx, axis=1),
            0.0,
        )
        return np.where(
            overlap_mask,
            shifted - shifted.mean(axis=1, where=overlap_mask, keepdims=True),
            0.0,
        )

    x = demean(np.broadcast_to(series, others.shape))
    y = demean(others)
    with np.errstate(invalid="ignore"):
        correlations = np.vecdot(x, y) / np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))
    return correlations.clip(-1, 1)
