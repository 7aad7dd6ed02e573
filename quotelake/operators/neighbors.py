"""Approximate nearest neighbour search over unit vectors, using an inverted file (IVF) index.

The n vectors are clustered into about sqrt(n) cells. Each vector then probes its closest cells, doubling
the number of probes every iteration until the neighbours converge. No step relies on sampling. Both the
indexed vectors and the queries of a cell are split into tiles, so task size does not grow with the data.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from quotelake.operators.top import top_n_per_key
from quotelake.operators.vectors import to_matrix
from quotelake.session import get_shuffle_partitions
from quotelake.tasks import pickle_module_by_value
from quotelake.workspace import materialize

pickle_module_by_value(__name__)

INITIAL_PROBE_CELLS = 4

_VECTOR_COLUMNS = ("name", "positions", "values")
_MATCH_SCHEMA = "name string, neighbor string, similarity double"


def nearest_neighbors(
    vectors: DataFrame,
    name: str,
    num_dims: int,
    count: int,
    tolerance: float = 0.02,
    tile_size: int = 1024,
) -> DataFrame:
    """Return each vector's top ``count`` neighbours as ``neighbor_rank``, ``neighbor`` and ``similarity``.

    Similarities are exact dot products. The search stops once every vector has a full set of neighbours
    and the fraction replaced by doubling the probed cells is below ``tolerance``.
    """
    vectors = materialize(
        vectors.withColumnRenamed(name, "name").select(*_VECTOR_COLUMNS), "vectors"
    )
    neighbors = vectors.sparkSession.createDataFrame(
        [], f"{_MATCH_SCHEMA}, neighbor_rank int"
    ).limit(0)
    num_vectors = vectors.count()
    if num_vectors > 1:
        centroids = _fit_centroids(vectors, math.isqrt(num_vectors) + 1, num_dims)
        indexed = materialize(
            vectors.withColumn("cell", _closest_cells(centroids, 0, 1)[0]),
            "filed-vectors",
        )
        cell_sizes = _cell_sizes(indexed, len(centroids))
        num_probed = 0
        while num_probed < len(centroids):
            probe_limit = max(2 * num_probed, INITIAL_PROBE_CELLS)
            probes = vectors.withColumn(
                "cell", F.explode(_closest_cells(centroids, num_probed, probe_limit))
            )
            matches = _search_cells(
                indexed, cell_sizes, probes, num_dims, count, tile_size
            ).withColumn("is_new", F.lit(True))
            candidates = matches.unionByName(
                neighbors.drop("is_new", "neighbor_rank"), allowMissingColumns=True
            )
            neighbors = top_n_per_key(
                candidates,
                ["name"],
                [F.desc("similarity"), "neighbor"],
                count,
                "neighbor_rank",
            )
            neighbors = materialize(neighbors, "neighbors")
            num_probed = probe_limit
            num_rows, num_replaced = neighbors.agg(
                F.count("*"), F.count("is_new")
            ).first()
            if (
                num_rows == num_vectors * min(count, num_vectors - 1)
                and num_replaced < tolerance * num_rows
            ):
                break
    return neighbors.select(
        F.col("name").alias(name), "neighbor_rank", "neighbor", "similarity"
    )


def _search_cells(
    indexed: DataFrame,
    cell_sizes: np.ndarray,
    probes: DataFrame,
    num_dims: int,
    count: int,
    tile_size: int,
) -> DataFrame:
    """Return each query's top matches in every tile of the cells it probes.

    Each pair of a query tile and an index tile is cogrouped under one ``task`` key.
    """

    def count_tiles(rows_per_cell: np.ndarray) -> Column:
        counts = np.ceil(rows_per_cell / tile_size).clip(min=1).astype(np.int32)
        return F.get(F.lit(counts), "cell")

    def group_by_tile_pair(
        df: DataFrame, num_tiles: Column, num_replicas: Column, key_cols: list[str]
    ) -> GroupedData:
        return (
            df.withColumn("own", F.pmod(F.hash("name"), num_tiles))
            .withColumn("other", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
            .select(F.concat_ws("/", "cell", *key_cols), *_VECTOR_COLUMNS)
            .toDF("task", *_VECTOR_COLUMNS)
            .repartition(get_shuffle_partitions(df.sparkSession), "task")
            .groupBy("task")
        )

    def search_tile(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        return _find_top_matches(queries, candidates, num_dims, count)

    num_index_tiles = count_tiles(cell_sizes)
    num_query_tiles = count_tiles(_cell_sizes(probes, len(cell_sizes)))
    query_groups = group_by_tile_pair(
        probes, num_query_tiles, num_index_tiles, ["other", "own"]
    )
    index_groups = group_by_tile_pair(
        indexed, num_index_tiles, num_query_tiles, ["own", "other"]
    )
    return query_groups.cogroup(index_groups).applyInPandas(search_tile, _MATCH_SCHEMA)


def _fit_centroids(vectors: DataFrame, num_cells: int, num_dims: int) -> np.ndarray:
    def densify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"dense": list(to_matrix(batch, num_dims))})

    dense = vectors.mapInPandas(densify, "dense array<double>")
    kmeans = KMeans(
        k=num_cells, distanceMeasure="cosine", initMode="random", maxIter=8, seed=0
    )
    return np.array(
        kmeans.fit(
            dense.select(array_to_vector("dense").alias("features"))
        ).clusterCenters()
    )


def _closest_cells(centroids: np.ndarray, start: int, end: int) -> Column:
    """Rank cells by descending centroid similarity to each vector and return the ``[start:end]`` slice."""

    @F.pandas_udf("array<int>")
    def rank_cells(vectors: pd.DataFrame) -> pd.Series:
        similarity = to_matrix(vectors, centroids.shape[1]) @ centroids.T
        return pd.Series(
            list(np.argsort(-similarity, kind="stable").astype(np.int32)[:, start:end])
        )

    return rank_cells(F.struct("positions", "values"))


def _cell_sizes(df: DataFrame, num_cells: int) -> np.ndarray:
    counts = dict(df.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(num_cells)])


def _find_top_matches(
    queries: pd.DataFrame, candidates: pd.DataFrame, num_dims: int, count: int
) -> pd.DataFrame:
    """Select the top ``count`` candidates per query, plus one extra because self-matches are dropped."""
    similarity = to_matrix(queries, num_dims) @ to_matrix(candidates, num_dims).T
    k = min(count + 1, len(candidates))
    top_idx = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
    matches = pd.DataFrame(
        {
            "name": queries["name"].to_numpy().repeat(k),
            "neighbor": candidates["name"].to_numpy()[top_idx].ravel(),
            "similarity": np.take_along_axis(similarity, top_idx, axis=1).ravel(),
        }
    )
    return matches[matches["name"] != matches["neighbor"]]
