"""Connected components by iterative graph contraction.

Each iteration finds the local components of every batch of edges, assigns each node its lowest-ranked
candidate label, and relabels the edges. Labels are ranked by a hash that is reseeded every iteration, so
the graph shrinks by a constant factor regardless of topology and the expected number of iterations is
logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.skew import HotKeys, salted_join
from quotelake.tasks import pickle_module_by_value
from quotelake.workspace import materialize

pickle_module_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``node`` that has an edge to another node.

    ``edges`` has the string columns ``first`` and ``second``. Two nodes share a label, which is one of
    their component's nodes, if and only if a path connects them. Every iteration is materialized, so
    losing an executor only reruns that executor's tasks.
    """
    edges = materialize(_drop_self_loops(edges), "edges")
    label_mappings = []
    for seed in itertools.count():
        mapping = materialize(_contract(edges, seed), "labels")
        label_mappings.append(mapping)
        relabelled = _relabel(_relabel(edges, "first", mapping), "second", mapping)
        edges = materialize(_drop_self_loops(relabelled).distinct(), "edges")
        if edges.isEmpty():
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = _relabel(mapping, "label", labels, HotKeys.find(mapping, "label"))
    return labels


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.select("first", "second").where(F.col("first") != F.col("second"))


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels.

    With ``hot_keys``, the join is salted to spread a large component over several tasks.
    """
    lookup = labels.select(F.col("node").alias(column), F.col("label").alias("_new"))
    joined = salted_join(df, lookup, [column], hot_keys, "node", "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    ranks = {
        f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("first", "second")
    }
    candidates = edges.withColumns(ranks).mapInPandas(
        _propose_labels, "node string, label string, rank long"
    )
    return candidates.groupBy("node").agg(F.min_by("label", "rank").alias("label"))


def _propose_labels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield a candidate label per node: the lowest-ranked node of its component within the batch."""
    for edges in batches:
        endpoints = np.concatenate([edges["first"], edges["second"]])
        ranks = np.concatenate([edges["first_rank"], edges["second_rank"]])
        nodes = (
            pd.DataFrame({"node": endpoints, "rank": ranks})
            .drop_duplicates()
            .sort_values("rank")
        )
        src, dst = np.split(pd.Index(nodes["node"]).get_indexer(endpoints), 2)
        roots = nodes.iloc[find_component_roots(src, dst, len(nodes))]
        yield roots.rename(columns={"node": "label"}).assign(
            node=nodes["node"].to_numpy()
        )


def find_component_roots(src: np.ndarray, dst: np.ndarray, count: int) -> np.ndarray:
    """Return the smallest node ID in each node's component, given edges between IDs below ``count``."""
    parent = np.arange(count)
    while (parent[src] != parent[dst]).any():
        lower, higher = np.sort([parent[src], parent[dst]], axis=0)
        np.minimum.at(parent, higher, lower)
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent
