"""Connected components for skewed graphs, where one component or node may have a large share of the edges.

In each iteration, tasks contract their edges to local roots. Roots assigned to the same node are connected
in the next iteration, and all other nodes are dropped. Edges are partitioned by a randomly chosen endpoint,
so adjacent edges are co-located and even a long path shrinks by a constant factor. Range partitioning
distributes the edges of a hot node over as many tasks as needed.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import columns_to_numpy
from quotelake.llm.corpus import salted_left_join, store
from quotelake.operators.components import find_component_roots
from quotelake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

BATCHES_PER_CHUNK = 50


def assign_component_leaders(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a ``leader`` column with the minimum ``rank`` in each node's connected component.

    ``nodes_df`` must have a unique ``node`` and a ``rank``. ``edges_df`` must be materialized and hold
    ``(node, root)`` pairs. Edge direction is ignored and duplicates are allowed.
    """
    labelled_df = nodes_df.join(_label_components(edges_df), "node", "left")
    labelled_df = store(
        labelled_df.withColumn("label", F.coalesce("label", "node")), "classes"
    )
    leaders_df = labelled_df.groupBy("label").agg(F.min("rank").alias("leader"))
    return salted_left_join(labelled_df, leaders_df, ["label"], "node").drop("label")


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an edge list and the minimum node in each one's component."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    return (
        nodes,
        nodes[find_component_roots(*np.split(endpoint_indices, 2), len(nodes))],
    )


def _label_components(edges_df: DataFrame) -> DataFrame:
    iteration_labels = []
    for seed in itertools.count():
        roots_df = store(_contract(edges_df, seed), "roots")
        iteration_labels.append(roots_df.select("node", "label"))
        edges_df = roots_df.select(
            F.explode("others").alias("node"), F.col("label").alias("root")
        )
        if edges_df.isEmpty():
            break

    labels_df = iteration_labels.pop()
    for previous_df in reversed(iteration_labels):
        final_labels_df = labels_df.select(
            F.col("node").alias("label"), F.col("label").alias("final")
        )
        joined_df = salted_left_join(previous_df, final_labels_df, ["label"], "node")
        labels_df = joined_df.select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels_df


def _contract(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return each node's minimum local root and its other roots. A batch emits at most one root per node."""
    partition_key = F.least(
        F.xxhash64(F.lit(seed), "node"), F.xxhash64(F.lit(seed), "root")
    )
    sort_keys = [partition_key, F.col("node"), F.col("root")]
    partitioned_df = (
        edges_df.select("node", "root")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    roots = F.collect_set("root")
    return (
        partitioned_df.mapInArrow(_emit_local_roots, "node long, root long")
        .groupBy("node")
        .agg(
            F.min("root").alias("label"),
            F.array_remove(roots, F.min("root")).alias("others"),
        )
    )


def _emit_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(batches, BATCHES_PER_CHUNK)):
        nodes, roots = find_local_components(
            *columns_to_numpy(pa.concat_batches(chunk), "node", "root")
        )
        yield pa.record_batch({"node": nodes, "root": roots})
