"""Near-duplicate vector detection by cosine similarity, using an inverted multi-index.

Each distinct vector is indexed under its nearest cell and probes enough nearby cells to reach the target
recall. Inverted lists are packed into equal-sized tiles. A task holds one tile in memory, streams the queries
against it and verifies each candidate in double precision. It emits counts and a spanning forest, not pairs.

Exact duplicates are searched only once. Vectors within half the threshold angle of a dense center form a
clique: by the triangle inequality they are all neighbors, so they are counted without being compared. Any
other long list is split across tiles, and a tile with many queries is replicated across tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise, product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import (
    run_start_mask,
    columns_to_numpy,
    sizes_to_offsets,
    run_offsets,
    expand_ranges,
    to_lists,
)
from quotelake.llm.components import assign_component_leaders, find_local_components
from quotelake.llm.corpus import salted_left_join, store
from quotelake.llm.multi_index import MultiIndex, l2_normalize
from quotelake.session import get_shuffle_partitions
from quotelake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

BLOCK_ROWS = 1024
ROWS_PER_CELL = 16
MIN_TILE_ROWS, MAX_TILE_VALUES = 64, 1 << 21

# The first PROBE_ROWS sample rows are used to calibrate the search depth and detect dense regions. A region
# is dense if it contains at least DENSE_ROWS of them, which bounds the number of cliques.
PROBE_ROWS, DENSE_ROWS = 2048, 8

_LINKS_SCHEMA = "node long, links long, root long"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for finding pairs with cosine similarity of at least ``threshold`` at ``target_recall``.

    Codebooks of at most ``max_codewords`` are fitted on about ``sample_rows`` distinct vectors. Recall
    is measured by brute-force search for ``recall_queries`` of the sampled vectors.
    """

    threshold: float = 0.9
    target_recall: float = 0.95
    max_codewords: int = 1024
    sample_rows: int = 16_384
    recall_queries: int = 512


def find_near_duplicate_vectors(
    embeddings_df: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``measured_recall`` for each input row.

    ``n_links`` counts the row's near-duplicates, ``component_id`` is the minimum id in its connected
    component, and ``kept`` is true if that is the row's own id. ``measured_recall`` is the fraction of the
    recall queries' true neighbors found in the cells they probe, or null if they have no neighbors. The
    search itself finds a pair if either vector probes the other's cell.

    Null, empty and zero vectors, and those with null or non-finite elements, match nothing. Vectors of
    different dimensions never match: each dimension gets its own index, and the lowest recall is reported.
    Rows with null or duplicate ids are processed normally; a component with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    keyed_df = _add_dedup_keys(embeddings_df)
    distinct_df = _distinct_vectors(keyed_df)
    vector_size = F.size("vector")
    all_links_df = embeddings_df.sparkSession.createDataFrame([], _LINKS_SCHEMA).limit(
        0
    )
    recalls = []
    for dimension, count in (
        distinct_df.groupBy(vector_size).count().filter("count > 1").collect()
    ):
        links_df, recall = _search_neighbors(
            distinct_df.filter(vector_size == dimension), count, settings
        )
        all_links_df = all_links_df.union(links_df)
        recalls.append(recall)
    recall = min((recall for recall in recalls if recall is not None), default=None)

    totals_df = all_links_df.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    nodes_df = distinct_df.join(totals_df, "node", "left").select(
        "node", "rank", "digest", "check", n_links
    )
    components_df = assign_component_leaders(
        nodes_df, all_links_df.filter(F.col("node") != F.col("root"))
    )
    row_keys_df = store(
        keyed_df.drop("vector").withColumn("row", F.monotonically_increasing_id()),
        "rows",
    )
    component_id = F.coalesce("leader.vec_id", "vec_id")
    return salted_left_join(
        row_keys_df, components_df, ["digest", "check"], "row"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("measured_recall"),
    )


def _add_dedup_keys(embeddings_df: DataFrame) -> DataFrame:
    """Return each row's ``vector`` (null if invalid) and two hashes that identify exact duplicates."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    return embeddings_df.select(
        "vec_id",
        F.when(is_valid, F.col("embedding")).alias("vector"),
        F.xxhash64("embedding").alias("digest"),
        F.when(is_valid, F.xxhash64(F.size("embedding"), "embedding")).alias("check"),
    )


def _distinct_vectors(keyed_df: DataFrame) -> DataFrame:
    """Deduplicate the valid vectors and materialize them with a ``copies`` count and a ``node`` id."""
    distinct_df = (
        keyed_df.filter(F.isnotnull("vector"))
        .groupBy("digest", "check", "vector")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(F.isnull("vec_id"), "vec_id")).alias("rank"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    return store(distinct_df, "vectors")


@dataclass(frozen=True)
class _TileLayout:
    """Maps inverted lists to tiles and tasks. There is one list per cell and clique (0 means no clique).

    List ``i`` is split across ``pieces[i]`` tiles starting at ``first_tile[i]``. Tile ``t`` is replicated
    to the tasks in ``range(first_task[t], first_task[t + 1])``, and its queries are divided among them.
    """

    cell: np.ndarray
    clique: np.ndarray
    first_tile: np.ndarray
    pieces: np.ndarray
    first_task: np.ndarray

    @classmethod
    def plan(cls, indexed_df: DataFrame, tile_rows: int, depth: int) -> Self:
        """Plan the layout. Collects one row per cell and clique to the driver, bounded by the settings."""
        counts = (
            indexed_df.select("clique", F.posexplode("cells").alias("step", "cell"))
            .groupBy("cell", "clique")
            .agg(
                F.count_if(F.col("step") == 0).alias("members"),
                F.count("*").alias("visits"),
            )
            .toArrow()
            .sort_by([("cell", "ascending"), ("clique", "ascending")])
        )
        cell, clique, list_sizes, probe_counts = columns_to_numpy(
            counts, *counts.column_names
        )
        probe_counts = (
            np.bincount(cell, probe_counts)[cell] - (clique > 0) * probe_counts
        )
        cell, clique, list_sizes, probe_counts = (
            column[list_sizes > 0]
            for column in (cell, clique, list_sizes, probe_counts)
        )
        tile_counts = -(-list_sizes // tile_rows)
        starts_tile = run_start_mask(np.cumsum(list_sizes) // tile_rows, tile_counts)
        first_tile = np.cumsum(starts_tile * tile_counts) - tile_counts
        list_id, tile = expand_ranges(first_tile, tile_counts)
        task_counts = (
            np.bincount(tile, probe_counts[list_id]) // (2 * tile_rows * depth) + 1
        )
        return cls(
            cell,
            clique,
            first_tile,
            tile_counts,
            sizes_to_offsets(task_counts.astype(np.int64)),
        )


def _search_neighbors(
    vectors: DataFrame, count: int, settings: SearchSettings
) -> tuple[DataFrame, float | None]:
    """Return materialized rows of ``node``, partial ``links`` count and ``root``, plus the measured recall."""
    sample_hash = F.pmod("digest", F.lit(1 << 40))
    sample = vectors.filter(
        sample_hash < settings.sample_rows / count * (1 << 40)
    ).select("vector", "check")
    sample = _unit_vectors(
        sample.toArrow().sort_by("check").combine_chunks().to_batches()[0]
    )
    codeword_count = min(
        math.isqrt(count // ROWS_PER_CELL) + 1, settings.max_codewords, len(sample)
    )
    index = MultiIndex.fit(sample, codeword_count)

    calibration_sample = sample[:PROBE_ROWS]
    depth = index.depth_for(
        calibration_sample, settings.threshold, settings.target_recall
    )
    recall_at_depth = partial(
        _measure_recall,
        vectors,
        sample[: settings.recall_queries],
        index,
        settings.threshold,
    )
    while (
        recall := recall_at_depth(depth)
    ) is not None and recall < settings.target_recall:
        depth = min(2 * depth, index.cell_count)

    half_angle_cos = math.sqrt((1 + settings.threshold) / 2) + 1e-9
    assign_cells = partial(
        _assign_cells,
        index=index,
        depth=depth,
        spots=_find_dense_centers(calibration_sample, half_angle_cos),
        near=half_angle_cos,
    )
    base_schema = f"node long, copies long, vector {vectors.schema['vector'].dataType.simpleString()}"
    indexed_schema = f"{base_schema}, clique long, cells array<int>"
    routed_schema = f"{base_schema}, task long, visiting boolean, cells array<int>, lists array<int>"
    indexed_df = store(
        vectors.select("node", "copies", "vector").mapInArrow(
            assign_cells, indexed_schema
        ),
        "indexed",
    )

    num_partitions = get_shuffle_partitions(vectors.sparkSession)
    tile_rows = max(
        min(count // num_partitions, MAX_TILE_VALUES // max(sample.shape[1], depth)),
        MIN_TILE_ROWS,
    )
    route = partial(
        _route_to_tasks, layout=_TileLayout.plan(indexed_df, tile_rows, depth)
    )
    verified_df = (
        indexed_df.mapInArrow(route, routed_schema)
        .repartitionById(num_partitions, (F.col("task") % num_partitions).cast("int"))
        .sortWithinPartitions("task", "visiting")
        .mapInArrow(
            partial(_verify_candidates, threshold=settings.threshold), _LINKS_SCHEMA
        )
    )
    members_df = indexed_df.filter(F.col("clique") > 0)
    cliques_df = members_df.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    neighbor_count = (F.col("size") - F.col("copies")).alias("links")
    clique_links_df = members_df.join(F.broadcast(cliques_df), "clique").select(
        "node", neighbor_count, "root"
    )
    return store(verified_df.union(clique_links_df), "links"), recall


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return l2_normalize(_to_matrix(batch["vector"]))


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + BLOCK_ROWS]
        for batch in batches
        for start in range(0, len(batch), BLOCK_ROWS)
    )


def _measure_recall(
    vectors: DataFrame,
    queries: np.ndarray,
    index: MultiIndex,
    threshold: float,
    depth: int,
) -> float | None:
    """Return the fraction of the queries' true neighbors, found by brute force, that lie in probed cells."""
    probe_keys = (
        index.nearest_cells(queries, depth)
        + index.cell_count * np.arange(len(queries))[:, None]
    )

    def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(_unit_vectors, _split_into_blocks(batches)):
            query_idx, row = np.nonzero(queries @ block.T >= threshold - 1e-12)
            is_hit = np.isin(
                query_idx * index.cell_count + index.nearest_cells(block, 1)[row, 0],
                probe_keys,
            )
            yield pa.record_batch({"links": [len(is_hit)], "met": [int(is_hit.sum())]})

    totals = (
        vectors.select("vector")
        .mapInArrow(count_hits, "links long, met long")
        .groupBy()
        .sum()
        .first()
    )
    # Exclude each query's self-match.
    neighbor_count, hit_count = (total - len(queries) for total in totals)
    return hit_count / neighbor_count if neighbor_count else None


def _find_dense_centers(sample: np.ndarray, near: float) -> np.ndarray:
    adjacency, centers = sample @ sample.T >= near, []
    while (degrees := adjacency.sum(axis=1)).max() >= DENSE_ROWS:
        neighbor_mask = adjacency[degrees.argmax()].copy()
        centers.append(sample[neighbor_mask].mean(axis=0))
        adjacency[:, neighbor_mask] = False
    return l2_normalize(np.reshape(centers, (len(centers), sample.shape[1])))


def _assign_cells(
    batches: Iterator[pa.RecordBatch],
    index: MultiIndex,
    depth: int,
    spots: np.ndarray,
    near: float,
) -> Iterator[pa.RecordBatch]:
    """Add each vector's clique and the cells it probes, starting with its own cell."""
    for block in _split_into_blocks(batches):
        vectors = _unit_vectors(block)
        clique = np.column_stack([np.full(len(block), near), vectors @ spots.T]).argmax(
            axis=1
        )
        cells = to_lists(
            index.nearest_cells(vectors, depth).ravel(),
            np.arange(len(block) + 1) * depth,
        )
        yield block.append_column("clique", pa.array(clique)).append_column(
            "cells", cells
        )


def _route_to_tasks(
    batches: Iterator[pa.RecordBatch], layout: _TileLayout
) -> Iterator[pa.RecordBatch]:
    """Route each vector as a member to every task of its tile, and as a query to one task per probed tile."""
    task_counts = np.diff(layout.first_task)
    for block in _split_into_blocks(batches):
        node, clique = columns_to_numpy(block, "node", "clique")
        cells = _to_matrix(block["cells"])
        starts, ends = (
            np.searchsorted(layout.cell, cells.ravel(), side)
            for side in ("left", "right")
        )
        probe_idx, list_id = expand_ranges(starts, ends - starts)
        row, probe_rank = np.divmod(probe_idx, cells.shape[1])
        same_clique = layout.clique[list_id] == clique[row]

        assigned_list = list_id[same_clique & (probe_rank == 0)]
        tile = layout.first_tile[assigned_list] + node % layout.pieces[assigned_list]
        member_idx, task = expand_ranges(layout.first_task[tile], task_counts[tile])
        lists = to_lists(assigned_list[member_idx], np.arange(len(member_idx) + 1))
        yield _build_routed_batch(
            block, member_idx, task, False, block["cells"].take(member_idx), lists
        )

        needs_probe = ~same_clique | (clique[row] == 0)
        range_idx, tile = expand_ranges(
            layout.first_tile[list_id[needs_probe]], layout.pieces[list_id[needs_probe]]
        )
        row = row[needs_probe][range_idx]
        list_id = list_id[needs_probe][range_idx]
        task = layout.first_task[tile] + node[row] % task_counts[tile]
        order = np.lexsort([task, row])
        offsets = run_offsets(row[order], task[order])
        query_idx = row[order[offsets[:-1]]]
        task = task[order[offsets[:-1]]]
        query_cell = to_lists(cells[query_idx, 0], np.arange(len(query_idx) + 1))
        yield _build_routed_batch(
            block, query_idx, task, True, query_cell, to_lists(list_id[order], offsets)
        )


def _build_routed_batch(
    block: pa.RecordBatch,
    row_indices: np.ndarray,
    task: np.ndarray,
    is_query: bool,
    cells: pa.Array,
    lists: pa.Array,
) -> pa.RecordBatch:
    vector_cols = {
        name: block[name].take(row_indices) for name in ("node", "copies", "vector")
    }
    routing_cols = {
        "task": task,
        "visiting": np.full(len(row_indices), is_query),
        "cells": cells,
        "lists": lists,
    }
    return pa.record_batch(vector_cols | routing_cols)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Buffer each task's tile members, which must arrive first, then stream its queries against them."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            run_offsets(*columns_to_numpy(batch, "task", "visiting"))
        )
    )
    grouped_runs = groupby(
        runs, lambda run: (run["task"][0].as_py(), run["visiting"][0].as_py())
    )
    for (_, is_query), group in grouped_runs:
        if not is_query:
            tile = _Tile(pa.concat_batches(list(group)))
            continue
        for queries in group:
            if link_batches := list(tile.links_of(queries, threshold)):
                yield pa.concat_batches(link_batches)


class _Tile:
    """The indexed vectors (members) that one task holds in memory, sorted by inverted list."""

    def __init__(self, members: pa.RecordBatch):
        members = members.take(np.argsort(_to_matrix(members["lists"])[:, 0]))
        self._lists = _to_matrix(members["lists"])[:, 0]
        self._vectors = _unit_vectors(members)
        self._node, self._copies = columns_to_numpy(members, "node", "copies")
        self._visits = np.sort(
            np.arange(len(members))[:, None] << 32 | _to_matrix(members["cells"]),
            axis=None,
        )

    def links_of(
        self, queries: pa.RecordBatch, threshold: float
    ) -> Iterator[pa.RecordBatch]:
        """Yield link counts and local component roots for matching query-member pairs.

        Every match counts for the query. It also counts for the member, unless the member probes the
        query's cell, in which case it would be double-counted.
        """
        node, copies = columns_to_numpy(queries, "node", "copies")
        query_cell = _to_matrix(queries["cells"])[:, 0]
        for query_idx, member_idx in self._close_pairs(queries, threshold):
            is_distinct = node[query_idx] != self._node[member_idx]
            if not is_distinct.any():
                continue
            query_idx = query_idx[is_distinct]
            member_idx = member_idx[is_distinct]
            reverse_key = member_idx << 32 | query_cell[query_idx]
            is_mutual = (
                self._visits.take(
                    np.searchsorted(self._visits, reverse_key), mode="clip"
                )
                == reverse_key
            )
            endpoints = node[query_idx], self._node[member_idx]
            nodes, roots = find_local_components(*endpoints)
            weights = np.concatenate(
                [self._copies[member_idx], copies[query_idx] * ~is_mutual]
            )
            link_counts = np.bincount(
                np.searchsorted(nodes, np.concatenate(endpoints)), weights
            ).astype(np.int64)
            yield pa.record_batch({"node": nodes, "links": link_counts, "root": roots})

    def _close_pairs(
        self, queries: pa.RecordBatch, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        vectors = _unit_vectors(queries)
        list_ids = queries["lists"].flatten().to_numpy()
        query_idx = np.repeat(np.arange(len(queries)), queries["lists"].value_lengths())
        order = np.argsort(list_ids)
        query_idx = query_idx[order]
        list_ids = list_ids[order]
        for start, end in pairwise(run_offsets(list_ids)):
            low, high = np.searchsorted(
                self._lists, [list_ids[start], list_ids[start] + 1]
            )
            for query_start, member_start in product(
                range(start, end, BLOCK_ROWS), range(low, high, BLOCK_ROWS)
            ):
                query_rows = query_idx[query_start : min(query_start + BLOCK_ROWS, end)]
                similarities = (
                    vectors[query_rows]
                    @ self._vectors[
                        member_start : min(member_start + BLOCK_ROWS, high)
                    ].T
                )
                row, column = np.nonzero(similarities >= threshold)
                yield query_rows[row], member_start + column
