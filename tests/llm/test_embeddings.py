import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from quotelake.llm import queries
from quotelake.llm.embeddings import SearchSettings, find_near_duplicate_vectors
from quotelake.llm.multi_index import MultiIndex, l2_normalize
from tests.llm.support import (
    find_components,
    sort_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def rotate_vectors(rng, vectors, cosines):
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def run_similarity_search(spark, vectors, **settings):
    """Run the near-duplicate search and return its output columns and the ground-truth adjacency matrix."""
    vectors = vectors.astype(np.float32)
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result = (
        find_near_duplicate_vectors(vectors_df, SearchSettings(**settings))
        .toArrow()
        .sort_by("vec_id")
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    return {name: result[name].to_numpy() for name in result.column_names}, adjacency


def test_nearest_cells_are_ordered_by_distance():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(300, 9)))
    index = MultiIndex.fit(vectors, 7)
    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    expected = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort()
    for count in (1, 5, 49):
        assert (index.nearest_cells(vectors, count) == expected[:, :count]).all()


def test_finds_pairs_just_above_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [vectors, 7 * rotate_vectors(rng, vectors, rng.uniform(0.89, 0.91, 2000))]
    )
    result, adjacency = run_similarity_search(spark, vectors)
    link_counts = result["n_links"]
    assert (
        link_counts <= adjacency.sum(axis=1)
    ).all() and link_counts.sum() >= 0.95 * adjacency.sum()
    assert (link_counts[:2000] == link_counts[2000:]).all() and result[
        "measured_recall"
    ].min() >= 0.95
    assert (
        result["component_id"][2000:]
        == np.arange(2000) + 2000 * (1 - link_counts[2000:])
    ).all()
    assert (result["kept"] == (result["component_id"] == result["vec_id"])).all()


@pytest.mark.parametrize("closest", [0.999, 0.955], ids=["tight", "loose"])
def test_link_counts_are_exact_for_dense_cluster(spark, tiny_pieces, closest):
    rng = np.random.default_rng(2)
    background = l2_normalize(rng.normal(size=(900, 32)))
    cluster = rotate_vectors(
        rng, background[[0] * 700], rng.uniform(0.92, closest, 700)
    )
    result, adjacency = run_similarity_search(
        spark,
        np.vstack([background, cluster, cluster[:50], background[[1] * 200]]),
        target_recall=1.0,
    )
    assert (result["n_links"] == adjacency.sum(axis=1)).all()
    assert result["component_id"].tolist() == list(
        map(min, find_components(len(adjacency), np.argwhere(adjacency)))
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [3e38, 3e38]),
        (19, [1e-44, 1e-44]),
    ]
    valid_rows += [(20, [-1.0, -1.0]), (None, [1.0, -1.0]), (30, [2.0]), (31, [3.0])]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame([*enumerate(invalid_vectors), *valid_rows], VECTOR_SCHEMA)
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 20, None]
    ]
    expected += [(vec_id, 3, 19, vec_id == 19) for vec_id in (20, 20, None, 19)]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(vectors_df).drop("measured_recall")
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "vectors", [[], [None], [[2.0]]], ids=["no rows", "no vector", "one number"]
)
def test_handles_input_without_candidate_pairs(spark, vectors):
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(list(enumerate(vectors)), VECTOR_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [(0, 0, 0, True, None)] * len(vectors)


def test_query_matches_brute_force(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet").sort_by("vec_id")
    vectors = l2_normalize(np.array(table["embedding"].to_pylist()))
    result = (
        queries.embedding_duplicates(spark, f"{data_root}/sf0.1")
        .toArrow()
        .sort_by("vec_id")
    )
    assert (
        result["n_links"].to_pylist()
        == ((vectors @ vectors.T >= 0.9).sum(axis=1) - 1).tolist()
    )
