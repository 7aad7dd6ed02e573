"""Test each distributed operator against a brute-force reference implementation."""

import itertools
import math
import random
import statistics
from datetime import timedelta

import numpy as np
import pytest
from quotelake.operators.components import connected_components
from quotelake.operators.correlation import (
    correlate_within_groups,
    build_correlation_edges,
)
from quotelake.operators.neighbors import nearest_neighbors
from quotelake.operators.ranks import (
    median_of,
    middle_ranks,
    percentile_rank,
    value_at_rank,
    compute_value_ranks,
)
from quotelake.operators.skew import HotKeys
from quotelake.operators.timeline import Timeline
from quotelake.operators.trailing import compute_trailing_statistics
from tests.support import timestamp_at, values

SPARSE_VECTOR_SCHEMA = "positions array<int>, values array<double>"


def test_exact_quantiles_with_ties_negatives_and_nulls(spark):
    rng = random.Random(3)
    groups = {
        "wide": [rng.uniform(-1e9, 1e9) for _ in range(100)],
        "narrow": [1000 + rng.random() / 10 for _ in range(201)],
        "tied": [0.0] * 50 + [1.0] * 50,
        "single": [-4.0],
    }
    rows = [(name, value) for name, group in groups.items() for value in [*group, None]]
    ranks_df = compute_value_ranks(
        spark.createDataFrame(rows, "name string, x double"),
        ["name"],
        "x",
        near=[*middle_ranks(), percentile_rank(95)],
    )
    quantiles_df = ranks_df.groupBy("name").agg(
        median_of("x").alias("median"),
        value_at_rank("x", percentile_rank(95)).alias("p95"),
    )
    assert values(quantiles_df) == [
        (
            name,
            statistics.median(group),
            sorted(group)[math.ceil(len(group) * 95 / 100) - 1],
        )
        for name, group in sorted(groups.items())
    ]


@pytest.mark.parametrize(
    "piece_rows", [2, 25, None], ids=["tiny slices", "large slices", "unsliced"]
)
def test_trailing_windows_exclude_lower_bound(spark, piece_rows):
    rng = random.Random(4)
    span = timedelta(hours=3)
    times = {timestamp_at(minute) for minute in rng.sample(range(0, 1500, 5), 120)}
    times |= {
        timestamp_at(0),
        timestamp_at(180),
        timestamp_at(180, microseconds=-1),
        timestamp_at(180, microseconds=1),
        timestamp_at(9000),
    }
    rows = [
        ("a", time, 1e6 + rng.randrange(5) / 100, rng.randrange(100))
        for time in sorted(times)
    ]
    rows += [("flat", timestamp_at(minute), 0.1, 1) for minute in range(0, 400, 20)]
    series_df = spark.createDataFrame(
        rows, "key string, time timestamp, price double, size long"
    )
    hot_keys = HotKeys(
        "key", piece_rows, {"a": len(times), "flat": 20} if piece_rows else {}
    )
    stats_df = compute_trailing_statistics(
        Timeline.of(series_df, hot_keys, "time", overlap=1), "price", "size", span
    )
    for (key, time, *_), actual in zip(rows, values(stats_df), strict=True):
        prices, sizes = zip(
            *[row[2:] for row in rows if row[0] == key and time - span < row[1] <= time]
        )
        stddev = (
            pytest.approx(statistics.stdev(prices), abs=1e-9)
            if len(prices) > 1
            else None
        )
        mean = pytest.approx(statistics.mean(prices), rel=1e-14)
        assert actual == (
            key,
            time,
            len(prices),
            mean,
            min(prices),
            max(prices),
            stddev,
            sum(sizes),
        )


@pytest.mark.parametrize("tile_size", [3, 256])
def test_correlations_within_groups(spark, tile_size):
    rng = random.Random(5)
    series = {
        f"s{i:02}": {
            day: rng.gauss(0, 1) for day in rng.sample(range(20000, 20030), 20)
        }
        for i in range(12)
    }
    series["flat"] = dict.fromkeys(range(20000, 20030), 0.1)
    groups = [list(series), ["s00", "s01", "s02"], ["s03"]]
    rows = [
        (group_id, name, list(series[name]), list(series[name].values()))
        for group_id, group in enumerate(groups)
        for name in group
    ]
    expected = []
    for a, b in itertools.combinations(sorted(series), 2):
        common_days = series[a].keys() & series[b].keys()
        if len(common_days) >= 13:
            x, y = ([series[name][day] for day in common_days] for name in (a, b))
            correlation = (
                None if a == "flat" else pytest.approx(statistics.correlation(x, y))
            )
            expected.append(
                (
                    a,
                    b,
                    sum(a in g and b in g for g in groups),
                    len(common_days),
                    correlation,
                )
            )
    vectors_df = spark.createDataFrame(
        rows, f"list long, name string, {SPARSE_VECTOR_SCHEMA}"
    )
    assert (
        values(
            correlate_within_groups(vectors_df, "list", "name", 13, tile_size=tile_size)
        )
        == expected
    )


@pytest.mark.parametrize("tile_size", [40, 256])
def test_correlated_series_are_connected_without_emitting_all_pairs(spark, tile_size):
    rng = np.random.default_rng(15)
    patterns = dict(zip("abc", rng.normal(size=(3, 50))))
    rows = [
        (
            0,
            f"{cluster}{i}",
            list(range(50)),
            (patterns[cluster] + rng.normal(size=50) / 10).tolist(),
        )
        for cluster, size in {"a": 100, "b": 20, "c": 1}.items()
        for i in range(size)
    ]
    vectors_df = spark.createDataFrame(
        [*rows, (1, *rows[0][1:])], f"list long, name string, {SPARSE_VECTOR_SCHEMA}"
    )
    edges_df = build_correlation_edges(vectors_df, "list", "name", 20, 0.8, tile_size)
    labels = values(connected_components(edges_df))
    assert edges_df.count() <= 4 * len(rows)
    assert len(labels) == 120 and len({label for _, label in labels}) == 2
    assert all(node[0] == label[0] for node, label in labels)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(300)]
    star = [("s", f"s{i}") for i in range(100)]
    edges_df = spark.createDataFrame(
        [*chain, *star, ("p1", "p2"), ("p2", "p1"), ("loop", "loop")],
        "first string, second string",
    )
    labels = values(connected_components(edges_df.repartition(8)))
    assert len(labels) == 301 + 101 + 2
    assert len({label for _, label in labels}) == 3
    assert all(node[0] == label[0] for node, label in labels)


def test_graph_without_edges_has_no_components(spark):
    assert connected_components(
        spark.createDataFrame([], "first string, second string")
    ).isEmpty()


def compute_neighbors_and_similarity(spark, matrix, **options):
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    num_dims = matrix.shape[1]
    rows = [
        (str(i), list(range(num_dims)), row.tolist()) for i, row in enumerate(matrix)
    ]
    vectors_df = spark.createDataFrame(rows, f"id string, {SPARSE_VECTOR_SCHEMA}")
    similarity = matrix @ matrix.T
    np.fill_diagonal(similarity, -np.inf)
    return (
        values(nearest_neighbors(vectors_df, "id", num_dims, 5, **options)),
        similarity,
    )


@pytest.mark.parametrize("clusters", [0, 12], ids=["noise", "clustered"])
def test_approximate_nearest_neighbors_meet_recall_target(spark, clusters):
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(900, 24))
    if clusters:
        matrix += (
            1.5 * rng.normal(size=(clusters, 24))[rng.integers(clusters, size=900)]
        )
        matrix[:300] = matrix[0]
    neighbors, similarity = compute_neighbors_and_similarity(
        spark, matrix, tile_size=100
    )
    top_k_cutoffs = np.sort(similarity)[:, -5]
    assert (
        len({(query_id, neighbor_id) for query_id, _, neighbor_id, _ in neighbors})
        == 900 * 5
    )
    assert all(
        score == pytest.approx(similarity[int(a), int(b)])
        for a, _, b, score in neighbors
    )
    assert (
        np.mean(
            [
                score >= top_k_cutoffs[int(query_id)] - 1e-9
                for query_id, _, _, score in neighbors
            ]
        )
        >= 0.93
    )


def test_nearest_neighbors_returns_all_other_vectors_when_fewer_than_k(spark):
    neighbors, similarity = compute_neighbors_and_similarity(
        spark, np.random.default_rng(7).normal(size=(3, 4))
    )
    assert [int(neighbor_id) for _, _, neighbor_id, _ in neighbors] == np.argsort(
        -similarity
    )[:, :2].ravel().tolist()
