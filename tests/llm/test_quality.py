import itertools
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotelake.llm import queries
from quotelake.llm.corpus import store
from quotelake.llm.outliers import chi_square_quantile, add_robust_distances
from quotelake.llm.quality import STATISTICS, assess_quality, drop_low_quality
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_prose,
    collect_sorted_rows,
    split_into_words,
)

BASE_COLUMNS = ("doc_id", *STATISTICS[:5], "base_failed")


def brute_force(doc_id, text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def generate_tabular_text(seed):
    """Generate synthetic low-quality text made of pipe-delimited words."""
    return " | ".join(split_into_words(generate_prose(100, seed)))


def test_query_matches_brute_force_and_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    assessments_df = store(queries.quality_assessments(spark, data_dir), "verdicts")
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    assert collect_sorted_rows(assessments_df, *BASE_COLUMNS) == sort_rows(
        map(brute_force, table["doc_id"], table["text"])
    )
    assert assessments_df.filter("base_failed AND kept").isEmpty()
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    labelled_df = assessments_df.filter("NOT base_failed").join(labels_df, "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[0] < 0.02 and pass_rates[1] > 0.995


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_documents(),
        (20, "a b c\na b c\n\n \na b c \nx\r\nx\n#<é>"),
        (21, "a b c"),
        (22, "a b c"),
    ]
    assessments_df = assess_quality(create_documents_df(spark, rows, clashing=True))
    assert collect_sorted_rows(assessments_df, *BASE_COLUMNS) == sort_rows(
        itertools.starmap(brute_force, rows)
    )


def test_per_source_baseline_is_robust_to_duplicates_and_outliers(spark, tiny_pieces):
    inliers = [
        (seed, generate_prose(60 + 9 * seed, seed), "en", None) for seed in range(90)
    ]
    inliers += [(None, generate_prose(70, 99), "en", None)] * 60
    inliers += [(seed, generate_tabular_text(seed), None, "en") for seed in range(30)]
    outliers = [
        (seed, generate_tabular_text(seed), "en", None) for seed in range(30)
    ] + [(7, generate_prose(90, 7), None, "en")]
    outliers += [
        (50 + seed, generate_prose(90, seed).upper(), "en", None) for seed in range(20)
    ] + [(80, None)]
    outliers += [(100 + i, generate_tabular_text(0), "en", None) for i in range(300)]
    filtered_df = drop_low_quality(
        create_documents_df(spark, outliers + inliers, clashing=True)
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        create_documents_df(spark, inliers, clashing=True)
    )


def test_robust_distances_detect_outlier_cluster_that_violates_correlation(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 3000)
    points = np.vstack([inliers, rng.normal([1.5, -1.5], 0.2, (1000, 2))])
    points_df = spark.createDataFrame(
        [("one", i, *point) for i, point in enumerate(points.tolist())],
        "group string, number long, x double, y double",
    )
    results = []
    for stored_df in (
        store(points_df, "points"),
        store(points_df.repartition(3), "points"),
    ):
        distances_df = add_robust_distances(
            stored_df, [F.col("x"), F.col("y")], [0.02] * 2, "number", "number"
        )
        results.append([row.distance for row in sorted(distances_df.collect())])
    expected = np.sum(points @ np.linalg.inv(covariance) * points, axis=1)
    assert results[0] == results[1]
    np.testing.assert_allclose(
        np.sqrt(results[0]), np.sqrt(expected), rtol=0.05, atol=0.1
    )


@pytest.mark.parametrize(
    ("degrees", "wanted"), [(1, 5.0239), (2, 7.3778), (5, 12.8325), (6, 14.4494)]
)
def test_chi_square_quantiles(degrees, wanted):
    assert chi_square_quantile(0.975, degrees) == pytest.approx(wanted, abs=1e-4)


@pytest.mark.parametrize(
    "rows", [[], [(1, "Too short")]], ids=["no rows", "nothing to fit"]
)
def test_returns_no_rows_for_empty_or_too_short_input(spark, rows):
    assert drop_low_quality(create_documents_df(spark, rows)).collect() == []
