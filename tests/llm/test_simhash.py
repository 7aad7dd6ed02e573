import itertools
import random

import numpy as np
import pyarrow.parquet as pq
import xxhash

from quotelake.llm import queries
from quotelake.llm.corpus import store
from quotelake.llm.simhash import (
    find_hamming_links,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    find_components,
    create_documents_df,
    sort_rows,
    min_non_null_id,
    make_edge_case_documents,
    generate_prose,
    collect_sorted_rows,
    split_into_words,
)


def simhash(text):
    words = split_into_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints):
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 3
    ]


def brute_force_clusters(rows):
    fingerprints = [simhash(text) for _, text in rows]
    cluster_ids = [
        min_non_null_id(rows[i][0] for i in component)
        for component in find_components(
            len(rows), find_near_duplicate_pairs(fingerprints)
        )
    ]
    return [
        (row[0], fingerprint, cluster_id)
        for row, fingerprint, cluster_id in zip(rows, fingerprints, cluster_ids)
    ]


def test_simhash_query_matches_brute_force(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.01/documents.parquet")
    expected = brute_force_clusters(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    assert any(doc_id != cluster_id for doc_id, _, cluster_id in expected)
    assert collect_sorted_rows(
        queries.simhash_duplicates(spark, f"{data_root}/sf0.01")
    ) == sort_rows(
        (doc_id, f"{fingerprint:016x}", cluster_id, doc_id == cluster_id)
        for doc_id, fingerprint, cluster_id in expected
    )


def test_assigns_fingerprints_and_clusters_to_edge_case_rows(spark):
    rows = [
        *make_edge_case_documents(),
        (20, "ONE"),
        (21, generate_prose(80, 10).upper()),
        (None, generate_prose(80, 30)),
    ]
    actual = collect_sorted_rows(
        cluster_near_duplicates(create_documents_df(spark, rows, clashing=True)).drop(
            "kept"
        )
    )
    assert sort_rows(
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in actual
    ) == sort_rows(brute_force_clusters(rows))


def test_splitting_oversized_buckets_preserves_connected_components(spark, tiny_pieces):
    rng = random.Random(2)
    base_fingerprint = rng.getrandbits(64) - 2**63
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(26), rng.randint(3, 7)))
        for _ in range(400)
    ]
    fingerprints = sorted(
        {base_fingerprint ^ mask for mask in flip_masks}
        | {base_fingerprint ^ flip_masks[0] ^ -(2**63)}
    )
    fingerprints_df = store(
        spark.createDataFrame(
            [(fingerprint,) for fingerprint in fingerprints], "node long"
        ),
        "prints",
    )
    links = [
        map(fingerprints.index, link)
        for link in find_hamming_links(fingerprints_df, 3, bucket_rows=40).collect()
    ]
    expected = find_components(
        len(fingerprints), find_near_duplicate_pairs(fingerprints)
    )
    assert 10 < len(set(map(min, expected))) < len(fingerprints) - 50
    assert find_components(len(fingerprints), links) == expected


def test_deduplication_keeps_exactly_one_row_per_cluster(spark, tiny_pieces):
    duplicates = [
        (doc_id, generate_prose(90, 1)) for doc_id in (None, *range(100, 300), 100)
    ]
    rows = [
        *duplicates,
        (1, None),
        (2, ""),
        (None, "No id"),
        (None, "No id"),
        (3, "Twice"),
        (3, "Other text"),
    ]
    input_df = create_documents_df(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    expected = [
        duplicates[1],
        (1, None),
        (None, "No id"),
        (3, "Twice"),
        (3, "Other text"),
    ]
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        create_documents_df(spark, expected, clashing=True)
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []
