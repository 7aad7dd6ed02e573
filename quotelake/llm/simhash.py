"""Near-duplicate detection using SimHash with pigeonhole blocking.

Each fingerprint is split into more blocks than the maximum Hamming distance, so near-duplicates match
exactly on several blocks. Fingerprints are bucketed by every such combination of blocks, and candidate
pairs within a bucket are verified by Hamming distance
(Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", WWW 2007).

Exact duplicates share a fingerprint, which is processed once. Oversized buckets are split recursively on
their remaining bits, so no match is missed and comparisons stay bounded by the bucket size.
"""

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.arrays import (
    apply_in_slices,
    columns_to_numpy,
    expand_ranges,
    to_buffers,
    rebatch_by_group,
)
from quotelake.llm.components import assign_component_leaders, find_local_components
from quotelake.llm.corpus import document_key, salted_left_join, store
from quotelake.llm.words import Words
from quotelake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

HASH_SEED = 42

# Number of blocks a near-duplicate pair must match on. Three of six give 32-bit bucket keys, which keeps
# chance collisions low even with billions of fingerprints.
SHARED_BLOCKS = 3

_SIGNED_BITS = [*(1 << bit for bit in range(63)), -(1 << 63)]
_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words is joined with spaces and
    hashed with XXH64. An output bit is 1 if it is set in more than half of the hashes. A text with fewer
    words forms a single shingle. Null or blank text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            partial(_compute_fingerprints, shingle_words=shingle_words), texts
        )

    return simhash(text)


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the lowest id in
    the connected component, and is null only if all of its ids are null. ``kept`` flags the document with
    that id. Ties between equal or null ids are broken by text hash, and duplicate rows get the same flag.
    Texts are never truncated, and null or blank texts share one cluster. Other columns are ignored, and
    empty input gives empty output. ``bucket_rows`` affects only how the work is partitioned.
    """
    clusters_df = _assign_clusters(documents, shingle_words, max_distance, bucket_rows)
    return clusters_df.select(
        "key.doc_id",
        F.col("node").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
        (F.col("key") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 256,
) -> DataFrame:
    """Return exactly one ``kept`` row per cluster from ``cluster_near_duplicates``, with all its columns."""
    clusters_df = _assign_clusters(documents, shingle_words, max_distance, bucket_rows)
    leaders_df = (
        clusters_df.filter(F.col("key") == F.col("leader")).select("key").distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        documents.select(document_key().alias("key"), F.struct("*").alias("row"))
        .withColumn("repeat", row_number)
        .filter(F.col("repeat") == 1)
        .join(store(leaders_df, "leaders"), "key", "left_semi")
        .select("row.*")
    )


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as all pairs within
    ``max_distance``. The input must be materialized, with distinct fingerprints in ``node``.
    """
    masks = _refine_masks(0, max_distance, SHARED_BLOCKS)
    entries_df = fingerprints.select(
        "node", F.explode(F.lit(np.array(masks))).alias("mask")
    )
    bucket = F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask")))
    # Up to 2**max_distance fingerprints can match on all but max_distance bits, leaving no block to split on.
    size_limit = max(bucket_rows, 2**max_distance)
    candidate_dfs = []
    while True:
        entries_df = entries_df.withColumn("bucket", bucket)
        oversized_df = store(
            entries_df.groupBy("bucket").count().filter(F.col("count") > size_limit),
            "crowded",
        )
        if oversized_df.isEmpty():
            candidate_dfs.append(entries_df.select("bucket", "node"))
            break
        flagged_df = salted_left_join(entries_df, oversized_df, ["bucket"], "node")
        candidate_dfs.append(
            flagged_df.filter(F.isnull("count")).select("bucket", "node")
        )
        mask_pairs = [
            (mask, refined)
            for mask in masks
            for refined in _refine_masks(mask, max_distance, 1)
        ]
        masks = sorted({refined for _, refined in mask_pairs})
        masks_df = entries_df.sparkSession.createDataFrame(
            pa.table(list(zip(*mask_pairs)), ["mask", "finer"])
        )
        split_df = flagged_df.filter(F.isnotnull("count")).join(
            F.broadcast(masks_df), "mask"
        )
        entries_df = store(
            split_df.select("node", F.col("finer").alias("mask")).distinct(), "split"
        )

    bucketed_df = (
        reduce(DataFrame.union, candidate_dfs)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return bucketed_df.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "node long, root long"
    )


def _assign_clusters(
    documents: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    hashed_df = documents.select(
        document_key().alias("key"),
        fingerprint("text", shingle_words).alias("node"),
        F.monotonically_increasing_id().alias("row"),
    )
    hashed_df = store(hashed_df, "fingerprints")
    nodes = store(hashed_df.groupBy("node").agg(F.min("key").alias("rank")), "distinct")
    edges = store(find_hamming_links(nodes, max_distance, bucket_rows), "links")
    return salted_left_join(
        hashed_df,
        assign_component_leaders(nodes, edges).select("node", "leader"),
        ["node"],
        "row",
    )


def _refine_masks(mask: int, max_distance: int, shared_blocks: int) -> list[int]:
    """Split the unmasked bits into blocks and extend ``mask`` by each combination of ``shared_blocks``."""
    free_bits = [bit for bit in _SIGNED_BITS if not mask & bit]
    num_blocks = max_distance + shared_blocks
    blocks = [sum(free_bits[index::num_blocks]) for index in range(num_blocks)]
    return [
        mask + sum(combination)
        for combination in itertools.combinations(blocks, shared_blocks)
    ]


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join sorted rows on bucket and reduce the pairs within ``max_distance`` to star graphs."""
    for batch in rebatch_by_group(batches, "bucket"):
        buckets, fingerprints = columns_to_numpy(batch, "bucket", "node")
        indices = np.arange(len(batch))
        src_nodes = []
        dst_nodes = []
        for offset in itertools.count(1):
            indices = indices[indices + offset < len(batch)]
            indices = indices[buckets[indices] == buckets[indices + offset]]
            distance = np.bitwise_count(
                (fingerprints[indices] ^ fingerprints[indices + offset]).view(np.uint64)
            )
            matches = indices[distance <= max_distance]
            src_nodes.append(fingerprints[matches])
            dst_nodes.append(fingerprints[matches + offset])
            if not len(indices):
                break
        nodes, roots = find_local_components(
            np.concatenate(src_nodes), np.concatenate(dst_nodes)
        )
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    data, offsets = to_buffers(pc.binary_join_element_wise(words.strings, empty, space))

    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices, starts = expand_ranges(words.first[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, words.first[text_indices + 1])
    spans = map(slice, memoryview(offsets[starts]), memoryview(offsets[ends] - 1))
    shingles = map(data.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)),
        "<u8",
        len(starts),
    )

    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
