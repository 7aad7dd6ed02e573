import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quotelake.llm import queries
from quotelake.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    collect_sorted_rows,
)


def record_size_bytes(text):
    return len((text or "").encode()) + 16


def shard_sizes(assignments):
    """Return total bytes per shard from (shard, slot, size) tuples, asserting that slots are contiguous."""
    slots_by_shard = defaultdict(list)
    sizes = defaultdict(int)
    for shard, slot, size in sorted(assignments):
        slots_by_shard[shard].append(slot)
        sizes[shard] += size
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return sizes


def assert_balanced(assignments, num_shards):
    sizes = shard_sizes(assignments)
    mean = sum(sizes.values()) / num_shards
    tolerance = max(0.01 * mean, *(size for _, _, size in assignments))
    assert list(sizes) == list(range(num_shards))
    assert all(abs(size - mean) <= tolerance for size in sizes.values())


def test_query_assigns_all_documents_to_balanced_shards(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.1/documents.parquet").to_pydict()
    actual = queries.balanced_shards(spark, f"{data_root}/sf0.1").collect()
    assert sort_rows((*row[:4], row.grown_shard) for row in actual) == sort_rows(
        (doc_id, record_size_bytes(text), zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in zip(table["doc_id"], table["text"])
    )
    assert_balanced([(row.shard, row.slot, row.size) for row in actual], 40)


def test_splits_large_groups_and_colocates_small_groups(spark):
    rng = random.Random(4)
    rows = [
        (2 * pair_idx + i, f"{pair_idx}" + "x" * (pair_idx % 90))
        for pair_idx in range(3000)
        for i in range(2)
    ]
    rows += [(10_000 + i, "A third of all rows" * 3) for i in range(4000)] + [
        (None, None)
    ] * 4000
    results = []
    for _ in range(2):
        rng.shuffle(rows)
        results.append(
            collect_sorted_rows(
                assign_shards(create_documents_df(spark, rows), 12),
                "shard",
                "slot",
                "text",
                "doc_id",
            )
        )
    assert results[0] == results[1]
    assert_balanced(
        [(shard, slot, record_size_bytes(text)) for shard, slot, text, _ in results[0]],
        12,
    )
    assert (
        len(
            {
                (text, shard)
                for shard, _, text, _ in results[0]
                if text and text[0].isdigit()
            }
        )
        == 3000
    )


def test_heavily_duplicated_row_does_not_skew_partitions(spark, tiny_pieces):
    rows = [(doc_id, f"{doc_id:08}") for doc_id in range(4000)] + [
        (None, "the same")
    ] * 4000
    assignments = collect_sorted_rows(
        assign_shards(create_documents_df(spark, rows), 5),
        "shard",
        "slot",
        F.spark_partition_id(),
    )
    assert_balanced([(shard, slot, 24) for shard, slot, _ in assignments], 5)
    assert (
        max(Counter(partition_id for _, _, partition_id in assignments).values())
        < len(rows) / 5
    )


def test_preserves_edge_case_columns_and_uses_all_shards_despite_oversized_row(
    spark, tmp_path
):
    input_df = create_documents_df(spark, make_edge_case_documents(), clashing=True)
    write_shards(
        assign_shards(input_df.selectExpr("*", "'old' AS slot"), 5),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df.drop("shard", "slot")) == collect_sorted_rows(
        input_df
    )
    assert (
        len(shard_sizes((row.shard, row.slot, 0) for row in written_df.collect())) == 5
    )


def test_fewer_rows_than_shards(spark):
    assert (
        assign_shards(create_documents_df(spark, []), 4)
        .select("shard", "slot")
        .collect()
        == []
    )
    assignments = assign_shards(
        create_documents_df(spark, [(1, "a"), (2, "b" * 500)]), 4
    ).collect()
    assert len({row.shard for row in assignments} & {0, 1, 2, 3}) == 2 and {
        row.slot for row in assignments
    } == {0}
