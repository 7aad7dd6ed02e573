"""Test that a merge scans rewritten data only once and balances it across tasks. All rows are synthetic."""

import pytest
from pyspark.sql import functions as F
from quotelake.plans.cleaning import clean_quotes
from quotelake.plans.indicators import curate
from quotelake.sources import stored
from quotelake.workspace import materialize_partitioned
from tests.support import get_data_file_mtimes, recorded_stages


def test_upsert_scans_table_once_and_splits_skewed_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MIN_REWRITE_TASK_BYTES", 1)
    partition_col = (
        F.when(F.col("id") < 30_000, 0).otherwise(F.col("id") % 5 + 1).cast("int")
    )
    df = spark.range(0, 40_000, 1, 1).select(
        "id", F.xxhash64("id").alias("payload"), partition_col.alias("part")
    )
    table = stored.StoredTable(spark, str(tmp_path), df.schema, ["part"])
    table.append(df)
    is_updated = F.col("id") % 101 == 0
    expected_df = df.withColumn(
        "payload", F.when(is_updated, 0).otherwise(F.col("payload"))
    )
    with recorded_stages(spark) as stages:
        table.apply(
            expected_df.limit(0),
            expected_df.filter(is_updated).localCheckpoint(),
            ["id"],
        )
    assert sorted(table.read().collect()) == sorted(expected_df.collect())
    # Allow three passes: building the updates, scanning the table and publishing the staged copy.
    assert sum(stage.inputRecords() for stage in stages) < 3.1 * 40_000
    assert len(get_data_file_mtimes(tmp_path / "part=0")) >= 6
    assert len(get_data_file_mtimes(tmp_path)) <= 8 + 6


@pytest.mark.parametrize("listed", [1, 100])
def test_upsert_preserves_null_and_duplicate_keys_in_edge_case_partitions(
    spark, tmp_path, monkeypatch, listed
):
    monkeypatch.setattr(stored, "MIN_REWRITE_TASK_BYTES", 1)
    monkeypatch.setattr(stored, "MAX_LISTED_PARTITIONS", listed)
    schema = "key int, payload string, part string"
    edge_case_partition = None if listed > 1 else "A=B"
    unchanged_rows = [
        (1, "old", "0700"),
        (None, "old", "0700"),
        (3, "old", "700"),
        (4, "old", edge_case_partition),
    ]
    replaced_rows = [
        (2, "old", "0700"),
        (2, "old", "0700"),
        (5, "old", edge_case_partition),
    ]
    upsert_rows = [
        (2, "new", "0700"),
        (2, "new", "0700"),
        (None, "new", "0700"),
        (5, "new", edge_case_partition),
        (6, "new", "A/B"),
    ]
    df = spark.createDataFrame(unchanged_rows + replaced_rows, schema)
    table = stored.StoredTable(spark, str(tmp_path), df.schema, ["part"])
    table.append(df)
    table.apply(df.limit(0), spark.createDataFrame(upsert_rows, schema), ["key"])
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
        unchanged_rows + upsert_rows, key=str
    )


def test_materialize_partitioned_avoids_sort(spark):
    df = spark.range(100).select((F.col("id") % 2).alias("kind"), "id")
    with recorded_stages(spark) as stages:
        materialized_df = materialize_partitioned(df, "numbers", "kind", kinds=2)
    assert [stage.peakExecutionMemory() for stage in stages] == [0]
    assert sorted(materialized_df.collect()) == sorted(df.collect())
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
