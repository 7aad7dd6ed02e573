import pytest
from pyspark.sql import functions as F

from quotelake.sources import files
from quotelake.sources.stored import StoredTable

# Synthetic partition values that need escaping or other special handling in a path.
SPECIAL_PARTITION_VALUES = [
    "0700",
    "A/B %",
    "^C=D",
    "a:b, #'\"*?\\{}[]+",
    "\u00c4\u6771",
    "..",
    None,
]


def create_special_values_df(spark):
    return spark.createDataFrame(
        [(name, i) for name in SPECIAL_PARTITION_VALUES for i in range(3)],
        "name string, at int",
    )


def test_small_file_write_matches_spark_partition_layout_without_crc_files(
    spark, tmp_path
):
    df = create_special_values_df(spark)
    partition_dirs = []
    for small_files in (False, True):
        table_path = tmp_path / str(small_files)
        table = StoredTable(
            spark, str(table_path), df.schema, ["name"], ["at"], small_files=small_files
        )
        table.append(df)
        assert (
            table.read().count() == df.count() and table.read().exceptAll(df).isEmpty()
        )
        assert sorted(files.input_files(table.read())) == sorted(
            table.read().inputFiles()
        )
        partition_dirs.append({path.name for path in table_path.glob("name=*")})
    assert partition_dirs[0] == partition_dirs[1] and len(partition_dirs[0]) == len(
        SPECIAL_PARTITION_VALUES
    )
    assert not list(table_path.rglob("*.crc"))


def test_failed_small_file_write_commits_no_rows(spark, tmp_path):
    df = spark.range(0, 8, 1, 8).withColumn("share", 1 / (F.col("id") - 7))
    table = StoredTable(spark, str(tmp_path), df.schema, ["id"], small_files=True)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(df)
    assert table.is_empty()
