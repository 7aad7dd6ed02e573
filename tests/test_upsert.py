from pyspark.sql import DataFrameWriter

from quotelake.session import configure
from quotelake.sources.stored import StoredTable

SCHEMA = "key int, payload string, part int"


def test_upsert_shuffles_existing_rows_once(spark, tmp_path, monkeypatch):
    spark = configure(spark.newSession())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    unchanged_rows = [(1, "old", 0), (None, "old", 0), (3, "old", 1)]
    replaced_rows = [(2, "old", 0)] * 2
    new_rows = [(2, "new", 0), (2, "new", 0), (None, "new", 0), (4, "new", 2)]
    existing_df = spark.createDataFrame(unchanged_rows + replaced_rows, SCHEMA)
    table = StoredTable(spark, str(tmp_path), existing_df.schema, ["part"])
    table.append(existing_df)
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    table.upsert(spark.createDataFrame(new_rows, SCHEMA), ["key"])
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
        unchanged_rows + new_rows, key=str
    )
    assert "".join(plans).count("Exchange") == 1
