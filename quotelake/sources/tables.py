"""Readers for the input tables. Each is a Parquet file or folder named after the table."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.schemas import INPUT_SCHEMAS
from quotelake.session import configure, tune_shuffle_partitions
from quotelake.sources import files


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read ``path`` with the declared schema of ``table_name`` and tune shuffle partitions to its size."""
    df = configure(spark).read.schema(INPUT_SCHEMAS[table_name]).parquet(path)
    tune_shuffle_partitions(spark, files.input_bytes(df))
    return df


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_input(spark, table_path(data_dir, table_name), table_name)
