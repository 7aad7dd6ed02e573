"""Write each query result in full to its own directory."""

from pyspark.sql import DataFrame

from quotelake.sources import files

# File name prefixes of Spark's output files, including checksum files.
_RESULT_FILE_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")


def store_result(result_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the result at ``path``, even if ``result_df`` is empty, and read it back.

    Raises ``FileExistsError`` without modifying ``path`` if it contains anything other than result files.
    """
    spark = result_df.sparkSession
    if not all(
        name.startswith(_RESULT_FILE_PREFIXES) for name in files.list_names(spark, path)
    ):
        raise FileExistsError(f"{path} holds files that are no stored result.")
    result_df.write.mode("overwrite").parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)
