"""Shared operator helpers for table loading, document keys, materialization and salted joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.skew import HotKeys, salted_join
from quotelake.session import configure
from quotelake.sources.tables import table_path
from quotelake.workspace import materialize

# Text batches take several times more memory in Python, so use a smaller Arrow batch than Spark's default.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``conversations`` table with all its columns."""
    return configure_session(spark).read.parquet(table_path(data_dir, table_name))


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings and, unless the user has set one, an Arrow batch size suited to text."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return configure(spark)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared directory, clean up its shuffle files, and read it back."""
    conf = df.sparkSession.conf
    previous_setting = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)


def salted_left_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join a materialized ``left_df`` with ``right_df``, salting hot values of the first join key."""
    return salted_join(
        left_df,
        right_df,
        join_keys,
        HotKeys.find(left_df, join_keys[0]),
        salt_by,
        "left",
    )


def document_key(*extra_cols: Column) -> Column:
    """Build a key that identifies a document even if its id is null or duplicated. Sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("anonymous"),
        F.col("doc_id"),
        F.xxhash64(F.isnull("text"), "text", *extra_cols).alias("version"),
    )


def recount_characters(documents_df: DataFrame, is_changed: Column) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, for rows whose text has changed."""
    if "n_chars" not in documents_df.columns:
        return documents_df
    length = F.length("text").cast(documents_df.schema["n_chars"].dataType)
    return documents_df.withColumn(
        "n_chars", F.when(is_changed, length).otherwise(F.col("n_chars"))
    )


def rewrite_texts(
    documents_df: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator's row and text changes without letting its report add or overwrite columns."""
    mutable_cols = [
        name for name in ("text", "n_chars") if name in documents_df.columns
    ]
    passthrough = F.struct("*")
    output_row = F.col("rest")
    for name in mutable_cols:
        passthrough = passthrough.withField(name, F.lit(0))
        output_row = output_row.withField(name, F.col(name))
    result_df = operator(
        documents_df.select("doc_id", *mutable_cols, passthrough.alias("rest"))
    )
    return result_df.select(output_row.alias("row")).select("row.*")
