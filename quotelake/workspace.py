"""Intermediate data in the folder that all executors share, named by ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quotelake.session import is_single_machine
from quotelake.sources import files

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)

_OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared folder. Required on a cluster; defaults to a temporary folder on a single machine."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="quotelake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return _unique_path(
        f"{get_shared_root(spark)}/quotelake/{spark.sparkContext.applicationId}", label
    )


@contextmanager
def staging_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a staging path under ``parent`` or the shared folder. Deleted on success, else kept for recovery."""
    folder = (
        _unique_path(parent, "staging") if parent else new_shared_path(spark, "staging")
    )
    yield folder
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block when it succeeds. Returned DataFrames must not depend on it."""
    with staging_folder(spark) as folder:
        token = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back, so it is computed only once.

    The copy survives executor loss, truncates the lineage, and has a known size, so Spark can decide
    whether to broadcast it. It is deleted at the end of the enclosing ``scratch`` block. Outside such
    a block, a returned DataFrame may still need it, so it is kept until the application exits.
    """
    spark = df.sparkSession
    parent = _scratch_folder.get()
    folder = _unique_path(parent, label) if parent else new_shared_path(spark, label)
    df.write.parquet(folder)
    if not parent:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_partitioned(
    df: DataFrame, label: str, partition_col: str, kinds: int
) -> DataFrame:
    """Like ``materialize``, but partitioned by a low-cardinality column with ``kinds`` distinct values.

    Filters on ``partition_col`` then benefit from partition pruning.
    """
    spark = df.sparkSession
    parent = _scratch_folder.get()
    folder = _unique_path(parent, label) if parent else new_shared_path(spark, label)
    original_max_writers = spark.conf.get(_OPEN_WRITERS_SETTING)
    # A task that reaches this limit falls back to sorting its rows by partition.
    spark.conf.set(_OPEN_WRITERS_SETTING, kinds + 1)
    try:
        df.write.partitionBy(partition_col).parquet(folder)
    finally:
        spark.conf.set(_OPEN_WRITERS_SETTING, original_max_writers)
    if not parent:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(folder).select(*df.columns)


def _unique_path(parent: str, label: str) -> str:
    return f"{parent}/{label}-{uuid.uuid4().hex[:12]}"
