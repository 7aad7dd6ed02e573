"""Spark session settings."""

import math
import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Required for correct results: calendar columns use UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

PREFERRED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Windows, parsing and partitioned writes cost far more than their shuffle size suggests.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Quotes expand to about 10x their shuffle size in window and sort tasks.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m",
    # The JVM's case mappings have an ASCII fast path and no tables to load.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Unlike INT96, this type has row-group statistics, which enables data skipping for time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Merge sessions locally before the shuffle sends a high-volume ticker's quotes to a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric requires a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Default shuffle partition sizing for clusters. Spark's own default would underutilize a large cluster.
PARTITIONS_PER_CORE = 4
MIN_PARTITIONS = 200

# Input bytes per initial shuffle partition. Compressed input expands about 10x during a sort.
INPUT_BYTES_PER_PARTITION = 8 * 1024 * 1024
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_TUNED_PARTITIONS_SETTING = "spark.quotelake.fittedPartitions"

# Opening a raw file takes about as long as decompressing and parsing this many bytes. Spark defaults to 4 MB.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_RAW_FILE_OPEN_COST = "32k"

SINGLE_MACHINE_SETTINGS = {
    # Listing up to this many local directories on the driver is faster than scheduling listing tasks.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
    # Without Hadoop's native library, the default manager spawns a process for every rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Applied to local-mode sessions started by this package. Hadoop spawns a process for each local file it
# creates, so skip checksum sidecar files and use the cheapest process launch mechanism.
LOCAL_LAUNCH_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m "
        "-Djdk.lang.Process.launchMechanism=VFORK"
    ),
}


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings, plus any preferred settings the user has not already set."""
    defaults, num_cores = (
        dict(PREFERRED_SETTINGS),
        spark.sparkContext.defaultParallelism,
    )
    # By default, partition discovery launches one task per directory.
    defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
        2 * num_cores
    )
    if is_single_machine(spark):
        defaults |= SINGLE_MACHINE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(num_cores)
        }
    else:
        defaults["spark.sql.shuffle.partitions"] = str(
            max(PARTITIONS_PER_CORE * num_cores, MIN_PARTITIONS)
        )
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (missing_settings | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def packing_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost so scans pack more small files per task, unless it is already set."""
    if spark.conf.get(_OPEN_COST_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_COST_SETTING, _RAW_FILE_OPEN_COST)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_COST_SETTING)


def build_session(
    app_name: str = "quotelake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )
    if master:
        builder = builder.master(master)
        if master.startswith("local") and sys.platform == "linux":
            builder = builder.config(map=LOCAL_LAUNCH_SETTINGS)
    return configure(builder.config(map=dict(settings or {})).getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the session's initial shuffle partition count with the input size to keep task size bounded.

    AQE coalesces small partitions, but never splits those of a window or a sort. The count is only ever
    increased, and a user-configured initial partition count is preserved.
    """
    target_partitions = math.ceil(input_bytes / INPUT_BYTES_PER_PARTITION)
    can_tune = spark.conf.get(_INITIAL_PARTITIONS_SETTING, None) in (
        None,
        spark.conf.get(_TUNED_PARTITIONS_SETTING, None),
    )
    if can_tune and target_partitions > get_shuffle_partitions(spark):
        for setting in (_INITIAL_PARTITIONS_SETTING, _TUNED_PARTITIONS_SETTING):
            spark.conf.set(setting, str(target_partitions))
