"""Partitioned Parquet tables with append, overwrite and upsert support."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.session import (
    INPUT_BYTES_PER_PARTITION,
    packing_small_files,
    get_shuffle_partitions,
)
from quotelake.sources import files
from quotelake.sources.results import store_result
from quotelake.sources.small_files import append_files
from quotelake.workspace import materialize, scratch, staging_folder

# Number of buckets for a new table keyed by ticker. The count is persisted with the table.
TICKER_BUCKETS_SETTING = "spark.quotelake.tickerBuckets"
DEFAULT_TICKER_BUCKETS = 16

# Maximum number of partitions in a pruning filter. Above this, the filter lists their parent folders.
MAX_LISTED_PARTITIONS = 5_000

# Minimum size of a rewrite task, since each task writes its own output files.
MIN_REWRITE_TASK_BYTES = 1024 * 1024

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class StoredTable:
    """A single-writer, Snappy-compressed Parquet table. Each file is sorted by ``order``.

    Set ``small_files`` for tables with a very large number of mostly small partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitions: Sequence[str]
    order: Sequence[str] = ()
    small_files: bool = False

    def is_empty(self) -> bool:
        prefix = f"{self.partitions[0]}="
        return not any(
            name.startswith(prefix) for name in files.list_names(self.spark, self.path)
        )

    def read(self) -> DataFrame:
        """Read the table, which is empty before the first write. The schema keeps ``ticker=0700`` a string."""
        if self.is_empty():
            return self._nothing()
        return self._read(self.path)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions present in ``df``, using partition pruning."""
        existing_df = self.read()
        if self.is_empty():
            return existing_df
        partitions_df = df.select(*self.partitions).distinct()
        for depth in range(len(self.partitions), 0, -1):
            prefix = F.concat_ws("/", *self.partitions[:depth])
            prefixes = (
                partitions_df.select(prefix)
                .distinct()
                .limit(MAX_LISTED_PARTITIONS + 1)
                .collect()
            )
            if len(prefixes) <= MAX_LISTED_PARTITIONS:
                existing_df = existing_df.filter(
                    prefix.isin([name for (name,) in prefixes])
                )
                if depth == len(self.partitions):
                    return existing_df
                break
        return existing_df.join(
            partitions_df, list(self.partitions), "left_semi"
        ).select(*self.schema.names)

    def ticker_bucket(self) -> Column:
        """Return the hash bucket for a table keyed only by ticker. The bucket count is fixed on first use."""
        metadata_path = f"{self.path}/_buckets"
        if not (num_buckets := files.read_text_file(self.spark, metadata_path)):
            num_buckets = str(DEFAULT_TICKER_BUCKETS)
            num_buckets = (
                self.spark.conf.get(TICKER_BUCKETS_SETTING, num_buckets)
                if self.is_empty()
                else num_buckets
            )
            files.write_text_file(self.spark, metadata_path, num_buckets)
        return F.pmod(F.hash("ticker"), F.lit(int(num_buckets)))

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to reduce the file count. Large partitions are split."""
        return df.select(*self.schema.names).hint("rebalance", *self.partitions)

    def append(self, df: DataFrame) -> None:
        if self.small_files and files.is_local(self.spark, self.path):
            append_files(self._sorted(df), self.path, self.partitions)
        else:
            self._writer(df).mode("append").parquet(self.path)

    def append_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append only the rows whose ``key`` is not in the table yet, making the write idempotent."""
        self.append(
            self.clustered(df.join(self.read_partitions_of(df), list(key), "left_anti"))
        )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave all others untouched."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def replace(self, df: DataFrame, **scope: int) -> None:
        """Overwrite the whole table with ``df``, or only the partitions matching ``scope``.

        Existing partitions that receive no rows are truncated.
        """
        self.recover()
        if self.small_files and self.is_empty():
            self.append(df)
            return
        scope_dirs = {f"{name}={value}" for name, value in scope.items()}
        depth = len(self.partitions) + 1
        existing_files = files.input_files(self.read())
        scoped_files = {
            file
            for file in existing_files
            if scope_dirs.issubset(file.split("/")[-depth:])
        }
        self.overwrite_partitions(df)
        stale_files = scoped_files and scoped_files.intersection(
            files.input_files(self.read())
        )
        for partition in {unquote(file).rpartition("/")[0] for file in stale_files}:
            store_result(self._nothing().drop(*self.partitions), partition)

    def merge(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows with a unique ``key``, rewriting only partitions in which an existing row changes."""
        self.recover()
        if self.is_empty():
            self.append(self.clustered(df))
            return
        row_struct = F.struct(*self.schema.names)
        with scratch(self.spark):
            df = materialize(df, "merged")
            existing_df = self.read_partitions_of(df).select(
                *key, row_struct.alias("_old")
            )
            joined_df = df.join(existing_df, list(key), "left")
            changes_df = materialize(
                joined_df.filter(~row_struct.eqNullSafe(F.col("_old"))), "changes"
            )
            self.apply(
                changes_df.filter(F.isnull("_old")),
                changes_df.filter(F.isnotnull("_old")),
                key,
            )

    def apply(
        self, inserts_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
    ) -> None:
        """Rewrite the partitions in ``updates_df`` and append ``inserts_df``. Both should be materialized."""
        if not updates_df.isEmpty():
            self.upsert(updates_df, key, only_updates=True)
        if not inserts_df.isEmpty():
            self.append(self.clustered(inserts_df))

    def upsert(
        self, df: DataFrame, key: Sequence[str], only_updates: bool = False
    ) -> None:
        """Insert ``df``, replacing existing rows with the same ``key``. Keys must not change partition.

        ``df`` is read several times, so it should be materialized or cheap to compute. A single range
        shuffle co-locates new rows with those they replace and clusters each partition for the write.
        Sampling the range boundaries costs an extra scan of both inputs. With ``only_updates``, no
        partition grows, so the boundaries are derived from existing file sizes instead.
        """
        self.recover()
        sizes = self._sizes_of(df) if only_updates else None
        affected_df = self.spark.createDataFrame(sizes).coalesce(1) if sizes else df
        existing_df = self.read_partitions_of(affected_df)
        new_df = df.select(*self.schema.names)
        union_df = existing_df.withColumn("_is_new", F.lit(False)).union(
            new_df.withColumn("_is_new", F.lit(True))
        )
        key_cols = list(dict.fromkeys([*self.partitions, *key]))
        if sizes:
            shuffled_df = self._dealt_by_size(union_df, sizes, key)
            key_window = Window.partitionBy(*key_cols, "_task")
        else:
            shuffled_df = union_df.repartitionByRange(*key_cols)
            key_window = Window.partitionBy(*key_cols)
        # As in a join, a key containing a null never matches.
        is_replacement = reduce(and_, map(F.isnotnull, key), F.col("_is_new"))
        flagged_df = shuffled_df.withColumn(
            "_is_replaced", F.bool_or(is_replacement).over(key_window)
        )
        self._rewrite(
            flagged_df.filter(F.col("_is_new") | ~F.col("_is_replaced")).select(
                *self.schema.names
            )
        )

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Overwrite partitions with rows derived from this same table.

        A failure during the partition swap would destroy the only copy of the data. The new contents are
        therefore staged inside the table folder first, so that any later process can ``recover``.
        """
        self._rewrite(self.clustered(df))

    def recover(self) -> None:
        """Complete an interrupted rewrite. Jobs call this before reading or writing the table."""
        staging_path = files.read_text_file(self.spark, self._pending)
        if staging_path:
            self.overwrite_partitions(self._read(f"{self.path}/{staging_path}"))
            files.write_text_file(self.spark, self._pending, "")

    def _sizes_of(self, df: DataFrame) -> pa.Table | None:
        """Return the stored size (``_bytes``) of each partition in ``df``, using only a file listing.

        Return None if the table is empty or ``df`` spans more than ``MAX_LISTED_PARTITIONS`` partitions.
        """
        if self.is_empty():
            return None
        schema = StructType(
            [
                *StructType.fromDDL(_BINARY_FILE_SCHEMA),
                *(self.schema[n] for n in self.partitions),
            ]
        )
        files_df = self.spark.read.load(self.path, "binaryFile", schema).select(
            *self.partitions, "length"
        )
        sizes_df = (
            df.select(*self.partitions, F.lit(True).alias("_is_wanted"))
            .unionByName(files_df, allowMissingColumns=True)
            .groupBy(*self.partitions)
            .agg(
                F.bool_or("_is_wanted").alias("_is_wanted"),
                F.sum("length").alias("_bytes"),
            )
            .filter("_is_wanted")
            .select(*self.partitions, F.greatest("_bytes", F.lit(1)).alias("_bytes"))
        )
        with packing_small_files(self.spark):
            sizes = (
                sizes_df.orderBy(*self.partitions)
                .limit(MAX_LISTED_PARTITIONS + 1)
                .toArrow()
            )
        return sizes if len(sizes) <= MAX_LISTED_PARTITIONS else None

    def _dealt_by_size(
        self, df: DataFrame, sizes: pa.Table, key: Sequence[str]
    ) -> DataFrame:
        """Repartition by cumulative partition size, assigning each ``_task`` an equal byte range.

        The key hash sets a row's offset within its partition, so large partitions span several tasks.
        """
        total_bytes = pc.sum(sizes["_bytes"]).as_py()
        num_tasks = min(
            get_shuffle_partitions(self.spark),
            math.ceil(total_bytes / MIN_REWRITE_TASK_BYTES),
        )
        num_tasks = max(num_tasks, math.ceil(total_bytes / INPUT_BYTES_PER_PARTITION))
        ranges_df = self.spark.createDataFrame(
            sizes.append_column("_end", pc.cumulative_sum(sizes["_bytes"]))
        )
        byte_offset = (
            F.col("_end") - F.col("_bytes") + F.pmod(F.xxhash64(*key), F.col("_bytes"))
        )
        return (
            df.join(F.broadcast(ranges_df), list(self.partitions), "left")
            .select(
                *df.columns,
                (byte_offset / total_bytes * num_tasks).cast("int").alias("_task"),
            )
            .repartitionById(num_tasks, "_task")
        )

    def _rewrite(self, clustered_df: DataFrame) -> None:
        if self.is_empty():
            self.overwrite_partitions(clustered_df)
            return
        with staging_folder(self.spark, f"{self.path}/_staging") as staging_path:
            clustered_df.write.parquet(staging_path)
            files.write_text_file(
                self.spark, self._pending, staging_path.removeprefix(f"{self.path}/")
            )
            self.recover()

    @property
    def _pending(self) -> str:
        return f"{self.path}/_pending_rewrite"

    def _nothing(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _read(self, folder: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(folder)
            .select(*self.schema.names)
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).sortWithinPartitions(
            *self.partitions, *self.order
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            self._sorted(df)
            .write.partitionBy(*self.partitions)
            .option("compression", "snappy")
        )
