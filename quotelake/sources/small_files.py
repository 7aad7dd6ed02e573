"""Append rows to a table with many small partitions on a local or mounted disk.

Without its native library, Hadoop spawns a process for every local file, checksum and directory it creates,
which takes far longer than writing a few rows. Tasks therefore write the files with Arrow, in Spark's layout.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from quotelake.sources import files
from quotelake.sources.direct import DirectFolder, resolve_direct_folder
from quotelake.tasks import pickle_module_by_value
from quotelake.workspace import staging_folder

pickle_module_by_value(__name__)

# Spark and Hive conventions for encoding partition values in directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Below this row count, dictionary encoding and statistics cost more than they save.
_SMALL_FILE_ROWS = 256

_MOVE_SCHEMA = "source string, target string"


def append_files(df: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Append ``df`` to the table as Snappy Parquet. Rows must be sorted by ``partitions`` within each task.

    Files are written to a staging directory. Spark writes a manifest of the files from successful tasks, and
    only those are committed, so failed or retried tasks leave no partial or duplicate rows in the table.
    """
    spark = df.sparkSession
    files.make_folder(spark, path)
    root = resolve_direct_folder(spark, path)
    with staging_folder(spark, f"{path}/_staging") as staging_dir:
        write = partial(
            _write_staged_files,
            root=root,
            staged=staging_dir.removeprefix(f"{path}/"),
            partitions=partitions,
        )
        df.mapInArrow(write, _MOVE_SCHEMA).write.parquet(f"{staging_dir}/moves")
        manifest_df = spark.read.schema(_MOVE_SCHEMA).parquet(f"{staging_dir}/moves")
        manifest_df.mapInArrow(
            partial(_commit_staged_files, root=root), _MOVE_SCHEMA
        ).count()


def _write_staged_files(
    batches: Iterator[pa.RecordBatch],
    root: DirectFolder,
    staged: str,
    partitions: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    file_system = root.connect()
    attempt_id = uuid.uuid4().hex
    manifest = []
    file_system.create_dir(root.path_of(f"{staged}/{attempt_id}"))
    for partition_dir, chunks in groupby(
        _split_by_partition(batches, partitions), itemgetter(0)
    ):
        file_name, (_, first_chunk) = (
            f"part-{len(manifest):05}-{attempt_id}.snappy.parquet",
            next(chunks),
        )
        manifest.append(
            {
                "source": f"{staged}/{attempt_id}/{file_name}",
                "target": f"{partition_dir}/{file_name}",
            }
        )
        is_large = len(first_chunk) >= _SMALL_FILE_ROWS
        with pq.ParquetWriter(
            root.path_of(manifest[-1]["source"]),
            first_chunk.schema,
            file_system,
            compression="snappy",
            use_dictionary=is_large,
            write_statistics=is_large,
            store_schema=False,
        ) as writer:
            writer.write(first_chunk)
            for _, chunk in chunks:
                writer.write(chunk)
    if manifest:
        yield pa.RecordBatch.from_pylist(manifest)


def _split_by_partition(
    batches: Iterator[pa.RecordBatch], partitions: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield ``(partition_dir, chunk)`` for each run of rows in the same partition, dropping partition columns."""
    for batch in batches:
        run_ends = {
            end
            for name in partitions
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        data_batch = batch.drop_columns(list(partitions))
        for start, end in pairwise([0, *sorted(run_ends)]):
            path_segments = (
                f"{name}={_escape_partition_value(batch[name][start].as_py())}"
                for name in partitions
            )
            yield "/".join(path_segments), data_batch[start:end]


def _escape_partition_value(value: object) -> str:
    if value in (None, ""):
        return _HIVE_DEFAULT_PARTITION
    return _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", str(value))


def _commit_staged_files(
    batches: Iterator[pa.RecordBatch], root: DirectFolder
) -> Iterator[pa.RecordBatch]:
    file_system = root.connect()
    for batch in batches:
        for entry in batch.to_pylist():
            target_path = root.path_of(entry["target"])
            if not file_system.get_file_info(target_path).is_file:
                file_system.create_dir(target_path.rpartition("/")[0])
                file_system.move(root.path_of(entry["source"]), target_path)
        yield batch
