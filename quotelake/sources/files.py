"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterable, Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a local or mounted disk."""
    return qualify_path(spark, path).startswith("file:")


def input_files(df: DataFrame) -> list[str]:
    """Return the same list as ``df.inputFiles()``, without a JVM round trip per file."""
    joined_paths = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        " ", df._jdf.inputFiles()
    )
    return joined_paths.split(" ") if joined_paths else []


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def input_bytes(scan_df: DataFrame) -> int:
    """Return the total size of a scan's input files from its plan statistics."""
    return int(str(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move data files from ``source`` to ``target``, preserving relative paths and never overwriting.

    A directory missing from ``target`` is moved in a single rename. Rerun to resume an interrupted move.
    """
    make_folder(spark, target)
    existing_names = set(list_names(spark, target))
    for name in list_names(spark, source):
        if name.startswith(("_", ".")):
            continue
        file_system, source_path = resolve_hadoop_path(spark, f"{source}/{name}")
        if name not in existing_names:
            if not file_system.rename(
                source_path, resolve_hadoop_path(spark, f"{target}/{name}")[1]
            ):
                raise OSError(f"{source}/{name} could not be moved to {target}.")
        elif file_system.getFileStatus(source_path).isDirectory():
            move_contents(spark, f"{source}/{name}", f"{target}/{name}")


def list_hidden_files(
    spark: SparkSession, directory: str, exclude: re.Pattern
) -> Iterator[tuple[str, int]]:
    """Yield the path and modification time of each hidden file under a directory.

    Spark's readers skip these files because their name or a parent's starts with ``_`` or ``.``. Files and
    directories whose name matches ``exclude`` are omitted. Each directory level is searched with one glob.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)

    def walk(statuses: Iterable[JavaObject]) -> Iterator[tuple[str, int]]:
        for status in statuses:
            if exclude.fullmatch(status.getPath().getName()):
                continue
            if status.isDirectory():
                yield from walk(file_system.listStatus(status.getPath()))
            else:
                yield status.getPath().toString(), status.getModificationTime()

    def glob(pattern: str) -> Sequence[JavaObject]:
        return (
            file_system.globStatus(spark._jvm.org.apache.hadoop.fs.Path(pattern)) or []
        )

    level_pattern = re.sub(
        r"[*?\[\]{}\\]", r"\\\g<0>", file_system.makeQualified(hadoop_path).toString()
    )
    while len(glob(level_pattern)):
        yield from walk(glob(f"{level_pattern}/[_.]*"))
        level_pattern += "/[^_.]*"


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
