"""Helpers for building small inputs and comparing results."""

import os
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from quotelake.queries import sql
from quotelake.schemas import INPUT_SCHEMAS

START_TIME = datetime(2026, 3, 13, 15, tzinfo=UTC)


def timestamp_at(minutes=0.0, **timedelta_kwargs):
    return START_TIME + timedelta(minutes=minutes, **timedelta_kwargs)


def make_quote(record_id, minute=None, **overrides):
    """Build a valid raw quote, polled ``minute`` minutes after ``START_TIME`` and received a second later."""
    polled_at = timestamp_at(record_id if minute is None else minute)
    return {
        "record_id": record_id,
        "arrived_at": polled_at + timedelta(seconds=1),
        "ticker": "ABC",
        "timestamp": polled_at.isoformat(),
        "open": 10.0,
        "high": 11.0,
        "low": 9.0,
        "close": 10.0,
        "volume": 100,
        "sector": "Computing",
        "source": "demo_feed",
        "pipeline_version": "1.0.0",
    } | overrides


def make_poll(poll_id, minute=0, ticker="ABC"):
    return {
        "poll_id": poll_id,
        "watchlist_id": 1,
        "ticker": ticker,
        "polled_at": timestamp_at(minute),
    }


def make_bar(bar_id, minute=0, **overrides):
    ohlcv = {
        "open": 192.5,
        "high": 194.2,
        "low": 191.8,
        "close": 193.399994,
        "volume": 52_000,
    }
    return (
        {"bar_id": bar_id, "ticker": "ABC", "bar_time": timestamp_at(minute)}
        | ohlcv
        | overrides
    )


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from dicts using an input table's schema. Missing columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_input_parquet(path, table_name, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def values(df: DataFrame, *columns, order=None):
    """Collect columns as a sorted list of tuples, or of scalars for a single column. Timestamps are in UTC."""
    columns = columns or df.columns
    table = df.orderBy(*(order or columns)).select(*columns).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(column_values) == 1 else list(zip(*column_values))


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir``. The query may reference the shared CTEs."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = f"{data_dir}/{table_name}.parquet"
            if os.path.exists(path):
                pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.read_parquet(pattern).create_view(table_name)
        return connection.sql(sql.prepend_shared_ctes(query)).to_arrow_table()


def run_reference_query(data_dir, query_name):
    return run_sql(data_dir, sql.read_sql(query_name))


def assert_same_rows(actual, expected):
    """Assert that schemas and rows match, ignoring row order and allowing for floating-point error."""
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-10, 1e-12, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def get_physical_plan(df: DataFrame):
    return df._jdf.queryExecution().executedPlan().toString()


def get_data_file_mtimes(directory):
    """Map each data file under ``directory`` to its modification time, skipping top-level metadata directories."""
    paths = (
        path
        for path in directory.rglob("part-*")
        if not path.relative_to(directory).parts[0].startswith("_")
    )
    return {path: path.stat().st_mtime_ns for path in paths}


@contextmanager
def unreadable(*paths):
    """Temporarily zero-fill files, preserving their timestamps, so that any scan that opens one fails."""

    def overwrite_preserving_timestamps(path, content):
        file_stat = path.stat()
        path.write_bytes(content)
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    original_contents = {path: path.read_bytes() for path in paths}
    for path, content in original_contents.items():
        overwrite_preserving_timestamps(path, bytes(len(content)))
    yield
    for path, content in original_contents.items():
        overwrite_preserving_timestamps(path, content)


def count_shuffled_rows(df: DataFrame):
    """Execute the query and return the number of rows written by each shuffle."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = node.children()
        is_query_stage = node.nodeName().endswith("QueryStage")
        nodes += (
            [node.plan()]
            if is_query_stage
            else map(children.apply, range(children.size()))
        )
    return counts


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with the metrics of every stage run inside the block."""
    spark_context = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    stages = []
    spark_context.addJobTag(job_tag)
    try:
        yield stages
    finally:
        spark_context.removeJobTag(job_tag)
    spark_context.listenerBus().waitUntilEmpty()
    tracker = spark_context.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(job_tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    stages += map(spark_context.statusStore().lastStageAttempt, sorted(stage_ids))


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def _normalize_for_comparison(data):
    table = data.toArrow() if isinstance(data, DataFrame) else data
    normalized_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(
        normalized_fields, key=lambda field: pa.types.is_floating(field[1])
    )
    return table.cast(pa.schema(normalized_fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
