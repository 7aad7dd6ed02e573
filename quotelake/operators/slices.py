"""Split the history of each hot key into overlapping time slices of similar size.

Slice boundaries come from a sample of the hot keys' timestamps. Every sampled timestamp exists in the
data, so a slice that extends ``overlap`` sampled timestamps into its neighbours contains at least that
many of their rows. Sampling only affects how balanced the slices are, never whether the overlap suffices.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.times import to_micros
from quotelake.operators.skew import HotKeys

SLICE_COLUMN = "_slice"
BORROWED_COLUMN = "_borrowed"

# Samples approximately the given fraction of the rows to be sliced.
Sampler = Callable[[float], DataFrame]

_SAMPLE_PER_SLICE = 1024
_SLICES_PER_TASK = 256
_BOUNDARY_COLUMNS = ("_start", "_lead_in", "_lead_out")


@dataclass(frozen=True)
class Slices:
    """Time slice boundaries for the hot keys.

    ``cuts`` has one row per boundary: the key, the ``_start`` of the later slice, the ``_lead_in`` where
    that slice's overlap begins, and the ``_lead_out`` where the earlier slice's overlap ends. There are
    at most a few boundaries per shuffle partition, regardless of data size. ``is_crowded`` is true if a
    slice remains oversized because it has too few distinct timestamps to be split.
    """

    hot: HotKeys
    time: str
    cuts: pa.Table | None = None
    is_crowded: bool = False

    @classmethod
    def find(cls, draw: Sampler, hot: HotKeys, time_col: str, overlap: int) -> Self:
        if not hot:
            return cls(hot, time_col)
        samples_per_slice = min(hot.piece_rows, _SAMPLE_PER_SLICE)
        stride = max(samples_per_slice, overlap)
        sample_df = (
            draw(samples_per_slice / hot.piece_rows)
            .filter(hot.is_hot())
            .select(hot.key, F.unix_micros(time_col).alias("_start"))
        )
        num_tasks = math.ceil(
            sum(hot.sizes.values()) / hot.piece_rows / _SLICES_PER_TASK
        )
        ranges = _build_candidate_ranges(
            sample_df, hot.key, stride, overlap, num_tasks
        ).toArrow()
        is_crowded = any(size > 2 * stride for size in ranges["_size"].to_pylist())
        return cls(hot, time_col, ranges.drop_columns("_size").drop_null(), is_crowded)

    def __bool__(self) -> bool:
        return self.cuts is not None and self.cuts.num_rows > 0

    def with_echo(self, delay: timedelta) -> Self:
        """Return non-overlapping slices that stay balanced when each row has a copy ``delay`` later."""
        key, starts = self.hot.key, self.cuts["_start"]
        boundary_tables = [
            pa.table(
                [self.cuts[key], start, start, pc.subtract(start, 1)],
                [key, *_BOUNDARY_COLUMNS],
            )
            for start in (starts, pc.add(starts, to_micros(delay)))
        ]
        return replace(self, cuts=pa.concat_tables(boundary_tables))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index as ``SLICE_COLUMN`` (0 for an unsliced key).

        A row near a boundary is also copied into the adjacent slice, flagged by ``BORROWED_COLUMN``.
        """
        key = self.hot.key
        time_micros = F.unix_micros(self.time)
        home_slice = F.col("_own")
        grouped = self.cuts.sort_by("_start").group_by(key, use_threads=False)
        boundaries_by_key = grouped.aggregate(
            [(name, "list") for name in _BOUNDARY_COLUMNS]
        ).rename_columns([key, *_BOUNDARY_COLUMNS])
        max_boundaries = pc.max(
            pc.list_value_length(boundaries_by_key["_start"])
        ).as_py()
        boundaries_df = F.broadcast(df.sparkSession.createDataFrame(boundaries_by_key))

        # Binary search for the number of the key's boundaries at or before the row's timestamp.
        assigned_df = df.join(boundaries_df, key, "left").withColumn("_own", F.lit(0))
        for bit in reversed(range(max_boundaries.bit_length())):
            candidate = home_slice + 2**bit
            is_reached = F.get("_start", candidate - 1) <= time_micros
            assigned_df = assigned_df.withColumn(
                "_own", F.when(is_reached, candidate).otherwise(home_slice)
            )

        first = F.when(
            time_micros <= F.get("_lead_out", home_slice - 1), home_slice - 1
        ).otherwise(home_slice)
        last = F.when(
            time_micros >= F.get("_lead_in", home_slice), home_slice + 1
        ).otherwise(home_slice)
        slice_ids = F.when(first == last, F.array(home_slice)).otherwise(
            F.sequence(first, last)
        )
        return assigned_df.withColumn(SLICE_COLUMN, F.explode(slice_ids)).select(
            *df.columns,
            SLICE_COLUMN,
            (F.col(SLICE_COLUMN) != home_slice).alias(BORROWED_COLUMN)
        )


def _build_candidate_ranges(
    sample_df: DataFrame, key: str, stride: int, overlap: int, num_tasks: int
) -> DataFrame:
    """Return one row per ``stride`` distinct timestamps, with its sample count and starting boundary.

    A boundary without ``overlap`` timestamps on both sides contains a null and cannot be used.
    """
    window = Window.partitionBy(key, "_task").orderBy("_start")
    return (
        sample_df.groupBy(key, "_start")
        .agg(F.count("*").alias("_size"))
        .repartitionByRange(num_tasks, key, "_start")
        .withColumn("_task", F.spark_partition_id())
        .withColumns(
            {
                "_stretch": F.floor((F.row_number().over(window) - 1) / stride),
                "_lead_in": F.lag("_start", overlap).over(window),
                "_lead_out": F.lead("_start", overlap - 1).over(window),
            }
        )
        .groupBy(key, "_task", "_stretch")
        .agg(
            F.sum("_size").alias("_size"),
            *[F.min_by(name, "_start").alias(name) for name in _BOUNDARY_COLUMNS]
        )
        .drop("_task", "_stretch")
    )
