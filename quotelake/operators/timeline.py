"""Skew-resistant window calculations over time-ordered rows per key.

A window partitioned by ticker runs each ticker in a single task. A ``Timeline`` partitions by key and
time slice instead, where only hot keys have more than one slice. Deduplication and all later windows
share one shuffle and one sort, and the results match those of a plain window:

* bounded row frames read neighbouring rows from the overlap between slices;
* running aggregates start from the partial aggregates of the preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.operators.skew import HotKeys
from quotelake.operators.slices import BORROWED_COLUMN, SLICE_COLUMN, Sampler, Slices
from quotelake.operators.top import first_per_key

# Covers the longest indicator frame plus a one-row lag.
DEFAULT_OVERLAP = 32


@dataclass(frozen=True)
class Timeline:
    """Rows ordered by time, then ``then_by``, within each key; the order must have no ties.

    ``reach_back`` and ``reach_ahead`` count the overlap rows still available to further rolling steps.
    """

    placed: DataFrame
    slices: Slices
    then_by: Sequence[str]
    reach_back: int
    reach_ahead: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        hot_keys: HotKeys,
        time_col: str,
        keep_first_by: Sequence[Column | str] = (),
        then_by: Sequence[str] = (),
        overlap: int = DEFAULT_OVERLAP,
        sampler: Sampler | None = None,
        prune: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Self:
        """Build a timeline from ``df``, deduplicating by key and timestamp if ``keep_first_by`` is set.

        ``overlap`` is the total number of rows that all rolling steps may look back, and likewise ahead.
        If ``df`` is expensive to compute, pass a ``sampler`` that samples its source instead. ``prune``
        can drop history that no step needs; it runs after any early deduplication of oversized slices.
        """
        slices = Slices.find(
            sampler or partial(df.sample, False, seed=0), hot_keys, time_col, overlap
        )
        if keep_first_by and slices.is_crowded:
            # This costs an extra shuffle, but each map task drops its own duplicates before it.
            df = first_per_key(df, [time_col, hot_keys.key], keep_first_by)
            keep_first_by = ()
        df = prune(df) if prune else df
        timeline = cls(
            slices.assign(df) if slices else df, slices, then_by, overlap, overlap
        )
        return timeline._without_copies(keep_first_by) if keep_first_by else timeline

    @property
    def key(self) -> str:
        return self.slices.hot.key

    @property
    def time(self) -> str:
        return self.slices.time

    @property
    def slice_key(self) -> list[str]:
        """The window partition columns."""
        return [self.key, SLICE_COLUMN] if self.slices else [self.key]

    def rows(self) -> DataFrame:
        return self.sliced_rows().drop(SLICE_COLUMN, BORROWED_COLUMN)

    def sliced_rows(self) -> DataFrame:
        """Return the rows without overlap copies, keeping the ``slice_key`` columns."""
        return (
            self.placed.filter(~F.col(BORROWED_COLUMN)) if self.slices else self.placed
        )

    def rolling(
        self,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int,
        after: int = 0,
    ) -> Self:
        """Add columns that look at most ``before`` rows back and ``after`` rows ahead.

        ``transform`` receives the DataFrame and its ordered window. It must pass through unknown
        columns and keep a row for every timestamp.
        """
        if before > self.reach_back or after > self.reach_ahead:
            raise ValueError(
                f"Only {self.reach_back} rows back and {self.reach_ahead} ahead are within reach. "
                "Use a larger overlap, and put rolling steps before running aggregates."
            )
        return replace(
            self,
            placed=transform(self.placed, self._window(*self.then_by)),
            reach_back=self.reach_back - before,
            reach_ahead=self.reach_ahead - after,
        )

    def previous(self, **values: Column) -> Self:
        """Add each value lagged by one row (null in a key's first row)."""

        def add_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {name: F.lag(value).over(window) for name, value in values.items()}
            )

        return self.rolling(add_lags, before=1)

    def last_before(self, **values: Column) -> Self:
        """Add the last non-null value of each expression over all preceding rows of the key."""
        sort_key = F.struct(self.time, *self.then_by)
        return self._accumulate(
            values,
            in_order=lambda value: F.last(value, ignorenulls=True),
            of_slice=lambda value: F.max_by(value, F.when(value.isNotNull(), sort_key)),
            merge=F.coalesce,
        )

    def max_before(self, **values: Column) -> Self:
        """Add the maximum of each expression over all preceding rows of the key."""
        return self._accumulate(
            values, in_order=F.max, of_slice=F.max, merge=F.greatest
        )

    def runs(self, value: Column, start: str) -> Self:
        """Add column ``start``: the start time of the row's run of consecutive equal ``value``s."""
        value_struct = F.struct(value.alias("value"))
        change_time = F.when(
            ~value_struct.eqNullSafe(F.col("_before")), F.col(self.time)
        )
        timeline = self.previous(_before=value_struct).last_before(
            **{start: change_time}
        )
        runs_df = timeline.placed.withColumn(
            start, F.coalesce(change_time, F.col(start))
        )
        return replace(timeline, placed=runs_df.drop("_before"))

    def _window(self, *tiebreakers: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.slice_key).orderBy(self.time, *tiebreakers)

    def _without_copies(self, keep_first_by: Sequence[Column | str]) -> Self:
        is_duplicate = F.col(self.time).eqNullSafe(
            F.lag(self.time).over(self._window(*keep_first_by))
        )
        flagged_df = self.placed.withColumn("_is_copy", is_duplicate)
        return replace(
            self, placed=flagged_df.filter(~F.col("_is_copy")).drop("_is_copy")
        )

    def _accumulate(
        self,
        values: dict[str, Column],
        in_order: Callable[[Column], Column],
        of_slice: Callable[[Column], Column],
        merge: Callable[[Column, Column], Column],
    ) -> Self:
        """Add running aggregates, seeding each slice with the aggregates of the preceding slices."""

        def aggregate_preceding(value: Column, window: WindowSpec) -> Column:
            return in_order(value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        df = self.sliced_rows()
        running_aggs = {
            name: aggregate_preceding(value, self._window(*self.then_by))
            for name, value in values.items()
        }
        carry_cols = {name: f"_carried_{name}" for name in values}
        if self.slices:
            slice_window = Window.partitionBy(self.key).orderBy(SLICE_COLUMN)
            carry_in_df = (
                df.filter(self.slices.hot.is_hot())
                .groupBy(*self.slice_key)
                .agg(
                    *[
                        of_slice(value).alias(carry_cols[name])
                        for name, value in values.items()
                    ]
                )
                .withColumns(
                    {
                        name: aggregate_preceding(F.col(name), slice_window)
                        for name in carry_cols.values()
                    }
                )
            )
            df = df.join(carry_in_df, self.slice_key, "left")
            running_aggs = {
                name: merge(local_agg, F.col(carry_cols[name]))
                for name, local_agg in running_aggs.items()
            }
        result_df = df.withColumns(running_aggs).drop(*carry_cols.values())
        return replace(self, placed=result_df, reach_back=0, reach_ahead=0)
