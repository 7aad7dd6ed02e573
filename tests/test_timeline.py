"""Test that a sliced timeline produces the same results as a window partitioned only by key."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.operators import slices
from quotelake.operators.recurrence import compute_decayed_sums
from quotelake.operators.skew import HotKeys, salted_join
from quotelake.operators.slices import SLICE_COLUMN
from quotelake.operators.timeline import Timeline
from tests.support import assert_same_rows, timestamp_at, get_physical_plan, values

SCHEMA = "key string, time timestamp, value double"


def window_by_key():
    return Window.partitionBy("key").orderBy("time")


@pytest.fixture(scope="module")
def series(spark):
    """Return skewed data: a hot key with half its rows in one minute, a medium key and a single-row key."""
    rng = random.Random(1)
    minutes_by_key = {
        "hot": [rng.random() for _ in range(200)]
        + [rng.uniform(1, 9000) for _ in range(200)],
        "medium": [rng.uniform(0, 9000) for _ in range(40)],
        "single": [0],
    }
    rows = [
        (key, timestamp_at(minute), rng.choice([None, 1.0, 1.0, 1.0, rng.random()]))
        for key, minutes in minutes_by_key.items()
        for minute in minutes
    ]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(
    scope="module",
    params=[3, 50, None],
    ids=["tiny slices", "large slices", "unsliced"],
)
def timeline(request, series):
    hot_key_sizes = {"hot": 400, "single": 1} if request.param else {}
    timeline = Timeline.of(
        series, HotKeys("key", request.param, hot_key_sizes), "time", overlap=10
    )
    assert bool(timeline.slices) == bool(hot_key_sizes)
    return timeline


def add_frames(rows, window):
    return rows.withColumns(
        {
            "oldest": F.min("time").over(window.rowsBetween(-10, 0)),
            "around": F.count("*").over(window.rowsBetween(-10, 10)),
            "ahead": F.lead("time", 10).over(window),
        }
    )


def test_window_frames_can_span_full_overlap(series, timeline):
    windowed = timeline.rolling(add_frames, before=10, after=10)
    assert_same_rows(windowed.rows(), add_frames(series, window_by_key()))


def test_exceeding_overlap_raises_regardless_of_slicing(timeline):
    for exhausted_timeline in (
        timeline.rolling(add_frames, before=10),
        timeline.max_before(max=F.col("value")),
    ):
        with pytest.raises(ValueError, match="larger overlap"):
            exhausted_timeline.previous(before=F.col("value"))


def test_slice_boundaries_sampled_across_tasks_give_exact_results_with_one_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(slices, "_SAMPLE_PER_SLICE", 40)
    monkeypatch.setattr(slices, "_SLICES_PER_TASK", 6)
    row_id = F.col("id")
    df = spark.range(30_000).select(
        F.when(row_id % 3 > 0, "hot")
        .otherwise((row_id % 7).cast("string"))
        .alias("key"),
        F.timestamp_micros(row_id * row_id).alias("time"),
    )
    timeline = Timeline.of(
        df, HotKeys("key", 1000, {"hot": 20_000}), "time", overlap=10
    )
    windowed_df = timeline.rolling(add_frames, before=10, after=10).rows()
    assert timeline.slices.cuts.num_rows >= 10
    assert get_physical_plan(windowed_df).count("Exchange hashpartitioning") == 1
    assert_same_rows(windowed_df, add_frames(df, window_by_key()))


def test_running_aggregates_propagate_across_all_null_slices(series, timeline):
    sparse_value = F.when(F.col("value") < 0.3, F.col("value"))
    preceding_window = window_by_key().rowsBetween(Window.unboundedPreceding, -1)
    expected_df = series.withColumns(
        {
            "last": F.last(sparse_value, ignorenulls=True).over(preceding_window),
            "max": F.max(sparse_value).over(preceding_window),
        }
    )
    assert_same_rows(
        timeline.last_before(last=sparse_value).max_before(max=sparse_value).rows(),
        expected_df,
    )


def test_runs_use_null_safe_equality(series, timeline):
    expected, previous, run_start = [], None, None
    for key, time, value in values(series):
        run_start = run_start if (key, value) == previous else time
        previous = (key, value)
        expected.append((key, time, value, run_start))
    assert values(timeline.runs(F.col("value"), start="start").rows()) == expected


def test_decayed_sums_match_sequential_recurrence(series, timeline):
    expected, sums = [], {}
    for key, _, value in values(series):
        sums[key] = 0.97 * sums.get(key, 0.0) + (value or 0.0)
        expected.append(None if value is None else pytest.approx(sums[key], rel=1e-12))
    assert (
        values(
            compute_decayed_sums(timeline, {"value": 0.97}),
            "value",
            order=["key", "time"],
        )
        == expected
    )


def test_slices_are_balanced_for_bursty_key(series):
    timeline = Timeline.of(series, HotKeys("key", 20, {"hot": 400}), "time", overlap=10)
    slice_sizes_df = (
        timeline.sliced_rows().filter("key = 'hot'").groupBy(SLICE_COLUMN).count()
    )
    assert values(slice_sizes_df, "count") == [20] * 20

    offset = timedelta(days=1)
    with_shifted_df = series.union(
        series.withColumn("time", F.col("time") + F.lit(offset))
    ).filter("key = 'hot'")
    slice_sizes_df = (
        timeline.slices.with_echo(offset)
        .assign(with_shifted_df)
        .groupBy(SLICE_COLUMN)
        .count()
    )
    assert max(values(slice_sizes_df, "count")) <= 40


@pytest.mark.parametrize("sizes", [{}, {"a": 302}], ids=["unsliced", "sliced"])
def test_deduplication_keeps_first_row_and_runs_before_shuffle_when_sliced(
    spark, sizes
):
    rows = [("a", timestamp_at(1), float(i)) for i in range(300)] + [
        ("a", timestamp_at(0), 7.0),
        ("a", timestamp_at(2), 9.0),
    ]
    timeline = Timeline.of(
        spark.createDataFrame(rows, SCHEMA),
        HotKeys("key", 5, sizes),
        "time",
        keep_first_by=["value"],
    )
    result_df = timeline.previous(before=F.col("value")).rows()
    assert values(result_df, "value", "before", order=["time"]) == [
        (7.0, None),
        (0.0, 7.0),
        (9.0, 0.0),
    ]
    assert ("WindowGroupLimit" in get_physical_plan(result_df)) == bool(sizes)


def test_only_keys_above_row_fraction_threshold_are_hot(series, tiny_pieces):
    hot_keys = HotKeys.find(series, "key")
    assert (hot_keys.sizes, hot_keys.piece_rows) == ({"hot": 400, "medium": 40}, 7)


def test_small_dataset_has_no_hot_keys(series):
    assert not HotKeys.find(series, "key")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, series, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("single", 3)], "key string, fact int"
    )
    hot_keys = HotKeys("key", 10, {"hot": 400, "medium": 40})
    joined_df = salted_join(series, lookup_df, ["key"], hot_keys, "time", how)
    assert_same_rows(joined_df, series.join(lookup_df, "key", how))
