"""Test the business logic against hand-computed results and check its physical plans."""

import math
import re

import pytest
from pyspark.sql import functions as F

from quotelake.plans import bars, indicators, monitoring, quality, risk, trends
from quotelake.plans.cleaning import clean_quotes, build_quote_timeline
from quotelake.queries import inputs
from quotelake.queries.index import QUERIES
from tests.support import (
    timestamp_at,
    create_input_df,
    get_physical_plan,
    make_quote,
    values,
)


def create_raw_quotes_df(spark, rows):
    return create_input_df(spark, "raw_quotes", rows)


def create_timeline_from_closes(spark, *closes):
    return build_quote_timeline(
        create_raw_quotes_df(
            spark, [make_quote(i, close=float(close)) for i, close in enumerate(closes)]
        )
    )


def test_clean_quotes_rejects_invalid_records(spark):
    invalid_cases = [
        {column: None} for column in ("ticker", "timestamp", "open", "close", "volume")
    ]
    invalid_cases += [
        {column: value}
        for column in ("open", "high", "low", "close")
        for value in (math.nan, math.inf)
    ]
    invalid_cases += [
        {"ticker": "  "},
        {"timestamp": "n/a"},
        {"open": 0.0},
        {"close": -1.0},
        {"volume": 0},
    ]
    rows = [make_quote(i + 2, **overrides) for i, overrides in enumerate(invalid_cases)]
    rows += [make_quote(0, high=None, low=None), make_quote(1, high=-1.0)]
    assert values(clean_quotes(create_raw_quotes_df(spark, rows)), "record_id") == [
        0,
        1,
    ]


def test_deduplication_keeps_first_valid_record_per_normalized_key(spark):
    duplicates = [
        make_quote(1, 0, arrived_at=timestamp_at(1), volume=0),
        make_quote(4, 0, arrived_at=timestamp_at(2), ticker=" abc "),
        make_quote(
            3, 0, arrived_at=timestamp_at(2), timestamp="2026-03-13T10:00:00-05:00"
        ),
        make_quote(2, 0, arrived_at=timestamp_at(3)),
    ]
    assert values(
        clean_quotes(create_raw_quotes_df(spark, duplicates)), "record_id"
    ) == [3]
    assert values(
        build_quote_timeline(create_raw_quotes_df(spark, duplicates)).rows(),
        "record_id",
    ) == [3]


def test_indicators_match_hand_computed_values(spark):
    curated_df = indicators.select_curated_columns(
        create_timeline_from_closes(spark, 10, 11, 9, 14, 20)
    )
    columns = "price_change_pct ma_7 volatility_7d value_at_risk_1d risk_tier above_ma_7".split()
    assert values(curated_df, *columns, order=["timestamp"]) == [
        (None, 10.0, None, None, "HIGH", 0),
        (10.0, 10.5, 0.7071, 12.79, "LOW", 1),
        (-18.1818, 10.0, 1.0, 14.81, "MODERATE", 0),
        (55.5556, 11.0, 2.1602, 49.75, "MODERATE", 1),
        (42.8571, 12.8, 4.4385, 146.03, "ELEVATED", 1),
    ]


def test_equal_moving_averages_do_not_trigger_crossover(spark):
    closes = [10] * 7 + [17, 3, 17] + [1] * 7
    crosses_df = trends.golden_crosses(
        create_timeline_from_closes(spark, *closes), 2026
    )
    assert values(crosses_df, "timestamp", "cross_type") == [
        (timestamp_at(10), "DEATH")
    ]


def test_max_drawdown_reports_first_peak_and_first_trough(spark):
    drawdown_df = risk.max_drawdown(
        create_timeline_from_closes(spark, 8, 10, 9, 10, 5, 7, 5, 10, 20, 10)
    )
    assert values(drawdown_df) == [
        ("ABC", 0.5, 10.0, timestamp_at(1), timestamp_at(4), timestamp_at(7))
    ]


def test_max_drawdown_is_zero_for_non_decreasing_prices(spark):
    for closes in ([5], [5, 5, 6]):
        assert values(
            risk.max_drawdown(create_timeline_from_closes(spark, *closes))
        ) == [("ABC", 0.0, *[None] * 4)]


def test_high_risk_episode_including_last_quote_is_open(spark):
    episodes_df = risk.high_risk_episodes(
        create_timeline_from_closes(spark, 100, *[10] * 8, 100)
    )
    assert values(episodes_df, "started_at", "quotes", "is_open") == [
        (timestamp_at(1), 6, False),
        (timestamp_at(9), 1, True),
    ]


def test_feed_gaps_reports_only_intraday_gaps_over_five_minutes(spark):
    rows = [make_quote(i, minute) for i, minute in enumerate([0, 5, 10.5, 24 * 60])]
    gaps_df = quality.feed_gaps(build_quote_timeline(create_raw_quotes_df(spark, rows)))
    assert values(gaps_df) == [("ABC", timestamp_at(5), timestamp_at(10.5), 330, 4)]


def test_bad_tick_detection_requires_four_neighbors(spark):
    bad_ticks_df = quality.bad_ticks(
        create_timeline_from_closes(spark, 99, 10, 10, 10, 11, 50, 12)
    )
    assert values(bad_ticks_df, "close", "neighbor_median", "deviation_pct") == [
        (50.0, 10.5, 376.19)
    ]


def test_invalid_revision_drops_bar_and_gaps_are_forward_filled(spark):
    def make_bar(bar_id, minute, close):
        ohlcv = {"open": 1.0, "high": 9.0, "low": 1.0, "close": close, "volume": 10}
        return {
            "bar_id": bar_id,
            "ticker": "ABC",
            "bar_time": timestamp_at(minute),
        } | ohlcv

    rows = [
        make_bar(1, 0, 2.0),
        make_bar(2, 0.5, 3.0),
        make_bar(3, 1, 4.0),
        make_bar(4, 1, None),
        make_bar(5, 3, 5.0),
    ]
    filled_df = bars.forward_fill_minute_bars(
        create_input_df(spark, "minute_bars", rows)
    )
    expected = [(3.0, 10, False), (3.0, 0, True), (3.0, 0, True), (5.0, 10, False)]
    assert (
        values(filled_df, "close", "volume", "is_filled", order=["bar_time"])
        == expected
    )


def test_value_equal_to_threshold_does_not_trigger_alarm(spark):
    points = [(0, 0.1)] * 50 + [(59, math.nan), (60, 5.5), (120, None)]
    rows = [
        {
            "resource_name": "job",
            "metric_name": "failed_tasks",
            "observed_at": timestamp_at(minute),
            "amount": amount,
        }
        for minute, amount in points
    ]
    states_df = monitoring.alarm_states(
        create_input_df(spark, "metric_points", rows), monitoring.FAILED_TASKS_RULE
    )
    assert values(states_df, "period_start", "points", "state") == [
        (timestamp_at(0), 50, "OK"),
        (timestamp_at(60), 1, "ALARM"),
    ]


def test_curated_quotes_plan_has_one_shuffle_and_one_sort(spark, data_root):
    plan = get_physical_plan(inputs.load_curated_quotes(spark, f"{data_root}/sf0.001"))
    assert [
        plan.count(node) for node in ("Exchange", "Sort [", "Window [", "Python")
    ] == [1, 1, 2, 0]


def test_partial_deduplication_runs_before_shuffle(spark, data_root):
    plan = get_physical_plan(
        inputs.load_daily_closes(spark, f"{data_root}/sf0.001").select(F.col("close"))
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
