import math
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.functions.numbers import (
    is_finite,
    is_positive,
    percent_change,
    round_half_even,
    round_half_up,
)
from quotelake.functions.signals import risk_tier
from quotelake.functions.text import normalize_sector, normalize_ticker
from quotelake.functions.times import (
    calendar_columns,
    iso_year,
    parse_iso_timestamp,
    period_start,
)
from tests.support import values


def evaluate_expression(spark, expression, inputs, data_type):
    df = spark.createDataFrame(list(enumerate(inputs)), f"id int, x {data_type}")
    return values(df.withColumn("y", expression), "y", order=["id"])


def round_half_up_exact(value: Fraction, decimals):
    scaled_magnitude = math.floor(abs(value) * 10**decimals + Fraction(1, 2))
    return math.copysign(scaled_magnitude, value) / 10**decimals


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(1, 10**6), st.integers(1, 10**6)),
        min_size=100,
        max_size=200,
    )
)
def test_rounding_matches_exact_arithmetic(spark, cents):
    cents = [(100, 101), (64001, 64000), (63999, 64000), (3201, 3200), *cents]
    a, b = F.col("x")[0], F.col("x")[1]
    mean_and_change = F.array(round_half_up((a + b) / 2, 2), percent_change(a, b))
    expected = [
        [
            round_half_up_exact(Fraction(x + y, 200), 2),
            round_half_up_exact(Fraction(100 * (x - y), y), 4),
        ]
        for x, y in cents
    ]
    assert (
        evaluate_expression(
            spark,
            mean_and_change,
            [[x / 100, y / 100] for x, y in cents],
            "array<double>",
        )
        == expected
    )


def test_rounding_preserves_nulls_and_large_values_and_avoids_negative_zero(spark):
    rounded = evaluate_expression(
        spark, round_half_up(F.col("x"), 0), [None, 1e15, 1e30, -0.2, -2.5], "double"
    )
    assert rounded == [None, 1e15, 1e30, 0.0, -3.0]
    assert math.copysign(1, rounded[3]) == 1


def test_round_half_even_rounds_ties_to_even(spark):
    inputs = [0.125, 0.135, 0.12500000000000003, -0.125, 0.1251]
    rounded = evaluate_expression(
        spark, round_half_even(F.col("x"), 2), inputs, "double"
    )
    assert rounded == [0.12, 0.14, 0.12, -0.12, 0.13]


def test_nan_and_infinity_are_neither_finite_nor_positive(spark):
    inputs = [1.0, 0.0, -1.0, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, is_finite("x"), inputs, "double") == [
        True
    ] * 3 + [False] * 3 + [None]
    assert evaluate_expression(spark, is_positive("x"), inputs, "double") == [True] + [
        False
    ] * 5 + [None]


def test_equivalent_iso_formats_parse_to_same_timestamp(spark):
    timestamp_strings = [
        "2026-03-13T15:00:00+00:00",
        "2026-03-13T15:00:00.000000Z",
        "2026-03-13 15:00:00",
        "2026-03-13T10:00:00-05:00",
        "2026-03-14T00:00:00+0900",
    ]
    parsed = evaluate_expression(
        spark, parse_iso_timestamp("x"), timestamp_strings, "string"
    )
    assert set(parsed) == {datetime(2026, 3, 13, 15, tzinfo=UTC)}


def test_invalid_timestamps_parse_to_null(spark):
    inputs = [
        "",
        "n/a",
        "2026",
        "2026-03-13",
        "15:00:00",
        "2026-02-30T15:00:00Z",
        "2026-03-13T25:61:00Z",
    ]
    inputs += [
        "13/03/2026 15:04",
        "2026-03-13T15:00:00Z\n",
        "2026-03-13T15:00:00+99:00",
        None,
    ]
    assert set(
        evaluate_expression(spark, parse_iso_timestamp("x"), inputs, "string")
    ) == {None}


@pytest.mark.parametrize(
    ("day", "year", "week", "weekday"),
    [
        (date(2027, 1, 1), 2027, 53, 6),
        (date(2025, 12, 29), 2025, 1, 2),
        (date(2026, 3, 15), 2026, 11, 1),
    ],
)
def test_calendar_columns(spark, day, year, week, weekday):
    df = spark.range(1).select(F.lit(day).cast("timestamp").alias("timestamp"))
    df = df.withColumns(calendar_columns()).withColumn("iso_year", iso_year("date"))
    actual = values(df, "year", "week_of_year", "day_of_week", "iso_year")
    assert actual == [(year, week, weekday, 2026)]


def test_period_start_is_inclusive_before_and_after_epoch(spark):
    starts = [
        datetime(2026, 3, 13, 15, 5, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 55, tzinfo=UTC),
    ]
    inputs = starts + [start + timedelta(seconds=299.999999) for start in starts]
    assert (
        evaluate_expression(
            spark, period_start("x", timedelta(minutes=5)), inputs, "timestamp"
        )
        == starts * 2
    )


def test_risk_tier_lower_bounds_are_inclusive(spark):
    tiers = evaluate_expression(
        spark, risk_tier(F.col("x")), [0.9999, 1.0, 3.0, 4.9999, 5.0, None], "double"
    )
    assert tiers == ["LOW", "MODERATE", "ELEVATED", "ELEVATED", "HIGH", "HIGH"]


def test_normalizes_tickers_and_sectors(spark):
    assert evaluate_expression(
        spark, normalize_ticker("x"), [" brk/b ", "0700"], "string"
    ) == ["BRK/B", "0700"]
    sectors = evaluate_expression(
        spark, normalize_sector("x"), ["FINANCIAL services ", "ÉCO-MATERIALS"], "string"
    )
    assert sectors == ["Financial Services ", "Éco-materials"]
