"""Risk and trend labels derived from a quote's indicators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.numbers import round_half_up

# The one-sided 95% quantile of the normal distribution.
Z_95 = 1.645

# Minimum volatility, in price units, for each risk tier above LOW.
MODERATE_THRESHOLD = 1.0
ELEVATED_THRESHOLD = 3.0
HIGH_THRESHOLD = 5.0

ALERT_TIERS = ("ELEVATED", "HIGH")


def value_at_risk(close: Column, volatility: Column) -> Column:
    return round_half_up(close * volatility * Z_95, 2)


def risk_tier(volatility: Column) -> Column:
    """Map volatility to a risk tier. Null volatility, e.g. on a ticker's first quote, maps to HIGH."""
    return (
        F.when(volatility.isNull() | (volatility >= HIGH_THRESHOLD), "HIGH")
        .when(volatility >= ELEVATED_THRESHOLD, "ELEVATED")
        .when(volatility >= MODERATE_THRESHOLD, "MODERATE")
        .otherwise("LOW")
    )


def trend_signal() -> Column:
    """Return BULLISH if the price is above both moving averages, BEARISH if above neither, else NEUTRAL."""
    above_ma_count = F.col("above_ma_7") + F.col("above_ma_30")
    return (
        F.when(above_ma_count == 2, "BULLISH")
        .when(above_ma_count == 0, "BEARISH")
        .otherwise("NEUTRAL")
    )
