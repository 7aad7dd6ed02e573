"""Rolling indicators, risk columns and the curated table projection.

Window frames are measured in quotes, not days, and are partial at the start of a ticker's history. Flags
and risk columns are computed from the rounded indicators, so they can be reproduced from the stored row.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.numbers import percent, percent_change, round_half_up
from quotelake.functions.signals import risk_tier, value_at_risk
from quotelake.functions.times import calendar_columns
from quotelake.operators.recurrence import compute_decayed_sums
from quotelake.operators.timeline import Timeline
from quotelake.operators.trailing import compute_trailing_statistics
from quotelake.plans.cleaning import QUOTE_KEY, build_quote_timeline
from quotelake.schemas import CURATED_SCHEMA

AVERAGE_FRAMES = (7, 14, 30)
SHORT_FRAME = 7
SPIKE_FACTOR = 2

# Number of preceding quotes a row's indicators depend on, and thus of later rows a late quote affects.
LOOKBACK = max(AVERAGE_FRAMES) - 1


def with_indicators(quotes: Timeline) -> Timeline:
    """Add all rolling indicator columns. Requires ``close`` and ``volume``."""
    return quotes.rolling(add_indicators, before=LOOKBACK)


def add_indicators(quotes: DataFrame, window: WindowSpec) -> DataFrame:
    """Add indicators over ``window``, declaring all frames together so Spark uses a single window pass."""
    close = F.col("close")
    frames = {size: window.rowsBetween(1 - size, 0) for size in AVERAGE_FRAMES}
    averages = {
        f"ma_{size}": F.avg(close).over(frame) for size, frame in frames.items()
    }
    windowed = quotes.withColumns(
        {
            "previous_close": F.lag(close).over(window),
            **averages,
            "vol_ma_7": F.avg("volume").over(frames[SHORT_FRAME]),
            "volatility_7d": F.stddev_samp(close).over(frames[SHORT_FRAME]),
        }
    )
    previous_close = F.col("previous_close")
    volatility = F.col("volatility_7d")
    rounded = windowed.withColumns(
        {
            "price_change": close - previous_close,
            "price_change_pct": percent_change(close, previous_close),
            **{name: round_half_up(F.col(name), 2) for name in averages},
            "vol_ma_7": round_half_up(F.col("vol_ma_7"), 0),
            "volatility_7d": round_half_up(volatility, 4),
        }
    )
    return rounded.withColumns(
        {
            "above_ma_7": (close > F.col("ma_7")).cast("int"),
            "above_ma_30": (close > F.col("ma_30")).cast("int"),
            "volume_spike": (F.col("volume") > SPIKE_FACTOR * F.col("vol_ma_7")).cast(
                "int"
            ),
            "value_at_risk_1d": value_at_risk(close, volatility),
            "risk_tier": risk_tier(volatility),
        }
    )


def with_intraday_range(quotes: DataFrame) -> DataFrame:
    with_range = quotes.withColumn(
        "intraday_range", round_half_up(F.col("high") - F.col("low"), 2)
    )
    range_pct = percent(F.col("intraday_range"), F.col("open"), 4)
    return with_range.withColumn("intraday_range_pct", range_pct)


def select_curated_columns(quotes: Timeline, *extra_columns: str) -> DataFrame:
    """Compute and select the curated table's columns, followed by ``extra_columns`` from the input."""
    enriched = with_intraday_range(with_indicators(quotes).rows()).withColumns(
        calendar_columns()
    )
    return enriched.select(*CURATED_SCHEMA.names, *extra_columns)


def curate(
    raw: DataFrame,
    before: date | None = None,
    since: date | None = None,
    lookback: int = LOOKBACK,
) -> DataFrame:
    """Transform raw records into curated rows. Indicators the caller does not select are pruned.

    Use ``since`` (inclusive) and ``before`` (exclusive) to restrict the date range. At most ``lookback``
    earlier quotes per ticker are then shuffled, regardless of their age, so only indicators whose
    windows fit within ``lookback`` preceding quotes are correct.
    """
    curated = select_curated_columns(
        build_quote_timeline(raw, before=before, since=since, lookback=lookback)
    )
    return curated.filter(F.col("timestamp") >= since) if since else curated


def exponential_indicators(
    quotes: Timeline, spans: Sequence[int] = (7, 30), variance_decay: float = 0.94
) -> DataFrame:
    """Compute exponential moving averages of the close and EWMA volatility over the full history.

    Each series is seeded with its first observation: the first close, or the first squared return.
    """
    close = F.col("close")
    previous_close = F.col("previous_close")
    decays = {f"ema_{span}": 1 - 2 / (span + 1) for span in spans}

    def add_weighted_inputs(df: DataFrame, window: WindowSpec) -> DataFrame:
        lagged = df.withColumns(
            {
                "previous_close": F.lag(close).over(window),
                "has_variance": F.lag(close, 2).over(window).isNotNull(),
            }
        )
        ema_inputs = {
            name: close * F.when(previous_close.isNull(), 1.0).otherwise(1 - decay)
            for name, decay in decays.items()
        }
        weight = F.when(F.col("has_variance"), 1 - variance_decay).otherwise(1.0)
        return lagged.withColumns(
            {**ema_inputs, "variance": weight * (close / previous_close - 1) ** 2}
        )

    weighted_inputs = quotes.rolling(add_weighted_inputs, before=2)
    sums = compute_decayed_sums(
        weighted_inputs, {**decays, "variance": variance_decay}, keep=["close"]
    )
    return sums.select(
        *QUOTE_KEY, "close", *decays, F.sqrt("variance").alias("ewma_volatility")
    )


def trailing_indicators(
    quotes: Timeline, duration: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute price and volume statistics over a trailing time-based window for each quote."""
    statistics = compute_trailing_statistics(quotes, "close", "volume", duration)
    return statistics.select(
        *QUOTE_KEY,
        F.col("count").alias("quotes"),
        F.col("mean").alias("mean_close"),
        F.col("min").alias("min_close"),
        F.col("max").alias("max_close"),
        round_half_up(F.col("stddev"), 4).alias("stddev_close"),
        F.col("total").alias("total_volume"),
    )
