"""Trend signals: moving average crossovers and forward returns after a signal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.signals import trend_signal
from quotelake.operators.timeline import Timeline
from quotelake.plans.cleaning import QUOTE_KEY
from quotelake.plans.daily import daily_returns, ticker_date_window
from quotelake.plans.indicators import LOOKBACK, add_indicators, with_indicators


def golden_crosses(quotes: Timeline, year: int) -> DataFrame:
    """Return the quotes in ``year`` where the short moving average crosses above or below the long one.

    Quotes with equal averages are ignored, so touching the long average and reversing is not a crossover.
    """
    short_ma, long_ma = F.col("ma_7"), F.col("ma_30")
    side = F.when(short_ma > long_ma, "GOLDEN").when(short_ma < long_ma, "DEATH")
    return (
        with_indicators(quotes)
        .last_before(earlier_side=side)
        .rows()
        .filter((side != F.col("earlier_side")) & (F.year("timestamp") == year))
        .select(*QUOTE_KEY, "close", short_ma, long_ma, side.alias("cross_type"))
    )


def crossover_backtest(closes: DataFrame) -> DataFrame:
    """Backtest holding each ticker only after a close with the short daily average above the long one.

    A trade is a run of consecutive held days, including an open one. It wins if it ends above its entry price.
    """
    window = ticker_date_window()
    is_held = F.col("held")
    returns = daily_returns(add_indicators(closes, window), "ma_7", "ma_30")
    is_entry, is_exit = (
        is_held & ~shift(is_held, 1, False).over(window) for shift in (F.lag, F.lead)
    )
    entry_price = F.last(
        F.when(F.col("opens"), F.col("previous_close")), ignorenulls=True
    ).over(window)
    growth = 1 + F.col("return")
    return (
        returns.withColumn("held", F.col("previous_ma_7") > F.col("previous_ma_30"))
        .withColumns({"opens": is_entry, "ends": is_exit})
        .withColumn("wins", F.col("ends") & (F.col("close") > entry_price))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("return_days"),
            F.count_if(is_held).alias("held_days"),
            F.count_if("opens").alias("trades"),
            F.count_if("wins").alias("winning_trades"),
            F.product(F.when(is_held, growth).otherwise(1.0)).alias("strategy_growth"),
            F.product(growth).alias("hold_growth"),
        )
    )


def signal_outcomes(
    quotes: Timeline, horizons: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Aggregate forward returns by trend signal, volume spike flag and horizon (measured in quotes)."""

    def add_window_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        future_closes = [F.lead("close", horizon).over(window) for horizon in horizons]
        return add_indicators(df.withColumn("later", F.array(*future_closes)), window)

    closes_by_horizon = F.map_from_arrays(F.lit(list(horizons)), "later")
    forward_return = F.col("later_close") / F.col("close") - 1
    return (
        quotes.rolling(add_window_columns, before=LOOKBACK, after=max(horizons))
        .rows()
        .select(
            trend_signal().alias("signal"),
            "volume_spike",
            "close",
            F.explode(closes_by_horizon).alias("horizon", "later_close"),
        )
        .filter(F.isnotnull("later_close"))
        .groupBy("signal", "volume_spike", "horizon")
        .agg(
            F.count("*").alias("cases"),
            F.count_if(forward_return > 0).alias("rises"),
            F.avg(forward_return).alias("avg_return"),
        )
    )
