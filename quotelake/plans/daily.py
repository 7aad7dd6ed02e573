"""Daily closes and returns.

Even a hot ticker has at most one row per calendar day here, so plain per-ticker windows are bounded and
need no slicing.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.numbers import is_positive, has_variation
from quotelake.operators.top import first_per_key
from quotelake.plans.cleaning import ARRIVAL_ORDER, valid_quotes
from quotelake.plans.indicators import add_indicators

DAYS_PER_YEAR = 366

# Minimum number of daily returns required to report statistics.
MIN_RETURNS = 20


def ticker_date_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("date")


def daily_closes(raw_df: DataFrame) -> DataFrame:
    """Return the last clean quote per ticker and day.

    Selecting the latest timestamp and its earliest arrival in one step shuffles only the candidates for
    each day instead of every quote.
    """
    quotes = valid_quotes(raw_df).withColumn("date", F.to_date("timestamp"))
    return first_per_key(
        quotes, ["ticker", "date"], [F.desc("timestamp"), *ARRIVAL_ORDER]
    )


def daily_returns(closes: DataFrame, *lag_cols: str) -> DataFrame:
    """Add the close-to-close ``return``, dropping each ticker's first close.

    Also adds ``previous_<name>``, the lagged value of ``close`` and of each column in ``lag_cols``.
    """
    lags = {
        f"previous_{name}": F.lag(name).over(ticker_date_window())
        for name in ("close", *lag_cols)
    }
    return (
        closes.withColumns(lags)
        .filter(F.isnotnull("previous_close"))
        .withColumn("return", F.col("close") / F.col("previous_close") - 1)
    )


def filter_by_year(returns: DataFrame, year: int) -> DataFrame:
    return returns.filter(F.year("date") == year)


def build_return_vectors(returns: DataFrame, year: int) -> DataFrame:
    """Build a sparse vector of each ticker's daily returns in ``year``, mean-centred and L2-normalized.

    ``positions`` are zero-based days of the year, ``values`` are the entries, and ``volatility`` is the
    sample standard deviation of the returns. A ticker is excluded if its returns are too few, all equal,
    or so large that their variance overflows.
    """
    series = (
        filter_by_year(returns, year)
        .groupBy("ticker")
        .agg(
            F.collect_list(
                F.struct((F.dayofyear("date") - 1).alias("day"), "return")
            ).alias("days"),
            F.avg("return").alias("mean"),
            F.stddev_samp("return").alias("volatility"),
            has_variation("return").alias("varies"),
        )
        .filter(
            F.col("varies")
            & is_positive("volatility")
            & (F.size("days") >= MIN_RETURNS)
        )
    )
    l2_norm = F.col("volatility") * F.sqrt(F.size("days") - 1)
    return series.select(
        "ticker",
        F.col("days.day").alias("positions"),
        F.transform(
            "days.return", lambda value: (value - F.col("mean")) / l2_norm
        ).alias("values"),
        "volatility",
    )


def daily_indicators(closes: DataFrame) -> DataFrame:
    """Compute rolling indicators over daily closes, so window frames are measured in trading days."""
    return add_indicators(closes, ticker_date_window()).select(
        "ticker",
        "date",
        "close",
        "price_change_pct",
        "ma_7",
        "ma_14",
        "ma_30",
        "volatility_7d",
        "value_at_risk_1d",
        "risk_tier",
    )


def yearly_range_breakouts(
    closes: DataFrame, weeks: int = 52, min_days: int = 20
) -> DataFrame:
    """Return the days on which a ticker closes outside its closing range over the prior ``weeks`` weeks."""
    prior_window = (
        Window.partitionBy("ticker").orderBy("day").rangeBetween(-7 * weeks, -1)
    )
    close = F.col("close")
    breakout = F.when(close > F.col("prior_high"), "HIGH").when(
        close < F.col("prior_low"), "LOW"
    )
    return (
        closes.withColumn("day", F.unix_date("date"))
        .select(
            "ticker",
            "date",
            "close",
            F.max(close).over(prior_window).alias("prior_high"),
            F.min(close).over(prior_window).alias("prior_low"),
            F.count("*").over(prior_window).alias("prior_days"),
        )
        .withColumn("breakout", breakout)
        .filter((F.col("prior_days") >= min_days) & F.isnotnull("breakout"))
    )
