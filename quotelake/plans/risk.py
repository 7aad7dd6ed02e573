"""Per-ticker risk metrics: value at risk (VaR), drawdowns and risk tier transitions."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.numbers import round_half_up
from quotelake.functions.signals import ELEVATED_THRESHOLD, Z_95, risk_tier
from quotelake.operators.timeline import Timeline
from quotelake.plans.daily import MIN_RETURNS, filter_by_year, ticker_date_window
from quotelake.plans.indicators import LOOKBACK, add_indicators

# Expected fraction of days on which the loss exceeds the 95% VaR.
BREACH_RATE = 0.05

# The 95% quantile of the chi-squared distribution with one degree of freedom.
_CHI_SQUARED_95 = 3.841


def return_var(returns: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute one-day 95% VaR per share from the rolling volatility of daily returns."""
    frame = ticker_date_window().rowsBetween(1 - window_days, 0)
    return (
        returns.withColumns(
            {
                "return_volatility": F.stddev_samp("return").over(frame),
                "seen": F.row_number().over(ticker_date_window()),
            }
        )
        .filter(F.col("seen") >= window_days)
        .select("ticker", "date", "close", "return_volatility")
        .withColumn("return_var_1d", F.col("close") * F.col("return_volatility") * Z_95)
    )


def return_var_coverage(returns: DataFrame) -> DataFrame:
    """Test whether each ticker's ``return_var`` breach rate is consistent with the expected rate.

    This is the proportion-of-failures test of Kupiec, "Techniques for verifying the accuracy of risk
    measurement models" (1995). A model is rejected for either too few or too many breaches.
    """
    loss = F.col("close") - F.lead("close").over(ticker_date_window())
    tests = F.col("tests")
    breaches = F.col("breaches")

    def log_ratio_term(observed: Column, expected_rate: float) -> Column:
        return F.zeroifnull(observed * F.log(observed / (tests * expected_rate)))

    statistic = 2 * (
        log_ratio_term(breaches, BREACH_RATE)
        + log_ratio_term(tests - breaches, 1 - BREACH_RATE)
    )
    return (
        return_var(returns)
        .withColumn("is_breach", loss > F.col("return_var_1d"))
        .dropna(subset="is_breach")
        .groupBy("ticker")
        .agg(F.count("*").alias("tests"), F.count_if("is_breach").alias("breaches"))
        .withColumns({"breach_rate": breaches / tests, "likelihood_ratio": statistic})
        .withColumn("is_rejected", F.col("likelihood_ratio") > _CHI_SQUARED_95)
    )


def historical_var(returns: DataFrame, year: int) -> DataFrame:
    """Compute historical VaR and expected shortfall from each ticker's daily returns in ``year``."""
    ticker_window = Window.partitionBy("ticker")
    ranked = filter_by_year(returns, year).withColumns(
        {
            "place": F.row_number().over(ticker_window.orderBy("return")),
            "return_days": F.count("*").over(ticker_window),
        }
    )

    def tail_losses(tail_divisor: int) -> Column:
        in_tail = F.col("place") <= F.ceil(F.col("return_days") / tail_divisor)
        return F.when(in_tail, 0.0 - F.col("return"))

    var_95 = F.min(tail_losses(20))
    return (
        ranked.filter(F.col("return_days") >= MIN_RETURNS)
        .groupBy("ticker", "return_days")
        .agg(
            var_95.alias("var_95"),
            F.min(tail_losses(100)).alias("var_99"),
            F.greatest(F.avg(tail_losses(20)), var_95).alias("shortfall_95"),
        )
    )


def var_backtest(curated: DataFrame) -> DataFrame:
    """Measure how often each ticker's next-day loss exceeded its end-of-day VaR."""
    end_of_day = curated.groupBy("ticker", "date").agg(
        F.max_by("close", "timestamp").alias("close"),
        F.max_by("value_at_risk_1d", "timestamp").alias("at_risk"),
    )
    loss = round_half_up(F.col("close") - F.col("next_close"), 2)
    excess_loss = F.when(
        loss > F.col("at_risk"), round_half_up(loss - F.col("at_risk"), 2)
    )
    return (
        end_of_day.withColumn("next_close", F.lead("close").over(ticker_date_window()))
        .filter(F.isnotnull("next_close") & F.isnotnull("at_risk"))
        .withColumn("excess", excess_loss)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("tests"),
            F.count("excess").alias("breaches"),
            (F.count("excess") / F.count("*")).alias("breach_rate"),
            F.max("excess").alias("worst_excess"),
        )
    )


def max_drawdown(quotes: Timeline) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery timestamps.

    Quotes are grouped into drawdown periods by the latest prior peak. The quote that regains the peak
    ends the period, so a single aggregation finds both trough and recovery without a self-join.
    """
    close = F.col("close")
    timestamp = F.col("timestamp")
    with_peaks = quotes.max_before(
        last_peak=F.struct(close, timestamp),
        first_peak=F.struct(close, (-F.unix_micros(timestamp)).alias("age"), timestamp),
    ).rows()
    peak = F.col("last_peak.close")
    drawdowns = with_peaks.groupBy(
        "ticker", F.col("last_peak.timestamp").alias("spell")
    ).agg(
        F.max(1 - close / peak).alias("depth"),
        F.max(peak).alias("peak_close"),
        F.max("first_peak.timestamp").alias("peak_at"),
        F.min_by(timestamp, F.struct(close, timestamp)).alias("trough_at"),
        F.min(F.when(close >= peak, timestamp)).alias("recovered_at"),
    )
    detail_columns = ["peak_close", "peak_at", "trough_at", "recovered_at"]
    severity = F.when(
        F.col("depth") > 0, F.struct("depth", -F.unix_micros("trough_at"))
    )
    return (
        drawdowns.groupBy("ticker")
        .agg(
            F.greatest(F.max("depth"), F.lit(0.0)).alias("max_drawdown"),
            F.max_by(F.struct(*detail_columns), severity).alias("worst"),
        )
        .select("ticker", "max_drawdown", "worst.*")
    )


def with_previous_volatility(quotes: Timeline) -> Timeline:
    """Add the indicators and ``previous_volatility``, the previous quote's ``volatility_7d``."""

    def add_window_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        previous_volatility = F.lag("volatility_7d").over(window)
        return add_indicators(df, window).withColumn(
            "previous_volatility", previous_volatility
        )

    return quotes.rolling(add_window_columns, before=LOOKBACK)


def volatility_alerts(quotes: Timeline) -> DataFrame:
    """Return the quotes where a ticker's volatility rises from a lower tier into ELEVATED or HIGH."""
    df = with_previous_volatility(quotes).rows()
    return df.filter(
        (F.col("previous_volatility") < ELEVATED_THRESHOLD)
        & (F.col("volatility_7d") >= ELEVATED_THRESHOLD)
    )


def risk_tier_transitions(quotes: Timeline) -> DataFrame:
    """Compute tier transition counts and probabilities per sector, skipping quotes with no prior tier."""
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("sector", "from_tier")
    )
    return (
        with_previous_volatility(quotes)
        .rows()
        .filter(F.isnotnull("previous_volatility"))
        .groupBy(
            "sector",
            risk_tier(F.col("previous_volatility")).alias("from_tier"),
            F.col("risk_tier").alias("to_tier"),
        )
        .agg(F.count("*").alias("transitions"))
        .withColumn("probability", F.col("transitions") / outgoing_total)
    )


def high_risk_episodes(quotes: Timeline) -> DataFrame:
    """Find consecutive runs of ELEVATED or HIGH volatility. Open runs include the ticker's latest quote."""

    def add_window_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_last = F.lead("timestamp").over(window).isNull()
        return add_indicators(df.withColumn("is_last", is_last), window)

    is_high_risk = F.col("volatility_7d") >= ELEVATED_THRESHOLD
    return (
        quotes.rolling(add_window_columns, before=LOOKBACK, after=1)
        .last_before(last_calm=F.when(~is_high_risk, F.col("timestamp")))
        .rows()
        .filter(is_high_risk)
        .groupBy("ticker", "last_calm")
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("quotes"),
            F.max("volatility_7d").alias("peak_volatility"),
            F.max("value_at_risk_1d").alias("peak_var"),
            F.bool_or("is_last").alias("is_open"),
        )
        .drop("last_calm")
    )
