"""Sector-level and market-wide analytics."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numbers import percent_change, has_variation
from quotelake.operators.neighbors import nearest_neighbors
from quotelake.operators.ranks import median_of, middle_ranks, compute_value_ranks
from quotelake.operators.top import top_n_per_key
from quotelake.operators.vectors import dot, compute_moments
from quotelake.plans.daily import (
    DAYS_PER_YEAR,
    MIN_RETURNS,
    daily_returns,
    build_return_vectors,
)
from quotelake.workspace import materialize

# 2^14 registers give a standard error of 0.8% with sketches of at most 16 KB.
SKETCH_PRECISION = 14


def sector_daily_returns(closes: DataFrame, base_level: float = 100) -> DataFrame:
    """Compute market-cap-weighted sector returns and compound them into an index from ``base_level``.

    Sector and weight are taken at the start of each return period, as for a portfolio held over it.
    """
    weight = F.col("previous_market_cap").cast("double")
    growth = F.product(1 + F.col("weighted_return"))
    return (
        daily_returns(closes, "sector", "market_cap")
        .filter(F.isnotnull("previous_sector") & (weight > 0))
        .groupBy(F.col("previous_sector").alias("sector"), "date")
        .agg(
            F.count("*").alias("tickers"),
            (F.sum(weight * F.col("return")) / F.sum(weight)).alias("weighted_return"),
        )
        .withColumn(
            "index_level",
            base_level * growth.over(Window.partitionBy("sector").orderBy("date")),
        )
    )


def sector_top_movers(returns: DataFrame, count: int = 3) -> DataFrame:
    """Return the top ``count`` tickers by absolute daily return for each sector and day."""
    returns_with_pct = returns.withColumn(
        "return_pct", percent_change(F.col("close"), F.col("previous_close"))
    )
    order_by = [F.abs("return_pct").desc(), "ticker"]
    return top_n_per_key(
        returns_with_pct, ["date", "sector"], order_by, count, "mover_rank"
    ).select("date", "sector", "mover_rank", "ticker", "close", "return_pct")


def market_breadth(returns: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners and the advance-decline line, by sector and market-wide."""
    close = F.col("close")
    previous_close = F.col("previous_close")
    counts = returns.groupingSets([["date", "sector"], ["date"]], "date", "sector").agg(
        F.when(F.grouping("sector") == 1, "market").otherwise("sector").alias("scope"),
        F.count_if(close > previous_close).alias("advancers"),
        F.count_if(close < previous_close).alias("decliners"),
        F.count_if(close == previous_close).alias("unchanged"),
    )
    running_window = Window.partitionBy("scope", "sector").orderBy("date")
    ad_line = (
        F.sum(F.col("advancers") - F.col("decliners"))
        .over(running_window)
        .alias("advance_decline_line")
    )
    return counts.select(
        "date", "scope", "sector", "advancers", "decliners", "unchanged", ad_line
    )


def market_beta(returns: DataFrame) -> DataFrame:
    """Fit an OLS regression of each ticker's daily returns on the equal-weighted market return."""
    market_returns = returns.groupBy("date").agg(F.avg("return").alias("market"))
    market_varies = has_variation("market")
    # One row per calendar day is small enough to broadcast at any scale.
    return (
        returns.join(F.broadcast(market_returns), "date")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("return_days"),
            F.when(market_varies, F.regr_slope("return", "market")).alias("beta"),
            F.when(market_varies, F.regr_intercept("return", "market")).alias("alpha"),
            F.when(
                market_varies & has_variation("return"), F.regr_r2("return", "market")
            ).alias("r_squared"),
        )
        .filter(F.col("return_days") >= MIN_RETURNS)
    )


def market_factor_loadings(returns: DataFrame, year: int) -> DataFrame:
    """Compute each ticker's loading on the leading eigenvector of the return correlation matrix.

    The ticker-by-ticker matrix is never built. It shares its nonzero eigenvalues with the day-by-day Gram
    matrix of the same vectors, which Spark aggregates in one pass and which has 366 rows at any scale.
    Projecting each ticker onto the Gram matrix's leading eigenvector gives its loading.
    """
    vectors = materialize(build_return_vectors(returns, year), "return-vectors")
    count, vector_sum, gram = compute_moments(vectors, DAYS_PER_YEAR)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_eigenvalue = float(eigenvalues[-1])
    top_eigenvector = eigenvectors[:, -1]
    if vector_sum @ top_eigenvector < 0:
        top_eigenvector = -top_eigenvector
    return vectors.select(
        "ticker",
        F.try_divide(dot(top_eigenvector), F.sqrt(F.lit(top_eigenvalue))).alias(
            "loading"
        ),
        F.try_divide(F.lit(top_eigenvalue), F.lit(count)).alias("explained_share"),
    )


def similar_tickers(returns: DataFrame, year: int, count: int = 5) -> DataFrame:
    """Find each ticker's ``count`` nearest neighbors by similarity of daily returns in ``year``."""
    return nearest_neighbors(
        build_return_vectors(returns, year), "ticker", DAYS_PER_YEAR, count
    )


def volume_profile(curated: DataFrame) -> DataFrame:
    """Aggregate volume, price range and volume spike statistics by weekday and hour."""
    group_keys = ["day_of_week", "hour"]
    quotes = materialize(
        curated.select(
            *group_keys, "ticker", "volume", "volume_spike", "intraday_range_pct"
        ),
        "volumes",
    )
    medians = (
        compute_value_ranks(quotes, group_keys, "volume", near=middle_ranks())
        .groupBy(*group_keys)
        .agg(median_of("volume").alias("median_volume"))
    )
    return (
        quotes.groupBy(*group_keys)
        .agg(
            F.count("*").alias("quotes"),
            F.count_distinct("ticker").alias("tickers"),
            F.sum("volume_spike").alias("spikes"),
            F.avg("volume").alias("avg_volume"),
            F.avg("intraday_range_pct").alias("avg_range_pct"),
        )
        .join(medians, group_keys)
    )


def daily_ticker_sketches(quotes: DataFrame) -> DataFrame:
    """Compute each day's quote count and a mergeable HyperLogLog sketch of its tickers."""
    return quotes.groupBy("year", "month", "date").agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg("ticker", SKETCH_PRECISION).alias("sketch"),
    )


def active_tickers(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into quote counts and approximate distinct tickers per day, month and year."""
    period_starts = {
        "day": F.col("date"),
        "month": F.trunc("date", "month"),
        "year": F.trunc("date", "year"),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.select(
            F.explode(periods).alias("period_type", "period_start"), "records", "sketch"
        )
        .groupBy("period_type", "period_start")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_tickers"),
        )
    )


def move_percentiles(curated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate price change percentiles per sector and month, with rank error at most ``1 / accuracy``."""
    quantiles = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = F.percentile_approx(
        "price_change_pct", list(quantiles.values()), accuracy
    )
    return (
        curated.filter(F.isnotnull("price_change_pct"))
        .groupBy("sector", "year", "month")
        .agg(
            F.count("*").alias("moves"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
