"""Watchlist analytics: feed coverage and portfolio risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.signals import Z_95
from quotelake.functions.text import normalize_ticker
from quotelake.models import risk_parity
from quotelake.operators.components import connected_components
from quotelake.operators.correlation import (
    correlate_within_groups,
    build_correlation_edges,
)
from quotelake.operators.skew import HotKeys, salted_join
from quotelake.plans.daily import (
    DAYS_PER_YEAR,
    MIN_RETURNS,
    filter_by_year,
    build_return_vectors,
)
from quotelake.workspace import materialize


def get_distinct_members(watchlists: DataFrame) -> DataFrame:
    """Return the distinct normalized tickers in each watchlist."""
    entries = watchlists.select("watchlist_id", normalize_ticker().alias("ticker"))
    return entries.filter(F.col("ticker") != "").distinct()


def coverage(members: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the quote count and latest quote for each watchlist member, including those with no quotes."""
    quote_stats = quotes.groupBy("ticker").agg(
        F.count("*").alias("quotes"),
        F.max("timestamp").alias("last_timestamp"),
        F.max_by("close", "timestamp").alias("last_close"),
    )
    return _join_to_members(members, quote_stats, how="left").select(
        "watchlist_id",
        "ticker",
        F.zeroifnull("quotes").alias("quotes"),
        "last_timestamp",
        "last_close",
    )


def equal_weight_risk(members: DataFrame, returns: DataFrame, year: int) -> DataFrame:
    """Compute volatility, VaR and worst daily return for each watchlist as an equal-weighted portfolio."""
    returns_in_year = filter_by_year(returns, year).select("ticker", "date", "return")
    member_counts = members.groupBy("watchlist_id").agg(F.count("*").alias("members"))
    risk = (
        _join_to_members(members, returns_in_year, fan_out=DAYS_PER_YEAR)
        .groupBy("watchlist_id", "date")
        .agg(F.avg("return").alias("return"))
        .groupBy("watchlist_id")
        .agg(
            F.count("*").alias("return_days"),
            F.avg("return").alias("mean_return"),
            F.stddev_samp("return").alias("volatility"),
            F.min("return").alias("worst_return"),
        )
        .filter(F.col("return_days") >= MIN_RETURNS)
    )
    return member_counts.join(risk, "watchlist_id").withColumn(
        "var_95", Z_95 * F.col("volatility")
    )


def correlations(members: DataFrame, returns: DataFrame) -> DataFrame:
    """Correlate the daily returns of ticker pairs that share a watchlist, over their common dates."""
    pairs = correlate_within_groups(
        _build_member_series(members, returns), "watchlist_id", "ticker", MIN_RETURNS
    )
    return pairs.toDF(
        "ticker_a", "ticker_b", "shared_lists", "common_days", "correlation"
    )


def comovement_groups(
    members: DataFrame, returns: DataFrame, min_correlation: float = 0.6
) -> DataFrame:
    """Group watchlist tickers into the connected components of their return correlation graph."""
    member_series = _build_member_series(members, returns)
    edges = build_correlation_edges(
        member_series, "watchlist_id", "ticker", MIN_RETURNS, min_correlation
    )
    labels = materialize(connected_components(edges), "components")
    groups = materialize(
        labels.groupBy("label").agg(
            F.min("node").alias("smallest"), F.count("*").alias("size")
        ),
        "component-sizes",
    )
    node_groups = salted_join(
        labels, groups, ["label"], HotKeys.find(groups, "label", F.col("size")), "node"
    )
    ticker_groups = node_groups.withColumnRenamed("node", "ticker")
    return (
        members.select("ticker")
        .distinct()
        .join(ticker_groups, "ticker", "left")
        .select(
            "ticker",
            F.coalesce("smallest", "ticker").alias("group_ticker"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def risk_parity_weights(members: DataFrame, returns: DataFrame, year: int) -> DataFrame:
    """Compute the weights that give every ticker in a watchlist an equal risk contribution."""
    column_mapping = {"watchlist_id": "portfolio", "ticker": "asset"}
    holdings = _join_to_members(
        members, build_return_vectors(returns, year), fan_out=DAYS_PER_YEAR
    )
    weights = risk_parity.risk_parity_weights(
        holdings.withColumnsRenamed(column_mapping), DAYS_PER_YEAR
    )
    return weights.toDF(*column_mapping, "weight")


def alert_summary(members: DataFrame, alerts: DataFrame) -> DataFrame:
    """Summarize volatility alerts per watchlist member, aggregating once per ticker before the join."""
    alert_stats = alerts.groupBy("ticker").agg(
        F.count("*").alias("alerts"),
        F.min("timestamp").alias("first_alert"),
        F.max("timestamp").alias("last_alert"),
        F.max_by("volatility_7d", "timestamp").alias("last_volatility"),
    )
    return _join_to_members(members, alert_stats).select(
        "watchlist_id", *alert_stats.columns
    )


def _build_member_series(members: DataFrame, returns: DataFrame) -> DataFrame:
    """Join each member to a sparse vector of its daily returns, bounded to one entry per calendar day."""
    observations = F.collect_list(F.struct(F.unix_date("date").alias("day"), "return"))
    series = (
        returns.groupBy("ticker")
        .agg(
            observations["day"].alias("positions"),
            observations["return"].alias("values"),
        )
        .filter(F.size("positions") >= MIN_RETURNS)
    )
    return _join_to_members(members, series, fan_out=DAYS_PER_YEAR)


def _join_to_members(
    members: DataFrame, ticker_data: DataFrame, how: str = "inner", fan_out: int = 1
) -> DataFrame:
    """Join ticker data to watchlist members, salting tickers that are on many watchlists to avoid skew."""
    hot_keys = HotKeys.find(members, "ticker", fan_out)
    return salted_join(members, ticker_data, ["ticker"], hot_keys, "watchlist_id", how)
