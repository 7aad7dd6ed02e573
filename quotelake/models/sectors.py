"""Infer a ticker's sector from the co-movement of its returns with other tickers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.workspace import materialize

MIN_RETURNS = 60

# Soft-clip returns at this multiple of the ticker's median absolute return, so bad ticks do not dominate.
_CLIP = 3.0


def get_latest_known_sectors(quotes: DataFrame) -> DataFrame:
    """Return each ticker's latest sector, trimmed and uppercased, ignoring null, blank and UNKNOWN."""
    return (
        quotes.withColumn("sector", F.upper(F.trim("sector")))
        .filter(~F.col("sector").isin("", "UNKNOWN"))
        .groupBy("ticker")
        .agg(F.max_by("sector", "timestamp").alias("known_sector"))
    )


def infer_sectors(returns: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``known_sector`` and ``predicted_sector`` for each ticker with enough daily returns.

    Uses a nearest-centroid classifier. A sector's centroid is the daily mean of its tickers'
    market-adjusted returns, and each ticker is assigned the highest-scoring sector. Scoring is
    leave-one-out: a ticker is excluded from its own sector's centroid, so its label does not leak into
    the prediction and a mismatch suggests that the label may be wrong.
    """
    residuals = _compute_residual_returns(returns).join(labels, "ticker", "left")
    residuals = materialize(residuals, "net-moves")
    tickers = residuals.select("ticker", "known_sector").distinct()
    predicted = F.coalesce("best_match", _leave_one_out_majority_sector(tickers))
    return tickers.join(_find_nearest_centroids(residuals), "ticker", "left").select(
        "ticker", "known_sector", predicted.alias("predicted_sector")
    )


def _compute_residual_returns(returns: DataFrame) -> DataFrame:
    """Scale returns by the ticker's median absolute return, soft-clip, and remove the market component."""
    ticker_window = Window.partitionBy("ticker")
    scale = F.median(F.nullifzero(F.abs("return"))).over(ticker_window)
    scaled = materialize(
        returns.withColumns(
            {"days": F.count("*").over(ticker_window), "move": F.col("return") / scale}
        )
        .filter(F.col("days") >= MIN_RETURNS)
        .select(
            "ticker",
            "date",
            (_CLIP * F.tanh(F.zeroifnull("move") / _CLIP)).alias("move"),
        ),
        "scaled-moves",
    )
    scaled_return = F.col("move")
    market = F.col("market")
    # One row per calendar day is small enough to broadcast at any scale.
    daily_market = F.broadcast(
        scaled.groupBy("date").agg(F.avg(scaled_return).alias("market"))
    )
    beta = F.try_divide(
        F.sum(scaled_return * market).over(ticker_window),
        F.sum(market * market).over(ticker_window),
    )
    return scaled.join(daily_market, "date").select(
        "ticker", "date", (scaled_return - F.zeroifnull(beta) * market).alias("move")
    )


def _find_nearest_centroids(residuals: DataFrame) -> DataFrame:
    centroids = materialize(
        residuals.filter(F.isnotnull("known_sector"))
        .groupBy("date", F.col("known_sector").alias("sector"))
        .agg(F.sum("move").alias("sum"), F.count("*").alias("count")),
        "sector-centroids",
    )
    residual = F.col("move")
    is_member = F.col("sector").eqNullSafe(F.col("known_sector")).cast("int")
    peer_count = F.col("count") - is_member
    # Dividing by the square root of the count gives more weight to days with more peers.
    signal = (F.col("sum") - is_member * residual) / F.sqrt(peer_count)
    return (
        residuals.join(centroids, "date")
        .filter(peer_count > 0)
        .groupBy("ticker", "sector")
        .agg(
            F.try_divide(
                F.sum(residual * signal), F.sqrt(F.sum(signal * signal))
            ).alias("score")
        )
        .groupBy("ticker")
        .agg(F.max_by("sector", F.struct("score", "sector")).alias("best_match"))
    )


def _leave_one_out_majority_sector(tickers: DataFrame) -> Column:
    """Return the most common sector among the other tickers, as a fallback when no dates overlap."""
    sector_counts = tickers.dropna().groupBy("known_sector").count()
    top_sectors = (
        sector_counts.orderBy(F.desc("count"), F.desc("known_sector"))
        .limit(2)
        .collect()
    )
    candidates = [
        F.struct(F.lit(0).alias("others"), F.lit(None).cast("string").alias("sector"))
    ]
    for sector, ticker_count in top_sectors:
        peer_count = ticker_count - F.col("known_sector").eqNullSafe(sector).cast("int")
        candidates.append(
            F.struct(
                peer_count.alias("others"),
                F.when(peer_count > 0, sector).alias("sector"),
            )
        )
    return F.array_max(F.array(*candidates))["sector"]
