"""Cluster tickers into segments by price level, volume and volatility."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numbers import is_finite, has_variation
from quotelake.plans.daily import MIN_RETURNS, ticker_date_window
from quotelake.workspace import materialize

FEATURES = ("log_price", "log_volume", "log_volatility")


def build_ticker_profiles(quotes: DataFrame) -> DataFrame:
    """Compute the log of each ticker's mean close, mean volume and daily return volatility.

    A ticker is dropped if it has too few returns, its returns are constant, or a feature overflows.
    """
    daily_stats = quotes.groupBy("ticker", "date").agg(
        F.count("*").alias("quotes"),
        F.sum("close").alias("closes"),
        F.sum(F.col("volume").cast("double")).alias("volumes"),
        F.max_by("close", "timestamp").alias("close"),
    )
    return (
        daily_stats.withColumn(
            "return", F.col("close") / F.lag("close").over(ticker_date_window()) - 1
        )
        .groupBy("ticker")
        .agg(
            F.log(F.sum("closes") / F.sum("quotes")).alias("log_price"),
            F.log(F.sum("volumes") / F.sum("quotes")).alias("log_volume"),
            F.log(F.stddev_samp("return")).alias("log_volatility"),
            (has_variation("return") & (F.count("return") >= MIN_RETURNS)).alias(
                "is_measured"
            ),
        )
        .filter(
            F.col("is_measured") & is_finite("log_price") & is_finite("log_volatility")
        )
        .select("ticker", *FEATURES)
    )


def segment_tickers(
    quotes: DataFrame, num_segments: int = 4, num_runs: int = 2
) -> DataFrame:
    """Return each ticker's profile and ``segment``, assigned by k-means on the standardized profiles.

    K-means can converge to a poor local optimum, so the lowest-cost model of several seeded runs is used.
    """
    profiles = materialize(build_ticker_profiles(quotes), "ticker-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="profile").transform(
        profiles
    )
    scaler = StandardScaler(inputCol="profile", outputCol="features", withMean=True)
    scaled = scaler.fit(vectors).transform(vectors)
    models = [
        KMeans(
            k=num_segments, predictionCol="segment", maxIter=100, tol=1e-3, seed=seed
        ).fit(scaled)
        for seed in range(num_runs)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select("ticker", *FEATURES, "segment")
