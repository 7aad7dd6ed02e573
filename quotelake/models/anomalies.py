"""Per-ticker anomaly scoring for quotes.

The features are price move, range, volume and delay, each transformed to compress heavy tails. Their mean
and covariance are estimated per ticker with a plain aggregation, and the score is the Mahalanobis distance
from that mean. A quote can therefore be flagged solely for an unusual combination of features, such as a
wide range on thin volume.
"""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.times import MICROS_PER_SECOND, micros_between
from quotelake.operators.skew import HotKeys, salted_join
from quotelake.operators.timeline import Timeline
from quotelake.plans.cleaning import QUOTE_KEY
from quotelake.workspace import materialize

FEATURES = ("move", "range", "volume", "delay")

# Square root of the 99.99% quantile of chi-squared(4): 1 in 10,000 normally distributed quotes exceeds it.
ANOMALY_THRESHOLD = 4.85

# Added to every variance so that a constant feature cannot make the covariance matrix singular.
_RIDGE = 1e-3

_MINUTES_PER_SESSION = 390


def anomaly_scores(quotes: Timeline) -> DataFrame:
    """Return each quote's ``anomaly_score``, top contributing feature and anomaly flag."""
    features_df = materialize(_compute_features(quotes), "quote-features")
    baselines_df = materialize(_fit_ticker_baselines(features_df), "ticker-norms")
    joined_df = salted_join(
        features_df,
        baselines_df,
        ["ticker"],
        HotKeys.find(features_df, "ticker"),
        "timestamp",
    )
    # Impute missing features with the mean, which is zero after centring.
    centred_df = joined_df.withColumns(
        {
            name: F.zeroifnull(F.col(name) - F.col("mean")[i])
            for i, name in enumerate(FEATURES)
        }
    )

    def compute_contribution(i: int) -> Column:
        precision_row = [
            F.col("precision")[i * len(FEATURES) + j] for j in range(len(FEATURES))
        ]
        return F.col(FEATURES[i]) * sum(
            entry * F.col(name) for entry, name in zip(precision_row, FEATURES)
        )

    contributions_df = centred_df.withColumns(
        {name: compute_contribution(i) for i, name in enumerate(FEATURES)}
    )
    score = F.sqrt(F.greatest(sum(map(F.col, FEATURES)), F.lit(0.0)))
    top_feature = F.greatest(
        *[
            F.struct(F.col(name).alias("share"), F.lit(name).alias("name"))
            for name in FEATURES
        ]
    )
    return contributions_df.select(
        *QUOTE_KEY,
        "close",
        score.alias("anomaly_score"),
        top_feature["name"].alias("main_feature"),
        (score >= ANOMALY_THRESHOLD).alias("is_anomaly"),
    )


def _compute_features(quotes: Timeline) -> DataFrame:
    """Compute quote features. Returns scale with sqrt(elapsed trading time), so they are normalized by it."""
    lagged_df = quotes.previous(
        previous_close=F.col("close"), previous_time=F.col("timestamp")
    ).rows()
    elapsed_minutes = micros_between("previous_time", "timestamp") / (
        60 * MICROS_PER_SECOND
    )
    trading_minutes = F.least(
        elapsed_minutes, _MINUTES_PER_SESSION * F.ceil(elapsed_minutes / (24 * 60))
    )
    scaled_return = (F.log("close") - F.log("previous_close")) / F.sqrt(
        F.greatest(trading_minutes, F.lit(1.0))
    )
    relative_range = (F.col("high") - F.col("low")) / F.col("open")
    return lagged_df.select(
        *QUOTE_KEY,
        "close",
        _safe_asinh(scaled_return * 1000).alias("move"),
        _safe_asinh(relative_range * 1000).alias("range"),
        F.log("volume").alias("volume"),
        _safe_asinh(
            micros_between("timestamp", "arrived_at") / MICROS_PER_SECOND
        ).alias("delay"),
    )


def _safe_asinh(value: Column) -> Column:
    """Apply asinh (linear near zero, logarithmic in the tails), avoiding Spark's overflow at both extremes."""
    return F.signum(value) * F.asinh(F.least(F.abs(value), F.lit(1e100)))


def _fit_ticker_baselines(features_df: DataFrame) -> DataFrame:
    """Compute each ticker's feature ``mean`` and ``precision`` (inverse covariance, in row-major order)."""
    num_features, ridge = len(FEATURES), _RIDGE

    @F.pandas_udf("array<double>")
    def invert_covariance(covariances: pd.Series) -> pd.Series:
        # Covariances estimated with missing values can have negative eigenvalues, so clip them to zero.
        eigvals, eigvecs = np.linalg.eigh(
            np.stack(covariances).reshape(-1, num_features, num_features)
        )
        scaled = eigvecs / (eigvals.clip(min=0) + ridge)[:, None]
        return pd.Series(
            list((scaled @ eigvecs.swapaxes(1, 2)).reshape(len(eigvecs), -1))
        )

    covariances = [
        F.zeroifnull(F.covar_pop(*sorted(pair))) for pair in product(FEATURES, repeat=2)
    ]
    moments_df = features_df.groupBy("ticker").agg(
        F.array(*map(F.avg, FEATURES)).alias("mean"),
        F.array(*covariances).alias("covariance"),
    )
    return moments_df.select(
        "ticker", "mean", invert_covariance("covariance").alias("precision")
    )
