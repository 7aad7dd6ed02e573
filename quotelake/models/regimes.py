"""Detect calm and turbulent regimes in a ticker's daily returns.

A two-state hidden Markov model is fitted per ticker with Baum-Welch. Both states model returns with a
zero-mean Student's t distribution and differ only in scale; the heavy tails make the fit robust to a
single bad tick. Series length is bounded by the number of calendar days, and each task vectorizes the
fit over a matrix with one row per ticker.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.plans.daily import MIN_RETURNS
from quotelake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

CALM, TURBULENT = "CALM", "TURBULENT"

_DEGREES_OF_FREEDOM = 5.0
_ITERATIONS = 30
_TICKERS_PER_MATRIX = 512
_MIN_SCALE = 1e-9

# Transition pseudocounts, encoding the prior that regimes tend to persist.
_PRIOR_TRANSITIONS = np.array([[19.0, 1.0], [1.0, 19.0]])

# Two states with a scale ratio below this threshold are treated as a single calm regime.
_MIN_CONTRAST = 1.5

_FITTED_SCHEMA = (
    "ticker string, date array<date>, daily_return array<double>, "
    "turbulent_probability array<double>, calm_volatility double, turbulent_volatility double"
)


def volatility_regimes(returns: DataFrame) -> DataFrame:
    """Label each daily return with its ``regime``, ``turbulent_probability`` and ``regime_volatility``.

    Labels use the ticker's full history, so they are retrospective and not forecasts. A ticker with
    too few returns, or without two distinct states, is labelled calm throughout.
    """
    sorted_returns = F.sort_array(F.collect_list(F.struct("date", "return")))
    series = returns.groupBy("ticker").agg(
        sorted_returns["date"].alias("date"),
        sorted_returns["return"].alias("daily_return"),
    )
    daily_cols = ["date", "daily_return", "turbulent_probability"]
    is_turbulent = F.col("turbulent_probability") > 0.5
    volatility = F.when(is_turbulent, F.col("turbulent_volatility")).otherwise(
        F.col("calm_volatility")
    )
    return (
        series.mapInPandas(_fit_batches, _FITTED_SCHEMA)
        .select(
            "ticker",
            "calm_volatility",
            "turbulent_volatility",
            F.inline(F.arrays_zip(*daily_cols)),
        )
        .select(
            "ticker",
            *daily_cols,
            F.when(is_turbulent, TURBULENT).otherwise(CALM).alias("regime"),
            volatility.alias("regime_volatility"),
        )
    )


def _fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), _TICKERS_PER_MATRIX):
            tickers = batch.iloc[start : start + _TICKERS_PER_MATRIX]
            lengths = tickers["daily_return"].map(len).to_numpy()
            returns = np.zeros((len(tickers), lengths.max()))
            returns[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(
                tickers["daily_return"].to_list()
            )
            turbulent_probs, volatilities = _fit_hmm(returns)
            yield tickers.assign(
                turbulent_probability=[
                    row[:length] for row, length in zip(turbulent_probs, lengths)
                ],
                calm_volatility=volatilities[:, 0],
                turbulent_volatility=volatilities[:, 1],
            )


def _fit_hmm(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit an HMM per ticker (row); return daily turbulence probabilities and both state volatilities.

    Returns of exactly zero, from a repeated close or from padding, are treated as missing.
    Otherwise one state would collapse onto those days.
    """
    nu = _DEGREES_OF_FREEDOM
    observed = (returns != 0)[:, :, None]
    squared_returns = returns[:, :, None] ** 2
    median_abs_return = np.ma.median(
        np.ma.masked_equal(np.abs(returns), 0), axis=1
    ).filled(0)
    scales = np.maximum(median_abs_return[:, None] * [0.9, 2.2], _MIN_SCALE)
    transition_counts = np.zeros((len(returns), 2, 2))
    for _ in range(_ITERATIONS):
        kernel_base = 1 + squared_returns / (nu * scales[:, None] ** 2)
        likelihood = np.where(
            observed, kernel_base ** (-(nu + 1) / 2) / scales[:, None] + 1e-300, 1.0
        )
        state_probs, pair_probs = _forward_backward(
            likelihood, _normalize(transition_counts + _PRIOR_TRANSITIONS)
        )
        transition_counts = (pair_probs * observed[:, 1:, None]).sum(axis=1)
        weighted_sum_sq = (
            state_probs * (nu + 1) / (nu * kernel_base) * squared_returns
        ).sum(axis=1)
        scales = np.maximum(
            np.sqrt(weighted_sum_sq / ((state_probs * observed).sum(axis=1) + 1e-12)),
            _MIN_SCALE,
        )

    turbulent_state = scales.argmax(axis=1)
    turbulent_probs = state_probs[np.arange(len(returns)), :, turbulent_state]
    pooled_scale = (
        scales * _normalize((state_probs * observed).sum(axis=1) + 1e-12)
    ).sum(axis=1)
    scales = np.sort(scales, axis=1)
    has_regimes = (observed.sum(axis=1) >= MIN_RETURNS) & (
        scales[:, 1:] >= _MIN_CONTRAST * scales[:, :1]
    )
    scales = np.where(has_regimes, scales, pooled_scale[:, None])
    return turbulent_probs * has_regimes, scales * np.sqrt(nu / (nu - 2))


def _forward_backward(
    likelihood: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior probabilities of each day's state and of each day-to-day transition."""
    forward = np.empty_like(likelihood)
    backward = np.ones_like(likelihood)
    prior = np.full((len(likelihood), 2), 0.5)
    for day in range(likelihood.shape[1]):
        forward[:, day] = _normalize(prior * likelihood[:, day])
        prior = np.einsum("ni,nij->nj", forward[:, day], transitions)
    for day in range(likelihood.shape[1] - 1, 0, -1):
        future_likelihood = likelihood[:, day] * backward[:, day]
        backward[:, day - 1] = _normalize(
            np.einsum("nij,nj->ni", transitions, future_likelihood)
        )
    joint = (
        forward[:, :-1, :, None]
        * transitions[:, None]
        * (likelihood * backward)[:, 1:, None]
    )
    return _normalize(forward * backward), joint / joint.sum(axis=(2, 3), keepdims=True)


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
