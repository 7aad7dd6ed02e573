"""Forecasts of volatility, trained on what was known before a cut-off and scored from then on.

Features look only backwards, and a case is trained on only if its outcome also precedes the cut-off.
"""

import datetime
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.signals import ELEVATED_THRESHOLD
from quotelake.operators.timeline import Timeline
from quotelake.plans.cleaning import QUOTE_KEY
from quotelake.plans.daily import ticker_date_window
from quotelake.plans.indicators import LOOKBACK, SHORT_FRAME, add_indicators
from quotelake.workspace import materialize

HORIZON = 7

_LONG_WINDOW_SIZE = 30


def forecast_volatility(returns: DataFrame, cutoff: datetime.date) -> DataFrame:
    """The ``predicted`` deviation of the next seven daily returns, beside ``actual`` and ``naive``.

    A linear regression combines the logarithms of short, medium and long-run volatility. The logarithm
    keeps a few bad ticks from dominating the fit and makes the forecast a median, which is what
    minimises the absolute error. Without any training case, the last 30 returns stand in for a fit.
    """
    days = ticker_date_window()
    short = days.rowsBetween(1 - HORIZON, 0)
    long = days.rowsBetween(1 - _LONG_WINDOW_SIZE, 0)
    measures = {
        "naive": F.stddev_samp("return").over(short),
        "monthly": F.stddev_samp("return").over(long),
        "typical_monthly": _robust_scale("return", long),
        "typical_ever": _robust_scale(
            "return", days.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    cases = materialize(
        returns.select("ticker", "date", "return")
        .withColumns(
            {
                **measures,
                "actual": F.stddev_samp("return").over(days.rowsBetween(1, HORIZON)),
                "known_on": F.lead("date", HORIZON).over(days),
                "seen": F.row_number().over(days),
            }
        )
        .filter((F.col("seen") >= _LONG_WINDOW_SIZE) & F.isnotnull("known_on")),
        "volatility-cases",
    )
    features = {name: _bounded_log(F.col(name)) for name in measures}
    training = cases.filter(F.col("known_on") < cutoff)
    if training.isEmpty():
        predicted = F.col("monthly")
    else:
        labelled = training.withColumns(
            {**features, "label": _bounded_log(F.col("actual"))}
        )
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(labelled)
        model = LinearRegression(solver="normal", regParam=0.01).fit(vectors)
        predicted = F.exp(
            _linear_predictor(model.intercept, model.coefficients, features)
        )
    return cases.filter(F.col("date") >= cutoff).select(
        "ticker", "date", "actual", "naive", predicted.alias("predicted")
    )


def forecast_high_risk(quotes: Timeline, cutoff: datetime.date) -> DataFrame:
    """The ``probability`` that a ticker is ELEVATED or HIGH seven quotes later, beside that ``label``.

    The features are put on a coarse grid and equal cases are counted, so the logistic regression
    iterates over a table whose size does not grow with the number of quotes. No regression exists
    without both labels; the probability is then the smoothed share of the training cases' one label.
    """
    rows = quotes.rolling(_add_risk_features, before=LOOKBACK, after=HORIZON).rows()
    features = {
        name: F.rint(_bounded_log(F.col(name)) * 4) / 4
        for name in ("close", "volatility_7d", "typical_volatility", "typical_wait")
    }
    cases = materialize(
        rows.filter(F.isnotnull("volatility_7d") & F.isnotnull("known_at")).select(
            *QUOTE_KEY, "known_at", "label", *features
        ),
        "risk-cases",
    )
    grid = cases.filter(F.col("known_at") < cutoff).withColumns(features)
    training = materialize(grid.groupBy("label", *features).count(), "risk-grid")
    labels = dict(training.groupBy("label").sum("count").collect())
    if len(labels) < 2:
        probability = F.lit((labels.get(1, 0) + 1) / (sum(labels.values()) + 2))
    else:
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(training)
        # The penalty weighs as much as one case, so a fit on a few stays cautious.
        penalty = 1 / sum(labels.values())
        model = LogisticRegression(weightCol="count", regParam=penalty, tol=1e-4).fit(
            vectors
        )
        probability = 1 / (
            1 + F.exp(-_linear_predictor(model.intercept, model.coefficients, features))
        )
    return cases.filter(F.col("timestamp") >= cutoff).select(
        *QUOTE_KEY, "label", probability.alias("probability")
    )


def _add_risk_features(quotes: DataFrame, window: WindowSpec) -> DataFrame:
    seconds = F.unix_seconds("timestamp")
    recent = window.rowsBetween(SHORT_FRAME - 1 - LOOKBACK, 0)
    is_risky = (F.col("volatility_7d") >= ELEVATED_THRESHOLD).cast("int")
    waits = quotes.withColumn("wait", seconds - F.lag(seconds).over(window))
    return add_indicators(waits, window).withColumns(
        {
            "typical_volatility": _robust_scale("volatility_7d", recent),
            "typical_wait": _robust_scale("wait", recent),
            "label": F.lead(is_risky, HORIZON).over(window),
            "known_at": F.lead("timestamp", HORIZON).over(window),
        }
    )


def _robust_scale(name: str, frame: WindowSpec) -> Column:
    """The squared mean of square roots: a scale that single outliers hardly move."""
    return F.avg(F.sqrt(F.abs(name))).over(frame) ** 2


def _bounded_log(size: Column) -> Column:
    return F.least(F.log(size + 1e-4), F.lit(math.log(1e12)))


def _linear_predictor(
    intercept: float, coefficients, features: dict[str, Column]
) -> Column:
    """A fitted model as a column expression, so that scoring stays in generated code."""
    terms = [
        float(weight) * feature
        for weight, feature in zip(coefficients, features.values())
    ]
    return sum(terms, F.lit(intercept))
