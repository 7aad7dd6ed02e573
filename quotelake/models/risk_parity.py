"""Risk parity (equal risk contribution) portfolio weights.

The covariance of two assets is ``damping`` times the dot product of their unit return vectors ``u``,
times both volatilities; an asset's own variance is not damped. Let ``x`` be weight times volatility
and ``y = sum(x * u)`` the portfolio's return vector. Equal risk contributions then require

    x * ((1 - damping) * x + damping * dot(u, y)) = 1

for every asset, which gives each ``x`` in closed form once ``y`` is known. Newton's method solves for
``y``, which has one entry per day regardless of the number of assets, and needs only sums over assets.
Small portfolios are solved in a single task. For large ones, Spark aggregates the sums each iteration.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.vectors import to_matrix, to_packed_matrix
from quotelake.session import get_shuffle_partitions
from quotelake.tasks import pickle_module_by_value
from quotelake.workspace import materialize

pickle_module_by_value(__name__)

_MAX_STEPS = 200
_WEIGHTS_SCHEMA = "portfolio long, asset string, weight double"
_SEARCH_STATE_SCHEMA = (
    "portfolio long, best array<double>, step array<double>, cost double, done boolean"
)


@dataclass(frozen=True)
class _NewtonSearch:
    """State of Newton's method with backtracking line search; the next trial point is ``best + step``."""

    best: np.ndarray
    step: np.ndarray
    cost: float = np.inf
    done: bool = False

    @property
    def trial(self) -> np.ndarray:
        return self.best + self.step

    def advance(self, sums: np.ndarray) -> Self:
        """Accept the trial point if the cost does not increase; otherwise halve the step.

        ``sums`` is the output of ``_sum_objective_terms`` at the trial point.
        """
        trial, num_dims = self.trial, len(self.best)
        cost = trial @ trial / 2 + sums[0]
        if cost > self.cost + 1e-12 * (abs(self.cost) + trial @ trial):
            return _NewtonSearch(self.best, self.step / 2, self.cost)
        gradient = trial - sums[1 : num_dims + 1]
        hessian = np.eye(num_dims) + sums[num_dims + 1 :].reshape(num_dims, num_dims)
        step = -np.linalg.solve(hessian, gradient)
        return _NewtonSearch(trial, step, cost, bool(np.linalg.norm(step) < 1e-7))


def risk_parity_weights(
    holdings: DataFrame, num_dims: int, damping: float = 0.9, task_assets: int = 20_000
) -> DataFrame:
    """Compute a positive ``weight`` per ``asset``, summing to 1 within each ``portfolio``.

    ``holdings`` must also contain each asset's ``volatility`` and its sparse unit vector in
    ``positions`` and ``values``. Each task processes at most about ``task_assets`` assets at a time.
    """
    holdings = materialize(holdings, "holdings")
    chunk_counts = holdings.groupBy("portfolio").agg(
        F.ceil(F.count("*") / task_assets).alias("chunks")
    )
    large_portfolios = chunk_counts.where(F.col("chunks") > 1)
    if large_portfolios.isEmpty():
        return _solve_small_portfolios(holdings, damping)
    large_portfolios = materialize(large_portfolios, "large-portfolios")
    small_results = _solve_small_portfolios(
        holdings.join(large_portfolios, "portfolio", "left_anti"), damping
    )
    return small_results.unionByName(
        _solve_large_portfolios(holdings, large_portfolios, num_dims, damping)
    )


def _solve_exposures(
    unit_vectors: np.ndarray, y: np.ndarray, damping: float
) -> np.ndarray:
    """Solve each asset's quadratic for its positive root ``x``, avoiding catastrophic cancellation."""
    linear_coef = damping * (unit_vectors @ y)
    stable_sum = np.sqrt(linear_coef**2 + 4 * (1 - damping)) + np.abs(linear_coef)
    return np.where(linear_coef > 0, 2 / stable_sum, stable_sum / (2 * (1 - damping)))


def _sum_objective_terms(
    unit_vectors: np.ndarray, y: np.ndarray, damping: float
) -> np.ndarray:
    """Sum the assets' terms of the convex cost, gradient and Hessian at ``y`` into one flat array."""
    x = _solve_exposures(unit_vectors, y, damping)
    specific_variance = (1 - damping) * x**2
    cost = (np.log(x) + specific_variance / 2).sum() / damping
    curvature = damping * x**2 / (1 + specific_variance)
    return np.concatenate(
        [
            [cost],
            x @ unit_vectors,
            ((unit_vectors.T * curvature) @ unit_vectors).ravel(),
        ]
    )


def _solve_small_portfolios(holdings: DataFrame, damping: float) -> DataFrame:
    def solve_portfolio(assets: pa.Table) -> pa.Table:
        # Use QR to reduce to at most one dimension per asset while preserving all dot products.
        unit_vectors = np.linalg.qr(to_packed_matrix(assets).T, mode="r").T
        search = _NewtonSearch(*np.zeros((2, unit_vectors.shape[1])))
        for _ in _newton_iterations():
            search = search.advance(
                _sum_objective_terms(unit_vectors, search.trial, damping)
            )
            if search.done:
                break
        weights = (
            _solve_exposures(unit_vectors, search.trial, damping)
            / assets["volatility"].to_numpy()
        )
        return assets.select(["portfolio", "asset"]).append_column(
            "weight", [weights / weights.sum()]
        )

    repartitioned = holdings.repartition(
        get_shuffle_partitions(holdings.sparkSession), "portfolio"
    )
    return repartitioned.groupBy("portfolio").applyInArrow(
        solve_portfolio, _WEIGHTS_SCHEMA
    )


def _solve_large_portfolios(
    holdings: DataFrame, portfolios: DataFrame, num_dims: int, damping: float
) -> DataFrame:
    chunked_holdings = materialize(
        holdings.join(portfolios, "portfolio").withColumn(
            "chunk", F.pmod(F.xxhash64("asset"), "chunks")
        ),
        "chunked-holdings",
    )
    chunk_keys = portfolios.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )

    def map_chunks(states: DataFrame, func, schema: str) -> DataFrame:
        """Apply ``func(assets, trial)`` to every chunk of the portfolios in ``states``."""
        assets = chunked_holdings.join(states, "portfolio", "left_semi").groupBy(
            "portfolio", "chunk"
        )
        chunk_states = chunk_keys.join(states, "portfolio").groupBy(
            "portfolio", "chunk"
        )
        return assets.cogroup(chunk_states).applyInPandas(
            lambda chunk, state: func(chunk, _read_search_state(state).trial), schema
        )

    def compute_partial_sums(assets: pd.DataFrame, trial: np.ndarray) -> pd.DataFrame:
        sums = _sum_objective_terms(to_matrix(assets, num_dims), trial, damping)
        nonzero_idx = np.flatnonzero(sums)
        portfolio = assets["portfolio"].iloc[0]
        return pd.DataFrame(
            {"portfolio": portfolio, "entry": nonzero_idx, "part": sums[nonzero_idx]}
        )

    def update_state(state: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        search = _read_search_state(state)
        if not search.done:
            sums = np.zeros(1 + num_dims + num_dims**2)
            sums[totals["entry"]] = totals["total"]
            search = search.advance(sums)
        return pd.DataFrame(
            [{"portfolio": state["portfolio"].iloc[0], **asdict(search)}]
        )

    def compute_chunk_weights(assets: pd.DataFrame, trial: np.ndarray) -> pd.DataFrame:
        weights = (
            _solve_exposures(to_matrix(assets, num_dims), trial, damping)
            / assets["volatility"]
        )
        return assets[["portfolio", "asset"]].assign(weight=weights)

    zero_vector = F.array_repeat(F.lit(0.0), num_dims)
    states = portfolios.select("portfolio").withColumns(
        {
            "best": zero_vector,
            "step": zero_vector,
            "cost": F.lit(np.inf),
            "done": F.lit(False),
        }
    )
    for _ in _newton_iterations():
        partial_sums = map_chunks(
            states.where(~F.col("done")),
            compute_partial_sums,
            "portfolio long, entry long, part double",
        )
        totals = partial_sums.groupBy("portfolio", "entry").agg(
            F.sum("part").alias("total")
        )
        cogrouped = states.groupBy("portfolio").cogroup(totals.groupBy("portfolio"))
        states = materialize(
            cogrouped.applyInPandas(update_state, _SEARCH_STATE_SCHEMA), "newton-step"
        )
        if states.where(~F.col("done")).isEmpty():
            break

    weights = materialize(
        map_chunks(states, compute_chunk_weights, _WEIGHTS_SCHEMA), "unscaled-weights"
    )
    weight_sums = materialize(
        weights.groupBy("portfolio").agg(F.sum("weight").alias("sum")), "weight-sums"
    )
    return weights.join(weight_sums, "portfolio").select(
        "portfolio", "asset", (F.col("weight") / F.col("sum")).alias("weight")
    )


def _read_search_state(state: pd.DataFrame) -> _NewtonSearch:
    row = state.iloc[0]
    return _NewtonSearch(row["best"], row["step"], row["cost"], bool(row["done"]))


def _newton_iterations() -> Iterator[int]:
    """Yield iteration indices, then raise at the limit so that callers never use unconverged weights."""
    yield from range(_MAX_STEPS)
    raise ArithmeticError(
        f"Risk parity weights did not converge in {_MAX_STEPS} steps."
    )
