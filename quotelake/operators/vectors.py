"""Operations on sparse vectors stored in the array columns ``positions`` and ``values``."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)


def to_matrix(vectors: pd.DataFrame, width: int, fill: float = 0.0) -> np.ndarray:
    """Convert sparse vectors to a dense matrix with one row per vector."""
    matrix = np.full((len(vectors), width), fill)
    if len(vectors):
        row_indices = np.repeat(np.arange(len(vectors)), vectors["positions"].map(len))
        col_indices = np.concatenate(vectors["positions"].to_list())
        matrix[row_indices, col_indices] = np.concatenate(vectors["values"].to_list())
    return matrix


def to_packed_matrix(vectors: pa.Table, fill: float = 0.0) -> np.ndarray:
    """Convert sparse vectors to a dense matrix with one row per vector, omitting unused positions."""
    used_positions, col_indices = np.unique(
        pc.list_flatten(vectors["positions"]), return_inverse=True
    )
    row_indices = pc.list_parent_indices(vectors["positions"]).to_numpy()
    matrix = np.full((len(vectors), len(used_positions)), fill)
    matrix[row_indices, col_indices] = pc.list_flatten(vectors["values"]).to_numpy()
    return matrix


def dot(dense_vector: np.ndarray) -> Column:
    """Return the dot product of each row's sparse vector with ``dense_vector``."""
    entries = F.lit(dense_vector)
    products = F.zip_with(
        "positions", "values", lambda position, value: F.get(entries, position) * value
    )
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def compute_moments(
    vectors: DataFrame, width: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the number of vectors, their sum, and the sum of their outer products.

    Each task computes partial sums, which Spark then adds element-wise. The amount of data collected to
    the driver depends only on ``width``.
    """
    size = width + 1

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack([to_matrix(batch, width), np.ones(len(batch))])
            sums += augmented.T @ augmented
        nonzero_indices = np.flatnonzero(sums)
        yield pd.DataFrame(
            {"entry": nonzero_indices, "part": sums.flat[nonzero_indices]}
        )

    totals = (
        vectors.select("positions", "values")
        .mapInPandas(compute_partial_sums, "entry long, part double")
        .groupBy("entry")
        .agg(F.sum("part").alias("total"))
        .toArrow()
    )
    sums = np.zeros((size, size))
    sums.flat[totals["entry"].to_numpy()] = totals["total"].to_numpy()
    return int(sums[width, width]), sums[width, :width], sums[:width, :width]
