"""Compute the linear recurrence ``y = decay * previous y + input`` over a timeline.

Spark has no recursive window, so pandas scans each slice starting from zero. Because the recurrence is
linear, the carry-in from earlier slices can be added afterwards, decayed by each row's position in the
slice.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.slices import SLICE_COLUMN
from quotelake.operators.timeline import Timeline
from quotelake.schemas import LONG, struct
from quotelake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)


def compute_decayed_sums(
    timeline: Timeline, decays: Mapping[str, float], keep: Sequence[str] = ()
) -> DataFrame:
    """Replace each input column named in ``decays`` with its exponentially decayed running sum.

    Decay factors must be strictly between 0 and 1. A null input contributes nothing and stays null. The
    result contains the key, the time column, the ``keep`` columns and the sums.
    """
    key, time_col = timeline.key, timeline.time
    input_df = timeline.sliced_rows().select(
        *timeline.slice_key, time_col, *keep, *decays
    )

    def scan_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by(time_col)
        columns = {name: table[name] for name in table.column_names}
        sums = {
            name: _decayed_cumsum(table[name], decay) for name, decay in decays.items()
        }
        return pa.table({**columns, **sums, "_place": np.arange(1, len(table) + 1)})

    def compute_local_sums(df: DataFrame) -> DataFrame:
        schema = struct(df.schema.toNullable(), _place=LONG)
        return df.groupBy(*timeline.slice_key).applyInArrow(scan_slice, schema)

    sums_df = compute_local_sums(input_df)
    if timeline.slices:
        carry_in_df = _compute_carry_in(
            compute_local_sums(input_df.where(timeline.slices.hot.is_hot())),
            key,
            decays,
        )
        corrections = {
            name: F.zeroifnull(f"_inherited_{name}") * F.pow(F.lit(decay), "_place")
            for name, decay in decays.items()
        }
        sums_df = sums_df.join(carry_in_df, timeline.slice_key, "left").withColumns(
            {name: F.col(name) + correction for name, correction in corrections.items()}
        )
    return sums_df.select(key, time_col, *keep, *decays)


def _decayed_cumsum(values: pa.ChunkedArray, decay: float) -> pa.Array:
    """Return the decayed cumulative sum of ``values``, preserving nulls.

    ``ewm`` weights every value except the first by ``1 - decay``, so the inputs are scaled to compensate.
    """
    scaled = values.fill_null(0.0).to_numpy().copy()
    scaled[1:] /= 1 - decay
    sums = pd.Series(scaled).ewm(alpha=1 - decay, adjust=False).mean()
    return pa.array(sums.to_numpy(), mask=values.is_null().to_numpy())


def _compute_carry_in(
    local_sums_df: DataFrame, key: str, decays: Mapping[str, float]
) -> DataFrame:
    """Return each slice's carry-in: the running sums at the end of the previous slice."""
    position = F.col("_place")
    slice_length = F.count("*")
    end_sum_exprs = []
    for name, decay in decays.items():
        non_null_position = F.when(F.isnotnull(name), position)
        end_sum = F.max_by(name, non_null_position) * F.pow(
            F.lit(decay), slice_length - F.max(non_null_position)
        )
        end_sum_exprs.append(F.zeroifnull(end_sum).alias(f"_inherited_{name}"))
    end_sums_df = local_sums_df.groupBy(key, SLICE_COLUMN).agg(
        slice_length.alias("_rows"), *end_sum_exprs
    )

    def propagate_carry(slices_pdf: pd.DataFrame) -> pd.DataFrame:
        slices_pdf = slices_pdf.sort_values(SLICE_COLUMN)
        for name, decay in decays.items():
            carry_ins = [0.0]
            for row_count, local_sum in zip(
                slices_pdf["_rows"], slices_pdf[f"_inherited_{name}"]
            ):
                carry_ins.append(carry_ins[-1] * decay**row_count + local_sum)
            slices_pdf[f"_inherited_{name}"] = carry_ins[:-1]
        return slices_pdf

    return end_sums_df.groupBy(key).applyInPandas(propagate_carry, end_sums_df.schema)
