"""Detect hot keys that are too large for one task, and salt joins on them to avoid stragglers."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quotelake.session import get_shuffle_partitions

MIN_PIECE_ROWS_SETTING = "spark.quotelake.minPieceRows"
DEFAULT_MIN_PIECE_ROWS = 10_000

# Pieces are hash-partitioned, so each partition needs several for the load to balance.
PIECES_PER_PARTITION = 8
HOT_KEY_MIN_PIECES = 4


@dataclass(frozen=True)
class HotKeys:
    """The values of ``key`` that should be split into pieces of ``piece_rows`` rows, and their sizes.

    Hot keys only affect how work is distributed. Results never depend on which keys are listed.
    """

    key: str
    piece_rows: int
    sizes: Mapping[str | int, int]

    @classmethod
    def find(
        cls, df: DataFrame, key: str, weight: Column | int = 1, floor: int | None = None
    ) -> Self:
        """Count rows per key and return the keys that exceed half the mean shuffle partition size.

        At most two keys per partition can be hot, which bounds the data collected to the driver. Pass a
        ``weight`` if each row represents, or will expand into, that many rows. ``floor`` is the minimum
        number of rows per piece and defaults to the session setting.
        """
        spark = df.sparkSession
        floor = floor or int(
            spark.conf.get(MIN_PIECE_ROWS_SETTING, str(DEFAULT_MIN_PIECE_ROWS))
        )
        num_pieces = PIECES_PER_PARTITION * get_shuffle_partitions(spark)
        observation = Observation()
        largest_keys = (
            df.groupBy(key)
            .agg(F.sum(F.lit(weight)).alias("_load"))
            .observe(observation, F.sum("_load").alias("load"))
            .filter(F.isnotnull(key) & (F.col("_load") > HOT_KEY_MIN_PIECES * floor))
            .orderBy(F.desc("_load"))
            .limit(num_pieces // HOT_KEY_MIN_PIECES)
            .collect()
        )
        piece_rows = (
            max(floor, math.ceil(observation.get["load"] / num_pieces))
            if largest_keys
            else floor
        )
        sizes = {
            value: size
            for value, size in largest_keys
            if size > HOT_KEY_MIN_PIECES * piece_rows
        }
        return cls(key, piece_rows, sizes)

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def is_hot(self) -> Column:
        return F.col(self.key).isNotNull() & F.col(self.key).isin(list(self.sizes))

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Add ``_pieces``, the number of pieces to split the row's key into (1 unless the key is hot)."""
        piece_counts = [
            math.ceil(size / self.piece_rows) for size in self.sizes.values()
        ]
        counts_table = pa.table({self.key: list(self.sizes), "_pieces": piece_counts})
        joined_df = df.join(
            F.broadcast(df.sparkSession.createDataFrame(counts_table)), self.key, "left"
        )
        return joined_df.select(
            *df.columns, F.coalesce("_pieces", F.lit(1)).alias("_pieces")
        )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    hot_keys: HotKeys | None,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting each hot key of ``df`` across several tasks.

    The salt is derived from the hash of ``salt_by``, so it is deterministic across task retries. Only
    the ``lookup_df`` rows of hot keys are replicated.
    """
    if not hot_keys:
        return df.join(lookup_df, list(join_keys), how)
    num_pieces = F.col("_pieces")
    salted_df = hot_keys.with_pieces(df).withColumn(
        "_salt", F.pmod(F.hash(salt_by), num_pieces)
    )
    replicated_df = hot_keys.with_pieces(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_pieces - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop(
        "_salt", "_pieces"
    )
