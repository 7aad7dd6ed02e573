"""Size-balanced sharding by range partitioning on sampled splitters.

Each record is keyed by a seeded hash of its text followed by a hash of its id, which gives a pseudorandom
order with identical texts adjacent. Keys are sampled in proportion to their size, the sample quantiles
split the key space into ranges, and exact statistics are computed per range. Ranges that are too large for
a task, or too coarse at a shard boundary, are resampled and split. A shard consists of consecutive ranges.

Only samples and per-range statistics are collected to the driver. Their size scales with the number of
shards and shuffle partitions, not with the number of records.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.arrays import run_start_mask, columns_to_numpy, sizes_to_offsets
from quotelake.llm.corpus import store
from quotelake.operators.skew import HotKeys
from quotelake.session import get_shuffle_partitions
from quotelake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

RECORD_OVERHEAD = 16
RANGES_PER_SHARD = 16
RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 16

# A range is oversized when it exceeds this multiple of the target size.
MAX_SKEW_FACTOR = 3

_KEY_DTYPE = np.dtype([("group", np.int64), ("tie", np.int64)])
_INT64_MIN = np.iinfo(np.int64).min


def record_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    documents: DataFrame, num_shards: int, tolerance: float = 0.01, seed: int = 0
) -> DataFrame:
    """Add a ``shard`` id from 0 to ``num_shards - 1`` and ``slot``, the contiguous 0-based index within it.

    Each shard's size in bytes deviates from the mean by at most ``tolerance`` (relative) or one record,
    whichever is larger. A record larger than a shard is weighted as exactly one shard, so it does not leave
    other shards empty. Identical texts are colocated unless their total size exceeds both the largest
    record and the tolerance.

    Null text is treated as empty. Null ids, duplicate ids and duplicate rows are allowed, but the result is
    deterministic only if ids are unique. Existing ``shard`` and ``slot`` columns are overwritten and all
    others are preserved. If the input is empty or has fewer rows than shards, unused shards stay empty.
    """
    spark = documents.sparkSession
    keyed_df = documents.select(
        F.xxhash64(F.lit(seed), F.coalesce("text", F.lit(""))).alias("group"),
        F.xxhash64("doc_id").alias("tie"),
        record_size().alias("size"),
        F.struct("*").alias("row"),
    )
    if hot_keys := HotKeys.find(keyed_df, "tie"):
        # Give rows with a hot id unique tiebreakers so they can be split. Materialize to keep them stable.
        hot_df = keyed_df.filter(hot_keys.is_hot()).withColumn(
            "tie", F.monotonically_increasing_id()
        )
        keyed_df = keyed_df.filter(~hot_keys.is_hot()).union(store(hot_df, "numbered"))
    keys_df = keyed_df.groupBy("group", "tie").agg(
        F.count("*").alias("rows"), F.max("size").alias("size")
    )
    keys_df = store(keys_df, "keys")
    if keys_df.isEmpty():
        return documents.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})

    num_tasks = get_shuffle_partitions(spark)
    ranges = _split_key_ranges(
        _add_weights(keys_df, num_shards), num_shards, num_tasks, tolerance
    )
    routing_df = spark.createDataFrame(
        _build_routing_table(ranges, num_shards, num_tasks)
    )
    task_row_number = F.row_number().over(
        Window.partitionBy("task").orderBy("group", "tie")
    )
    preceding_starts = F.filter("shard_starts", lambda start: start <= F.col("rank"))
    sharded_row = (
        F.col("row")
        .withField(
            "shard", (F.col("first_shard") + F.size(preceding_starts) - 1).cast("int")
        )
        .withField("slot", F.col("rank") - F.array_max(preceding_starts))
    )
    return (
        keyed_df.withColumn("range", _lookup_range_id(ranges.low))
        .join(F.broadcast(routing_df), "range", "left")
        .repartitionById(num_tasks, "task")
        .withColumn("rank", F.col("task_start") + task_row_number - 1)
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to new ``shard=N`` directories, with files sorted by slot.

    Each task holds a contiguous key range, so it writes to few shards, and large shards are written in parallel.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True)
class _KeyRanges:
    """Statistics for consecutive key ranges: min and max key, row count, total weight and max record weight."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    weight: np.ndarray
    heaviest: np.ndarray

    def shard_ends(self, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the range index and fractional offset within it of each ideal boundary between shards."""
        weight_offsets = sizes_to_offsets(self.weight)
        ideal_ends = np.arange(1, num_shards) * (weight_offsets[-1] / num_shards)
        range_ids = np.searchsorted(weight_offsets, ideal_ends, "right") - 1
        return (
            range_ids,
            (ideal_ends - weight_offsets[range_ids]) / self.weight[range_ids],
        )


def _add_weights(keys_df: DataFrame, num_shards: int) -> DataFrame:
    """Add ``weight``, the total bytes per key, with each record capped at the size of one shard."""
    bytes_left = keys_df.select(F.sum(F.col("rows") * F.col("size"))).first()[0]
    shards_left = num_shards
    largest_keys = (
        keys_df.orderBy(F.desc("size")).select("size", "rows").take(num_shards)
    )
    for size, row_count in largest_keys:
        if size * shards_left <= bytes_left or size * row_count == bytes_left:
            break
        bytes_left = bytes_left - size * row_count
        shards_left = shards_left - row_count
    size_cap = max(bytes_left // shards_left, 1)
    capped_size = F.least("size", F.lit(size_cap))
    return keys_df.withColumns(
        {"size": capped_size, "weight": capped_size * F.col("rows")}
    )


def _split_key_ranges(
    keys_df: DataFrame, num_shards: int, num_tasks: int, tolerance: float
) -> _KeyRanges:
    ranges = _collect_range_stats(keys_df, F.lit(0))
    total_weight = ranges.weight.sum()
    target_weight = total_weight / max(
        RANGES_PER_SHARD * num_shards, RANGES_PER_TASK * num_tasks
    )
    for attempt in itertools.count():
        limit = np.full(len(ranges.low), MAX_SKEW_FACTOR * target_weight)
        # Refine a shard boundary only once the range containing it is within the skew limit.
        ends, _ = ranges.shard_ends(num_shards)
        limit[ends[ranges.weight[ends] <= MAX_SKEW_FACTOR * target_weight]] = (
            tolerance * total_weight / num_shards
        )
        multi_group = ranges.low["group"] != ranges.high["group"]
        splittable = multi_group | (
            (ranges.low != ranges.high) & (ranges.weight > ranges.heaviest.max())
        )
        oversized = splittable & (ranges.weight > limit)
        if not oversized.any():
            return ranges
        num_splits = np.where(
            oversized, np.ceil(MAX_SKEW_FACTOR * ranges.weight / limit), 0
        )
        splitters = np.union1d(
            ranges.low, _sample_splitters(keys_df, ranges, num_splits, attempt)
        )
        ranges = _collect_range_stats(keys_df, _lookup_range_id(splitters))


def _collect_range_stats(keys_df: DataFrame, range_id: Column) -> _KeyRanges:
    key = F.struct("group", "tie")
    stats_df = keys_df.groupBy(range_id.alias("range")).agg(
        *(
            agg_fn(key)[field]
            for agg_fn in (F.min, F.max)
            for field in _KEY_DTYPE.names
        ),
        F.sum("rows"),
        F.sum("weight"),
        F.max("size"),
    )
    _, *columns = (
        column.to_numpy() for column in stats_df.toArrow().sort_by("range").columns
    )
    return _KeyRanges(_pack_keys(*columns[:2]), _pack_keys(*columns[2:4]), *columns[4:])


def _sample_splitters(
    keys_df: DataFrame, ranges: _KeyRanges, num_splits: np.ndarray, attempt: int
) -> np.ndarray:
    """Sample keys that split each range into roughly ``num_splits`` subranges of equal weight."""
    rates = SAMPLES_PER_RANGE * num_splits / ranges.weight
    rates_df = keys_df.sparkSession.createDataFrame(
        pa.table({"range": np.arange(len(rates)), "rate": rates})
    )
    random_value = (
        F.shiftrightunsigned(F.xxhash64(F.lit(attempt), "group", "tie"), 11) / 2.0**53
    )
    sample = (
        keys_df.withColumn("range", _lookup_range_id(ranges.low))
        .join(F.broadcast(rates_df), "range")
        .filter(random_value < F.col("weight") * F.col("rate"))
        .select("range", "group", "tie", "weight")
        .toArrow()
        .sort_by([("group", "ascending"), ("tie", "ascending")])
    )
    range_ids, group, tie, weight = columns_to_numpy(sample, *sample.column_names)
    sample_weights = np.maximum(weight * rates[range_ids], 1)
    mask = run_start_mask(range_ids, np.cumsum(sample_weights) // SAMPLES_PER_RANGE)
    low = ranges.low[range_ids[mask]]
    high = ranges.high[range_ids[mask]]
    group = group[mask]
    tie = tie[mask]
    # Split ranges with multiple texts on text boundaries. Never split at a range's lower bound.
    multi_group = low["group"] != high["group"]
    group = group + (multi_group & (group == low["group"]))
    return _pack_keys(
        group, np.where(multi_group, _INT64_MIN, tie + (tie == low["tie"]))
    )


def _build_routing_table(
    ranges: _KeyRanges, num_shards: int, num_tasks: int
) -> pa.Table:
    """Map each range to its task, that task's starting rank, and the shards the range overlaps."""
    ranks = sizes_to_offsets(ranges.rows)
    ends, fraction = ranges.shard_ends(num_shards)
    # Only single-key ranges (duplicates that no splitter can separate) are split by row count.
    single_key = ranges.low[ends] == ranges.high[ends]
    offsets = np.where(
        single_key,
        np.floor(fraction * ranges.rows[ends] + 0.5),
        (fraction >= 0.5) * ranges.rows[ends],
    )
    shard_starts = np.append(0, ranks[ends] + offsets.astype(np.int64))
    first, last = (
        np.searchsorted(shard_starts, rank, "right") - 1
        for rank in (ranks[:-1], ranks[1:] - 1)
    )
    weight_offsets = sizes_to_offsets(ranges.weight)
    task_ids = (weight_offsets[:-1] / weight_offsets[-1] * num_tasks).astype(np.int32)
    return pa.table(
        {
            "range": np.arange(len(task_ids)),
            "task": task_ids,
            "task_start": ranks[np.searchsorted(task_ids, task_ids)],
            "first_shard": first,
            "shard_starts": [
                shard_starts[begin : end + 1] for begin, end in zip(first, last)
            ],
        }
    )


def _pack_keys(group: np.ndarray, tie: np.ndarray) -> np.ndarray:
    return np.column_stack([group, tie]).view(_KEY_DTYPE).ravel()


def _lookup_range_id(splitters: np.ndarray) -> Column:
    @F.arrow_udf("long")
    def search(group: pa.Array, tie: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                splitters, _pack_keys(group.to_numpy(), tie.to_numpy()), "right"
            )
            - 1
        )

    # Make the join key non-nullable, or Spark would evaluate the UDF a second time in a null filter.
    return F.coalesce(search("group", "tie"), F.lit(0))
