"""Pack tokenized documents into sequences using best-fit bin packing on a length histogram.

Pieces of equal length are interchangeable, as are sequences with equal free space. Best-fit decreasing can
therefore run on counts and produce the same packing as it would piece by piece (Krell et al.,
"Efficient sequence packing without cross-contamination", 2021). The size of the plan depends only on the
sequence length. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.corpus import store
from quotelake.llm.tokens import ID_TYPE, token_ids
from quotelake.operators.skew import HotKeys


class Slots(NamedTuple):
    """Slot assignments in consecutive sequences for a rank range of equal-length pieces."""

    length: int
    first_rank: int
    last_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def split_into_pieces(
    documents_df: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32 values). All pieces except a document's last are full. Null or empty
    text yields one piece containing ``end_id``. Every row is treated as a document, regardless of its
    ID or text length. Other columns are ignored.
    """
    end_token = F.lit(np.array([end_id], ID_TYPE).tobytes())
    encoded_df = documents_df.select(
        "doc_id", F.concat(token_ids("text", tokenizer_path), end_token).alias("all")
    )
    bytes_per_piece = capacity * ID_TYPE.itemsize
    starts = F.sequence(F.lit(1), F.length("all"), F.lit(bytes_per_piece))
    exploded_pieces = F.posexplode(
        F.transform(starts, lambda start: F.substring("all", start, bytes_per_piece))
    )
    return encoded_df.select("doc_id", exploded_pieces.alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def pack(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` (consecutive from 0) and an ``offset`` within that sequence.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are preserved,
    but existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns no rows.
    Assignments are deterministic unless IDs are null or duplicated; sequence sizes always are.
    """
    spark = pieces_df.sparkSession
    pieces_df = store(pieces_df, "pieces")
    histogram = dict(pieces_df.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    columns = (
        np.array(plan_slots(histogram, capacity), np.int64)
        .reshape(-1, len(Slots._fields))
        .T
    )
    plan_df = spark.createDataFrame(pa.table(list(columns), Slots._fields))

    relative_rank = F.col("rank") - F.col("first_rank")
    slot_index = relative_rank % F.col("per_sequence")
    sequence_id = F.col("first_sequence") + (
        (relative_rank - slot_index) / F.col("per_sequence")
    ).cast("long")
    offset = F.col("first_offset") + slot_index * F.col("length")
    return (
        _rank_within_length(pieces_df, histogram)
        .join(F.broadcast(plan_df), "length")
        .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .select(
            F.col("row")
            .withField("sequence_id", sequence_id)
            .withField("offset", offset)
            .alias("row")
        )
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Build a best-fit decreasing packing plan from the piece count for each length.

    The sequence with the least free space that fits a piece remains the best fit until it cannot hold
    another, so a whole run of sequences with that free space is filled in one step.
    """
    plan, runs, next_id = [], [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            best_fit_index = bisect_left(runs, (length,))
            if best_fit_index < len(runs):
                free_space, first_id, n_sequences = runs.pop(best_fit_index)
            else:
                free_space = capacity
                first_id = next_id
                n_sequences = -(-remaining // (capacity // length))
                next_id += n_sequences
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    rank + n_filled * per_sequence - 1,
                    per_sequence,
                    first_id,
                    capacity - free_space,
                )
            )
            rank += n_filled * per_sequence
            insort(runs, (free_space - per_sequence * length, first_id, n_filled))
            if n_filled < n_sequences:
                insort(runs, (free_space, first_id + n_filled, n_sequences - n_filled))
    return plan


def _rank_within_length(
    pieces_df: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Assign each piece a zero-based rank among pieces of the same length.

    The n pieces of a length are salted into sqrt(n) buckets (``lot``), so neither the row numbering within
    a bucket nor the running total across buckets processes more than about sqrt(n) rows, even for skewed
    lengths. For null or hot IDs, the hash also includes the row index in the stored table.
    """
    bucket_counts = {
        "length": list(histogram),
        "lots": [math.isqrt(count) for count in histogram.values()],
    }
    bucket_counts_df = pieces_df.sparkSession.createDataFrame(
        pa.table(bucket_counts), "length long, lots long"
    )
    is_null_or_hot = F.isnull("doc_id") | HotKeys.find(pieces_df, "doc_id").is_hot()
    salt_hash = F.xxhash64(
        "doc_id", "piece", F.when(is_null_or_hot, F.col("_metadata.row_index"))
    )
    salted_df = (
        pieces_df.select(
            "doc_id",
            "piece",
            "length",
            salt_hash.alias("draw"),
            F.struct("*").alias("row"),
        )
        .join(F.broadcast(bucket_counts_df), "length")
        .withColumn("lot", F.pmod("draw", "lots"))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    bucket_offsets_df = (
        salted_df.groupBy("length", "lot")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lot").orderBy("doc_id", "piece")
    )
    return (
        salted_df.withColumn("in_lot", rank_in_bucket)
        .join(bucket_offsets_df, ["length", "lot"])
        .select("row", "length", (F.col("before") + F.col("in_lot") - 1).alias("rank"))
    )
