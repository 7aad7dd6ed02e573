"""Compute token totals, quantiles and truncation losses from an exact histogram of document lengths.

The corpus is tokenized once. Its histogram has at most sqrt(2 * tokens) rows, and all statistics are
derived from the histogram's tail sums without rescanning the documents.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.corpus import store
from quotelake.llm.tokens import token_count

# Lengths are aggregated in log-scale bands 1.6% wide, so all 64-bit lengths fit in 2,800 bands.
BANDS_PER_E_FOLD = 64


def length_histogram(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per distinct document length in tokens. Null and empty texts have length 0.

    Every row of ``documents_df`` is counted in full, including duplicates. Only ``text`` is read, and
    empty input returns no rows.

    - ``n_tokens`` and ``n_documents``: the length and the number of documents with that length
    - ``longer_documents`` and ``longer_tokens``: the number of longer documents and their total tokens
    - ``total_documents`` and ``total_tokens``: corpus totals
    - ``truncated_tokens``: the tokens remaining if every document is truncated to this length
    - ``quantile``: the fraction of documents at or below this length
    """
    return histogram_from_lengths(
        documents_df.select(token_count("text", tokenizer_path).alias("n_tokens"))
    )


def histogram_from_lengths(lengths_df: DataFrame) -> DataFrame:
    """Build the ``length_histogram`` from a precomputed ``n_tokens`` column."""
    counts_df = store(
        lengths_df.groupBy("n_tokens").agg(F.count("*").alias("n_documents")), "lengths"
    )
    counts_df = counts_df.withColumns(
        {
            "tokens": F.col("n_tokens") * F.col("n_documents"),
            "band": F.floor(F.log1p("n_tokens") * BANDS_PER_E_FOLD),
        }
    )
    preceding_frame = Window.unboundedPreceding, -1
    higher_bands_window = Window.orderBy(F.desc("band")).rowsBetween(*preceding_frame)
    all_bands_window = higher_bands_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_window = (
        Window.partitionBy("band")
        .orderBy(F.desc("n_tokens"))
        .rowsBetween(*preceding_frame)
    )
    bands_df = (
        counts_df.groupBy("band")
        .agg(F.sum("n_documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .select(
            "band",
            _null_to_zero(F.sum("documents").over(higher_bands_window)).alias(
                "documents_above"
            ),
            _null_to_zero(F.sum("tokens").over(higher_bands_window)).alias(
                "tokens_above"
            ),
            F.sum("documents").over(all_bands_window).alias("total_documents"),
            F.sum("tokens").over(all_bands_window).alias("total_tokens"),
        )
    )
    tail_sums_df = counts_df.join(F.broadcast(bands_df), "band").select(
        "n_tokens",
        "n_documents",
        (
            F.col("documents_above")
            + _null_to_zero(F.sum("n_documents").over(band_window))
        ).alias("longer_documents"),
        (
            F.col("tokens_above") + _null_to_zero(F.sum("tokens").over(band_window))
        ).alias("longer_tokens"),
        "total_documents",
        "total_tokens",
    )
    return tail_sums_df.withColumns(
        {
            "truncated_tokens": _kept_tokens_at_limit(F.col("n_tokens")),
            "quantile": _cumulative_documents() / F.col("total_documents"),
        }
    )


def truncated_totals(histogram_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``cut_documents``, ``kept_tokens`` and ``lost_tokens`` for each ``context_limit``.

    An empty corpus returns no rows.
    """
    limit = F.col("context_limit")
    within_limit = F.col("n_tokens") <= limit
    kept_tokens = F.min(
        F.when(within_limit, _kept_tokens_at_limit(limit)).otherwise(
            limit * F.col("total_documents")
        )
    )
    truncated_documents = F.when(within_limit, F.col("longer_documents")).otherwise(
        F.col("total_documents")
    )
    return (
        histogram_df.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy("context_limit")
        .agg(
            F.min(truncated_documents).alias("cut_documents"),
            kept_tokens.alias("kept_tokens"),
            (F.max("total_tokens") - kept_tokens).alias("lost_tokens"),
        )
    )


def length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` that covers at least that fraction of documents."""
    exact_probabilities = F.array(
        *(F.lit(Decimal(str(probability))) for probability in probabilities)
    )
    return (
        histogram_df.withColumn("share", F.explode(exact_probabilities))
        .filter(_cumulative_documents() >= F.col("share") * F.col("total_documents"))
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _null_to_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def _cumulative_documents() -> Column:
    return F.col("total_documents") - F.col("longer_documents")


def _kept_tokens_at_limit(limit: Column) -> Column:
    """Return the number of tokens remaining after truncating every document to ``limit``.

    Exact for limits between this row's length and the next length; an overestimate for larger limits.
    """
    return (
        F.col("total_tokens")
        - F.col("longer_tokens")
        + limit * F.col("longer_documents")
    )
