"""Filter out documents that are too short, repetitive, or outliers for their language and source.

Two fixed rules are applied first. Documents that pass are described by a few ratio features, and a robust
baseline is fitted per language and source. A source of tables or code is therefore compared with its own
distribution, and low-quality documents cannot skew the baseline while they are less than half of a source.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import apply_in_slices, from_buffers, sizes_to_offsets
from quotelake.llm.corpus import document_key, store
from quotelake.llm.outliers import chi_square_quantile, add_robust_distances
from quotelake.llm.words import Words, is_space
from quotelake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_other_marks",
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of exact counts over the whole text. All counts are 0 for a null text.

    - ``n_words``: words, and ``word_chars``: the code points in them
    - ``n_symbols``: characters in ``SYMBOLS``
    - ``n_lines``: non-blank lines, split on line feeds, and ``n_dup_lines``: duplicates of an earlier one
    - ``n_repeat_words``: words in a trigram that occurs more than once in the text
    - ``n_capitals``: A to Z, and ``n_other_marks``: the other ASCII characters in words, except a to z
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return apply_in_slices(_compute_statistics, texts)

    return statistics_udf(text)


def assess_quality(
    documents: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    confidence: float = 0.9999,
) -> DataFrame:
    """Return ``doc_id``, ``text_statistics``, ``base_failed``, ``distance`` and ``kept`` for each input row.

    A document fails the base rules if it has fewer than ``min_words`` words (including null and empty
    texts) or more than ``max_repeat_percent`` of them are repeated. It then has a null distance and is
    excluded from the fit. Any other document is kept if its robust Mahalanobis ``distance`` within its
    ``lang`` and ``source`` is at most the ``confidence`` quantile for normally distributed data. A null
    language or source is treated like any other value. Duplicate texts count once in the fit and get the
    same result. Groups of up to eight distinct texts have no outliers, and length alone never makes a
    document an outlier. Ids may be null or duplicated, other columns are ignored, and empty input
    produces empty output.
    """
    assessments = _assess_documents(
        documents, min_words, max_repeat_percent, confidence
    )
    return assessments.select(
        "key.doc_id", *STATISTICS, "base_failed", "distance", "kept"
    )


def drop_low_quality(
    documents: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    confidence: float = 0.9999,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their columns."""
    assessments = _assess_documents(
        documents, min_words, max_repeat_percent, confidence
    )
    rejected_keys = store(
        assessments.filter(~F.col("kept")).select("key").distinct(), "rejected"
    )
    keyed_df = documents.select(
        document_key(_group_key()).alias("key"), F.struct("*").alias("row")
    )
    return keyed_df.join(rejected_keys, "key", "left_anti").select("row.*")


def _quality_features() -> list[tuple[Column, float]]:
    """Return (feature, minimum scale) pairs. The minimum is the natural variation of ordinary prose."""

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        # The arcsine square root transform gives small and large proportions the same sampling variance.
        return F.asin(F.sqrt(F.col(numerator) / F.greatest(denominator, F.lit(1))))

    return [
        (F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)), 0.08),
        (arcsine_ratio("n_symbols", "word_chars"), 0.05),
        (arcsine_ratio("n_capitals", "word_chars"), 0.08),
        (arcsine_ratio("n_other_marks", "word_chars"), 0.08),
        (arcsine_ratio("n_dup_lines", "n_lines"), math.pi / 16),
        (arcsine_ratio("n_repeat_words", "n_words"), math.pi / 16),
    ]


def _group_key() -> Column:
    return F.to_json(F.struct("lang", "source"))


def _assess_documents(
    documents: DataFrame, min_words: int, max_repeat_percent: int, confidence: float
) -> DataFrame:
    counts_df = documents.select(
        document_key(_group_key()).alias("key"),
        _group_key().alias("group"),
        text_statistics("text").alias("counts"),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    stats_df = counts_df.select(
        "key", "group", "counts.*", F.monotonically_increasing_id().alias("row")
    )
    stats_df = store(stats_df.withColumn("base_failed", base_failed), "statistics")

    features, min_scales = zip(*_quality_features())
    scored_df = add_robust_distances(
        stats_df.filter(~F.col("base_failed")),
        features,
        min_scales,
        "key.version",
        "row",
    )
    is_inlier = F.col("distance") <= chi_square_quantile(confidence, len(features))
    assessed_df = scored_df.withColumns(
        {"kept": is_inlier, "distance": F.sqrt("distance")}
    )
    rejected_df = stats_df.filter("base_failed").withColumn("kept", F.lit(False))
    return assessed_df.unionByName(rejected_df, allowMissingColumns=True)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    data = words.data

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_offsets))

    is_symbol = np.logical_or.reduce([data == byte for byte in SYMBOLS])
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    word_bytes = np.diff(sizes_to_offsets(words.ends - words.starts)[words.first])
    n_lines, n_distinct_lines = _line_counts(words)
    counts = {
        "n_words": words.counts,
        "word_chars": word_bytes - count_per_text(data & 0xC0 == 0x80),
        "n_symbols": count_per_text(is_symbol),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capitals": count_per_text(is_upper),
        "n_other_marks": count_per_text(
            (data < 0x80) & ~(is_symbol | is_upper | is_lower | is_space(data))
        ),
    }
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode the values as integer codes below ``len(values)``, with one code per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    offsets = np.unique(np.concatenate([words.text_offsets, newlines, newlines + 1]))
    non_blank_idx = np.flatnonzero(np.diff(np.searchsorted(words.starts, offsets)))
    doc_idx = np.searchsorted(words.text_offsets, offsets[non_blank_idx], "right") - 1
    line_codes = _dictionary_encode(
        from_buffers(words.data, offsets).take(non_blank_idx)
    )
    _, first_idx = np.unique(doc_idx * len(line_codes) + line_codes, return_index=True)
    n_texts = len(words.counts)
    return np.bincount(doc_idx, minlength=n_texts), np.bincount(
        doc_idx[first_idx], minlength=n_texts
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    codes = _dictionary_encode(words.strings)
    prefix, starts = words.windows(REPEAT_WINDOW)
    for offset in range(REPEAT_WINDOW):
        prefix = _dictionary_encode(prefix * len(codes) + codes[starts + offset])
        is_repeated = np.bincount(prefix)[prefix] > 1
        prefix = prefix[is_repeated]
        starts = starts[is_repeated]
    covered = np.zeros(len(codes), bool)
    covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.diff(sizes_to_offsets(covered)[words.first])
