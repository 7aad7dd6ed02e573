"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Select seeds as the minimizers of each text's word 5-grams, so identical passages get the same seeds.
2. Sort the seeds and match each with its occurrence in the closest earlier document. A passage with a
   million copies therefore yields a million matches, and no single source becomes a hot key.
3. Extract a source excerpt around each match and join it to the matching document.
4. Chain and align the matches within each document (see ``chaining``).
5. Compare each seed that still has uncovered words nearby with all its earlier occurrences (see
   ``partners``). Extend the additional spans as far as possible, then remove all passages.

The closest occurrence of a seed may overlap too little to qualify, masking an earlier one that does. Each
seed therefore also carries a hash of every ``min_words``-word n-gram whose first minimizer it is, and is
matched with the closest earlier occurrence of each of those. This finds all exact duplicates before step 5.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quotelake.llm.arrays import (
    apply_in_slices,
    run_start_mask,
    columns_to_numpy,
    from_buffers,
    sizes_to_offsets,
    run_offsets,
    expand_ranges,
    text_slices,
    to_buffers,
    rebatch_by_group,
)
from quotelake.llm.chaining import (
    AlignedSpan,
    find_covering_spans,
    extend_span,
    min_shared_bigrams,
)
from quotelake.llm.corpus import recount_characters, store
from quotelake.llm.partners import further_stretches
from quotelake.llm.words import Words, rolling_hashes
from quotelake.session import get_shuffle_partitions
from quotelake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

_LAST_RANK = np.iinfo(np.int64).max

# Common words are short, so n-grams with fewer bytes per word are used as seeds only if no other is nearby.
_RARE_WORD_BYTES = 5

# A seed's occurrences are hashed into buckets (``lot``) of about this size. Each bucket pair forms a tile.
_LOT_SIZE = 8192

# To limit skew, hot seeds are split into document ranges (``span``), about this many per task. The bounds
# are estimated from a fraction of the documents, with this many samples per range. They only affect how
# the work is partitioned.
_SPANS_PER_TASK = 4
_SAMPLED_SHARE = 0.02
_DRAWS_PER_SPAN = 16

_DOCUMENT_KEYS = ["rank", "version"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "position"]
_SEEDS_SCHEMA = "seed long, rank long, version long, position int, runs binary"
_POSITION_TYPE = "struct<rank long, version long, position int>"
_MATCHES_SCHEMA = f"here {_POSITION_TYPE}, there {_POSITION_TYPE}, open_key long, asks boolean, offers boolean, seed long"
_EXCERPTS_SCHEMA = "rank long, version long, source_id long, source_version long, start long, words binary, seeds binary"
_CONTEXTS_SCHEMA = "seed long, lots int, position int, rank long, version long, n_words long, words binary, covered binary"
_PAIR_KEYS = [*_DOCUMENT_KEYS, "n_words", "source_rank", "source_version"]
_ALIGNED_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in (*_PAIR_KEYS, *AlignedSpan._fields)]
)
_PASSAGE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("start", "end", "source_id", "source_start", "source_end", "edits")
    ]
)
_RANGE_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_SEARCH_RESULT_TYPE = pa.struct(
    [
        ("passages", pa.list_(_PASSAGE_TYPE)),
        ("uncovered", pa.list_(_RANGE_TYPE)),
        ("unfinished", pa.list_(_ALIGNED_SPAN_TYPE)),
    ]
)
_REMOVAL_RESULT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("removed_words", pa.int64()),
        ("passages", pa.list_(_PASSAGE_TYPE)),
    ]
)


@dataclass(frozen=True)
class PassageRules:
    """Passage thresholds: at least ``min_words`` words and at most ``1 - min_similarity`` edits per word.

    Seeds are ``seed_words`` words long, and at least one starts in every window of ``seed_spacing`` words.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 5
    seed_spacing: int = 16

    def __post_init__(self):
        if self.seed_words + self.seed_spacing - 1 > self.min_words:
            raise ValueError(
                "A passage of min_words words must hold seed_spacing runs of seed_words words."
            )


def remove_repeated_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return all rows, with passages that appear in an earlier document removed from ``text``.

    Word comparison ignores ASCII case. ``removed_words`` is the number of words removed, and ``passages``
    lists each match: its ``start`` and ``end`` word offsets in the original text, the ``source_id`` of an
    earlier document containing it, its offsets in that source and the number of ``edits`` between the two.
    Passages may overlap. An insertion of ``min_words`` or more is kept, and the surrounding passage is
    reported in parts. Existing columns with these names are overwritten, ``n_chars`` is updated and all
    other columns are unchanged.

    Documents are ordered by ``doc_id`` (nulls last, ties broken by text hash), so each passage is kept in
    its first document. Rows with the same id and text count as one document, and repeats within a document
    are kept. Null, empty and short texts are returned unchanged, long texts are searched in full, and
    empty input produces empty output.
    """
    keyed_df = documents.select(
        F.coalesce("doc_id", F.lit(_LAST_RANK)).alias("rank"),
        F.xxhash64("text").alias("version"),
        F.struct("*").alias("row"),
    )
    seed_pairs = _build_seed_pairs(keyed_df, rules)
    closest = store(_match_closest_sources(keyed_df, seed_pairs, rules), "closest")
    further = _match_all_earlier_sources(keyed_df, seed_pairs, closest, rules).union(
        closest.select(F.inline("unfinished"))
    )
    further = _join_source_excerpts(keyed_df, store(further, "further"))

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_passages_udf(
        texts: pa.Array, passages: pa.Array, excerpts: pa.Array
    ) -> pa.Array:
        return apply_in_slices(
            partial(_remove_passages, rules=rules), texts, passages, excerpts
        )

    matches = closest.select(*_DOCUMENT_KEYS, "passages").join(
        further, _DOCUMENT_KEYS, "full"
    )
    text = F.when(F.isnotnull("passages") | F.isnotnull("further"), F.col("row.text"))
    updated_row = (
        F.col("row")
        .withField("text", F.coalesce("outcome.text", "row.text"))
        .withField("removed_words", F.col("outcome.removed_words"))
        .withField("passages", F.col("outcome.passages"))
    )
    # Mark as nondeterministic, or Spark copies the UDF into downstream filters with a second Python worker per task.
    result = remove_passages_udf.asNondeterministic()(text, "passages", "further")
    joined_df = keyed_df.join(matches, _DOCUMENT_KEYS, "left").withColumn(
        "outcome", result
    )
    return recount_characters(
        joined_df.select(updated_row.alias("row")).select("row.*"),
        F.col("removed_words") > 0,
    )


def _build_seed_pairs(keyed_df: DataFrame, rules: PassageRules) -> DataFrame:
    """The stored result of ``_pair_up`` for all seeds. Its spans spread a hot seed over many tasks.

    Partitioning by range would do that too, but computes every seed once more to find its borders.
    """
    texts = keyed_df.select(*_DOCUMENT_KEYS, "row.text")
    bounds = _compute_partition_bounds(texts, rules)
    seed_pairs = (
        texts.mapInArrow(
            partial(_partition_seeds, rules=rules, cuts=bounds),
            f"{_SEEDS_SCHEMA}, span int",
        )
        .repartition("seed", "span")
        .sortWithinPartitions("seed", *_POSITION_KEYS)
        .mapInArrow(_pair_seed_occurrences, _MATCHES_SCHEMA)
    )
    return store(seed_pairs, "matches")


def _compute_partition_bounds(
    texts: DataFrame, rules: PassageRules
) -> list[tuple[int, int, int]]:
    """Return the sorted (seed, rank, version) bounds that split hot seeds, scaled to the partition count."""
    spark = texts.sparkSession
    sample_df = texts.sample(_SAMPLED_SHARE, seed=0).mapInArrow(
        partial(_seeds, rules=rules), _SEEDS_SCHEMA
    )
    sample_df = store(sample_df.select("seed", *_DOCUMENT_KEYS), "draws")
    fraction = (
        _DRAWS_PER_SPAN
        * _SPANS_PER_TASK
        * get_shuffle_partitions(spark)
        / max(sample_df.count(), 1)
    )
    sampled_keys = sorted(
        map(tuple, sample_df.sample(min(fraction, 1.0), seed=1).collect())
    )
    keys_by_seed = (
        list(keys) for _, keys in groupby(sampled_keys, key=lambda key: key[0])
    )
    return [
        bound
        for keys in keys_by_seed
        for bound in keys[_DRAWS_PER_SPAN::_DRAWS_PER_SPAN]
    ]


def _match_closest_sources(
    keyed_df: DataFrame, seed_pairs: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return documents with ``passages`` in their closest sources, plus uncovered ranges and unfinished spans."""
    # Both joins take whole rows, so that Spark shuffles the documents once and reuses the result.
    texts = keyed_df.withColumn("row", F.struct("row.doc_id", "row.text"))
    requests = _resolve_seed_matches(seed_pairs).groupBy("there.rank", "there.version")
    request = F.struct("here.*", F.col("there.position").alias("source_position"))
    excerpt = F.struct("source_id", "source_version", "start", "words", "seeds")
    excerpts = (
        texts.join(
            requests.agg(F.collect_set(request).alias("requests")).hint("merge"),
            _DOCUMENT_KEYS,
        )
        .mapInArrow(partial(_extract_excerpts, rules=rules), _EXCERPTS_SCHEMA)
        .groupBy(_DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_set(excerpt)).alias("excerpts"))
    )
    schema = f"rank long, version long, found {from_arrow_type(_SEARCH_RESULT_TYPE).simpleString()}"
    results = texts.join(excerpts.hint("merge"), _DOCUMENT_KEYS).mapInArrow(
        partial(_search_excerpts, rules=rules), schema
    )
    return (
        results.select(*_DOCUMENT_KEYS, "found.*")
        .where(F.size("passages") > 0)
        .distinct()
    )


def _match_all_earlier_sources(
    keyed_df: DataFrame, seed_pairs: DataFrame, closest: DataFrame, rules: PassageRules
) -> DataFrame:
    """Find additional aligned spans by comparing seeds with all their earlier occurrences.

    For a document with an unfinished passage, each seed's first occurrence is also added as a span to
    extend, since the original may contain more of the passage than any single seed's context shows.
    """
    low = F.col("position") - rules.min_words
    high = F.col("position") + rules.seed_words + rules.min_words
    near_uncovered = F.exists(
        "uncovered", lambda words: (words["start"] < high) & (words["end"] > low)
    )
    n_words = F.get("unfinished", 0)["n_words"].alias("n_words")
    occurrences = (
        seed_pairs.where(F.isnotnull("seed"))
        .select("seed", "here.*")
        .join(closest, _DOCUMENT_KEYS, "left")
        .select(
            "seed",
            *_POSITION_KEYS,
            F.coalesce(near_uncovered, F.lit(True)).alias("asks"),
            n_words,
        )
    )
    doc_key = F.struct(*_DOCUMENT_KEYS)
    seed_stats = occurrences.groupBy("seed").agg(
        F.ceil(F.count("*") / _LOT_SIZE).cast("int").alias("lots"),
        F.min(F.struct(*_POSITION_KEYS)).alias("first"),
        F.max(F.when(F.col("asks"), doc_key)).alias("last_asking"),
    )
    occurrences = occurrences.join(seed_stats, "seed")
    first_doc_key = F.struct("first.rank", "first.version")
    span_bounds = (
        F.col(name) + size
        for name in ("position", "first.position")
        for size in (0, rules.seed_words)
    )
    first_occurrence_spans = occurrences.where(
        F.isnotnull("n_words") & (first_doc_key < doc_key)
    ).select(
        *_DOCUMENT_KEYS,
        "n_words",
        "first.rank",
        "first.version",
        *span_bounds,
        F.lit(0),
    )
    candidates = (
        occurrences.where(first_doc_key < F.col("last_asking"))
        .where(F.col("asks") | (doc_key < F.col("last_asking")))
        .groupBy(_DOCUMENT_KEYS)
        .agg(F.collect_set(F.struct("seed", "lots", "position")).alias("places"))
        .join(closest.select(*_DOCUMENT_KEYS, "passages"), _DOCUMENT_KEYS, "left")
    )
    bucket = F.col("lot")
    other_bucket = F.col("other_lot")
    return (
        keyed_df.select(*_DOCUMENT_KEYS, "row.text")
        .join(candidates.hint("merge"), _DOCUMENT_KEYS)
        .mapInArrow(partial(_extract_contexts, rules=rules), _CONTEXTS_SCHEMA)
        .withColumn("lot", F.pmod(F.xxhash64(*_POSITION_KEYS), "lots"))
        .withColumn("other_lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)))
        .withColumn(
            "tile",
            F.least(bucket, other_bucket) * F.col("lots")
            + F.greatest(bucket, other_bucket),
        )
        .repartition(get_shuffle_partitions(keyed_df.sparkSession), "seed", "tile")
        .sortWithinPartitions("seed", "tile", *_POSITION_KEYS)
        .mapInArrow(
            partial(further_stretches, rules=rules), from_arrow_type(_ALIGNED_SPAN_TYPE)
        )
        .union(first_occurrence_spans)
    )


def _join_source_excerpts(keyed_df: DataFrame, spans: DataFrame) -> DataFrame:
    """Collect each document's spans into ``further``, with source excerpts long enough for any extension."""

    @F.arrow_udf("binary")
    def hash_words_udf(texts: pa.Array) -> pa.Array:
        return apply_in_slices(_hash_text_words, texts)

    # A span has fewer edits than words, so its source range is less than twice as long.
    start = F.greatest(
        F.array_min("stretches.source_start") - 2 * F.col("n_words"), F.lit(0)
    )
    size = F.array_max("stretches.source_end") + 2 * F.col("n_words") - start
    excerpt = F.struct(
        F.col("row.doc_id").cast("long").alias("source_id"),
        start.alias("start"),
        F.substring(
            hash_words_udf("row.text"),
            (4 * start + 1).cast("int"),
            (4 * size).cast("int"),
        ).alias("words"),
        F.sort_array("stretches").alias("stretches"),
    )
    source_key_names = {name: f"source_{name}" for name in _DOCUMENT_KEYS}
    return (
        spans.groupBy(_PAIR_KEYS)
        .agg(F.collect_set(F.struct(*AlignedSpan._fields)).alias("stretches"))
        .join(
            keyed_df.withColumnsRenamed(source_key_names),
            list(source_key_names.values()),
        )
        .select(*_DOCUMENT_KEYS, excerpt.alias("excerpt"))
        .groupBy(_DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_set("excerpt")).alias("further"))
    )


def _resolve_seed_matches(seed_pairs: DataFrame) -> DataFrame:
    """Pair each seed occurrence (``here``) with its match in the closest earlier document (``there``).

    Matches within a batch are already resolved. This resolves those that cross a batch or ``span``
    boundary, by pairing the first occurrences after the boundary with the last ones before it.
    """
    preceding_window = (
        Window.partitionBy("open_key")
        .orderBy("here")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_pairs = (
        seed_pairs.where(F.isnotnull("open_key"))
        .withColumn(
            "there",
            F.last(F.when(F.col("offers"), F.col("here")), ignorenulls=True).over(
                preceding_window
            ),
        )
        .where("asks")
    )
    return (
        seed_pairs.union(boundary_pairs)
        .where(F.isnotnull("there"))
        .select("here", "there")
    )


def _seeds(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    """Yield each minimizer, with 32-bit hashes (``runs``) of the ``min_words``-grams it comes first in."""
    for batch in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        words = Words.of(pc.ascii_lower(batch["text"]))
        doc_idx, starts = words.windows(rules.seed_words + rules.seed_spacing - 1)
        hashes = words.hashes()
        seeds = rolling_hashes(hashes, rules.seed_words)
        seed_idx = _minimizers(seeds, words, rules)[starts]
        has_full_ngram = starts + rules.min_words <= words.first[doc_idx + 1]
        ngram_hashes = (
            rolling_hashes(hashes, rules.min_words)[starts[has_full_ngram]] >> 32
        ).astype(np.uint32)
        offsets = run_offsets(seed_idx)
        doc_idx, seed_idx = doc_idx[offsets[:-1]], seed_idx[offsets[:-1]]
        ngram_offsets = sizes_to_offsets(has_full_ngram)[offsets]
        columns = {
            "seed": seeds[seed_idx].view(np.int64),
            **{name: batch[name].take(doc_idx) for name in _DOCUMENT_KEYS},
            "position": (seed_idx - words.first[doc_idx]).astype(np.int32),
            "runs": from_buffers(ngram_hashes, ngram_offsets).cast(pa.binary()),
        }
        # Periodic text repeats a seed with the same n-grams. The first, last and one per spacing cover the rest.
        is_group_start = run_start_mask(
            doc_idx,
            seeds[seed_idx],
            np.diff(sizes_to_offsets(ngram_hashes)[ngram_offsets]),
        )
        keep_mask = (
            is_group_start
            | np.roll(is_group_start, -1)
            | run_start_mask(columns["position"] // rules.seed_spacing)
        )
        yield pa.record_batch(columns).filter(keep_mask)


def _partition_seeds(
    batches: Iterator[pa.RecordBatch],
    rules: PassageRules,
    cuts: list[tuple[int, int, int]],
) -> Iterator[pa.RecordBatch]:
    """Yield ``_seeds`` with a ``span`` partition key: 0 for unsplit seeds, else incremented at each bound."""
    hot_seeds = pa.array({seed for seed, *_ in cuts}, pa.int64())
    for batch in _seeds(batches, rules):
        is_hot = pc.is_in(batch["seed"], hot_seeds).to_numpy(zero_copy_only=False)
        keys = zip(
            *(
                column[is_hot].tolist()
                for column in columns_to_numpy(batch, "seed", *_DOCUMENT_KEYS)
            )
        )
        range_id = np.zeros(len(batch), np.int32)
        range_id[is_hot] = [bisect_right(cuts, key) + 1 for key in keys]
        yield batch.append_column("span", pa.array(range_id))


def _minimizers(seeds: np.ndarray, words: Words, rules: PassageRules) -> np.ndarray:
    """Return the minimizer's index for each window of ``seed_spacing`` seeds, taking the leftmost on ties."""
    byte_offsets = sizes_to_offsets(words.ends - words.starts)
    is_common = (
        byte_offsets[rules.seed_words :] - byte_offsets[: -rules.seed_words]
        < _RARE_WORD_BYTES * rules.seed_words
    )
    sort_keys = (
        is_common.astype(np.uint64) << 63
        | seeds >> 33 << 32
        | np.arange(len(seeds), dtype=np.uint64)
    )
    width = 1
    while step := min(width, rules.seed_spacing - width):
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        width = width + step
    return (sort_keys & 0xFFFFFFFF).astype(np.int64)


def _pair_seed_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match each sorted seed, and each of its n-grams, with its last occurrence in an earlier document.

    Hot seeds, and the first and last seed of a batch, may continue in another batch. These are emitted
    under an ``open_key``: ``asks`` flags each key's first document, which still needs a match, and
    ``offers`` flags its last occurrence, which later batches can match against.
    If an occurrence may have several earlier ones, all occurrences are also emitted with their ``seed``.
    """
    deduplicated = (
        batch.filter(run_start_mask(*columns_to_numpy(batch, "seed", *_POSITION_KEYS)))
        for batch in batches
    )
    for batch in rebatch_by_group(deduplicated, "seed", *_DOCUMENT_KEYS):
        seed, range_id, rank, version = columns_to_numpy(
            batch, "seed", "span", *_DOCUMENT_KEYS
        )
        group = np.cumsum(run_start_mask(seed, range_id))
        doc_group = np.cumsum(run_start_mask(seed, rank, version))
        may_continue = (range_id > 0) | (group == 1) | (group == group[-1])
        candidate_rows = np.flatnonzero(may_continue | (np.bincount(group)[group] > 1))

        # Build one entry per seed and one per n-gram hash, sorted by key and then by position.
        ngram_bytes, offsets = to_buffers(batch["runs"].take(candidate_rows))
        row_idx = np.concatenate(
            [candidate_rows, np.repeat(candidate_rows, np.diff(offsets) // 4)]
        )
        ngram_key = np.concatenate(
            [
                np.zeros(len(candidate_rows), np.int64),
                ngram_bytes.view(np.uint32).astype(np.int64) + 1,
            ]
        )
        order = np.lexsort([row_idx, group[row_idx] << 33 | ngram_key])
        row_idx = row_idx[order]
        ngram_key = ngram_key[order]
        is_new_key = run_start_mask(group[row_idx], ngram_key)
        entry_idx = np.arange(len(row_idx))
        doc_start = np.maximum.accumulate(
            np.where(is_new_key | run_start_mask(doc_group[row_idx]), entry_idx, 0)
        )
        in_first_doc = is_new_key[doc_start]
        is_last = np.roll(is_new_key, -1)

        occurrences = batch.select(_POSITION_KEYS).to_struct_array()
        target_rows, source_rows = np.divmod(
            np.unique(
                row_idx[~in_first_doc] * len(batch)
                + row_idx[doc_start[~in_first_doc] - 1]
            ),
            len(batch),
        )
        yield _build_match_batch(
            here=occurrences.take(target_rows), there=occurrences.take(source_rows)
        )
        boundary = np.flatnonzero(may_continue[row_idx] & (in_first_doc | is_last))
        key = seed[row_idx[boundary]] ^ ngram_key[boundary]
        yield _build_match_batch(
            here=occurrences.take(row_idx[boundary]),
            open_key=key,
            asks=in_first_doc[boundary],
            offers=is_last[boundary],
        )
        before_last_doc = doc_group < doc_group[run_offsets(group)[1:] - 1][group - 1]
        multi_match_rows = np.flatnonzero(
            may_continue | (np.bincount(group, before_last_doc)[group] > 1)
        )
        yield _build_match_batch(
            here=occurrences.take(multi_match_rows), seed=seed[multi_match_rows]
        )


def _build_match_batch(
    here: pa.Array, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    types = {
        "there": here.type,
        "open_key": pa.int64(),
        "asks": pa.bool_(),
        "offers": pa.bool_(),
    }
    null_columns = {
        name: pa.nulls(len(here), dtype)
        for name, dtype in (types | {"seed": pa.int64()}).items()
    }
    return pa.record_batch({"here": here} | null_columns | columns)


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    """Yield the source excerpts around the seed matches, keyed by the matching document."""
    padding = rules.min_words
    for batch in (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["row"].field("text"))
    ):
        words = Words.of(pc.ascii_lower(batch["row"].field("text")))
        requests = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
        parent_idx = np.repeat(np.arange(len(batch)), batch["requests"].value_lengths())
        sort_columns = ["owner", *_DOCUMENT_KEYS, "source_position", "position"]
        requests = requests.append_column("owner", pa.array(parent_idx))
        requests = requests.sort_by([(name, "ascending") for name in sort_columns])
        doc_idx, rank, version, source_pos, target_pos = columns_to_numpy(
            requests, *sort_columns
        )

        cluster_id = np.cumsum(np.diff(source_pos, prepend=0) > 2 * padding)
        offsets = run_offsets(doc_idx, rank, version, cluster_id)
        first_idx = offsets[:-1]
        source_idx = doc_idx[offsets[:-1]]
        start = np.maximum(source_pos[first_idx] - padding, 0).astype(np.int64)
        end = np.minimum(
            source_pos[offsets[1:] - 1] + rules.seed_words + padding,
            words.counts[source_idx],
        )
        _, word_idx = expand_ranges(words.first[source_idx] + start, end - start)
        hashes = _hash_words(words, word_idx)[word_idx]
        seeds = np.column_stack(
            [target_pos, source_pos - np.repeat(start, np.diff(offsets))]
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "rank": rank[first_idx],
                "version": version[first_idx],
                "source_id": batch["row"]
                .field("doc_id")
                .take(source_idx)
                .cast(pa.int64()),
                "source_version": batch["version"].take(source_idx),
                "start": start,
                "words": from_buffers(hashes, sizes_to_offsets(end - start)).cast(
                    pa.binary()
                ),
                "seeds": from_buffers(seeds.ravel(), 2 * offsets).cast(pa.binary()),
            }
        )


def _hash_words(words: Words, word_idx: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Return nonzero 32-bit hashes for the words at ``word_idx``. Zero marks other words and padding."""
    mask = np.zeros(len(words.starts), bool)
    hashes = np.zeros(len(words.starts), np.uint32)
    mask[word_idx] = True
    hashes[mask] = np.maximum(words.hashes(mask).astype(np.uint32), 1)
    return hashes


def _near_excerpt_mask(
    words: Words, excerpts: pa.Array, rules: PassageRules
) -> np.ndarray:
    """Return a mask of the words between an excerpt's matched seeds, or within ``min_words`` of them."""
    seeds, offsets = to_buffers(excerpts.flatten().field("seeds"))
    target_pos = seeds.view(np.int32)[::2]
    first_idx = offsets[:-1] // 8
    doc_idx = np.repeat(np.arange(len(excerpts)), excerpts.value_lengths())
    low = np.maximum(np.minimum.reduceat(target_pos, first_idx) - rules.min_words, 0)
    high = (
        np.maximum.reduceat(target_pos, first_idx) + rules.seed_words + rules.min_words
    )
    bounds = words.first[doc_idx] + [low, np.minimum(high, words.counts[doc_idx])]
    start_counts, end_counts = (
        np.bincount(bound, minlength=len(words.starts) + 1) for bound in bounds
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _search_excerpts(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    """Yield the passages each document shares with its source excerpts, and the uncovered word ranges.

    A passage with edits next to an uncovered range is ``unfinished``: it may extend beyond its excerpt.
    """
    for batch in (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["row"].field("text"))
    ):
        words = Words.of(pc.ascii_lower(batch["row"].field("text")))
        context_mask = _near_excerpt_mask(words, batch["excerpts"], rules)
        hashes_by_doc = np.split(_hash_words(words, context_mask), words.first[1:-1])
        results = []
        for hashes, excerpts, *key in zip(
            hashes_by_doc,
            batch["excerpts"].to_pylist(),
            *columns_to_numpy(batch, *_DOCUMENT_KEYS),
        ):
            passages, removed = _find_passages(hashes, excerpts, rules)
            unfinished = [
                (
                    *key,
                    len(hashes),
                    _LAST_RANK if source_id is None else source_id,
                    version,
                    start,
                    end,
                    *rest,
                )
                for start, end, source_id, *rest, version in passages
                if AlignedSpan(start, end, *rest).edits
                and not removed[max(start - 1, 0) : end + 1].all()
            ]
            uncovered = (
                list(map(tuple, _mask_to_ranges(~removed).tolist()))
                if passages
                else None
            )
            results.append(
                ([passage[:-1] for passage in passages], uncovered, unfinished)
            )
        yield batch.select(_DOCUMENT_KEYS).append_column(
            "found", pa.array(results, _SEARCH_RESULT_TYPE)
        )


def _extract_contexts(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    """Yield the word hashes around each candidate seed, with a mask of those already ``covered``."""
    relative_pos = np.arange(-rules.min_words, rules.seed_words + rules.min_words)
    for batch in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        words = Words.of(pc.ascii_lower(batch["text"]))
        covered = np.zeros(len(words.starts), bool)
        for doc_start, passages in zip(words.first, batch["passages"].to_pylist()):
            for passage in passages or []:
                covered[doc_start + passage["start"] : doc_start + passage["end"]] = (
                    True
                )
        occurrences = pa.RecordBatch.from_struct_array(batch["places"].flatten())
        doc_idx = np.repeat(np.arange(len(batch)), batch["places"].value_lengths())
        positions = occurrences["position"].to_numpy()[:, None] + relative_pos
        in_bounds = (positions >= 0) & (positions < words.counts[doc_idx, None])
        word_idx = (words.first[doc_idx, None] + positions) * in_bounds
        hashes = _hash_words(words, word_idx)[word_idx] * in_bounds
        offsets = np.arange(len(doc_idx) + 1) * len(relative_pos)
        yield pa.record_batch(
            {
                **{name: occurrences[name] for name in occurrences.column_names},
                **{name: batch[name].take(doc_idx) for name in _DOCUMENT_KEYS},
                "n_words": words.counts[doc_idx],
                "words": from_buffers(hashes.ravel(), offsets).cast(pa.binary()),
                "covered": from_buffers(
                    (covered[word_idx] | ~in_bounds).ravel(), offsets
                ).cast(pa.binary()),
            }
        )


def _hash_text_words(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    words = Words.of(pc.ascii_lower(encoded.dictionary))
    return (
        from_buffers(_hash_words(words), words.first)
        .cast(pa.binary())
        .take(encoded.indices)
    )


def _remove_passages(
    texts: pa.Array, closest: pa.Array, further: pa.Array, rules: PassageRules
) -> pa.Array:
    words = Words.of(texts)
    hashes = _hash_text_words(pc.if_else(further.is_valid(), texts, ""))
    results = [(None, 0, [])] * len(texts)
    for doc_idx, (closest_passages, excerpts) in enumerate(
        zip(closest.to_pylist(), further.to_pylist())
    ):
        if closest_passages or excerpts:
            doc_slice = slice(*words.first[doc_idx : doc_idx + 2])
            passages = [tuple(passage.values()) for passage in closest_passages or []]
            removed = np.zeros(doc_slice.stop - doc_slice.start, bool)
            for start, end, *_ in passages:
                removed[start:end] = True
            if excerpts:
                doc_hashes = np.frombuffer(hashes[doc_idx].as_py(), np.uint32).tolist()
                passages += _find_additional_passages(
                    doc_hashes, excerpts, removed, rules
                )
            starts, ends = (
                offsets[doc_slice] - words.text_offsets[doc_idx]
                for offsets in (words.starts, words.ends)
            )
            text = _remove_words(
                texts[doc_idx].as_buffer().to_pybytes(), starts, ends, removed
            )
            results[doc_idx] = (
                text,
                removed.sum(),
                sorted(passages, key=lambda passage: passage[:2]),
            )
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _find_additional_passages(
    words: list[int], excerpts: list[dict], removed: np.ndarray, rules: PassageRules
) -> Iterator[tuple]:
    """Extend the spans and yield those that cover new words, longest first. Updates ``removed`` in place."""
    passages = []
    for excerpt in excerpts:
        source, offset = (
            np.frombuffer(excerpt["words"], np.uint32).tolist(),
            excerpt["start"],
        )
        last_end = 0
        for start, end, source_start, source_end, edits in map(
            dict.values, excerpt["stretches"]
        ):
            if end <= last_end:
                continue
            span = AlignedSpan(
                start, end, source_start - offset, source_end - offset, edits
            )
            start, end, *source_range, edits = extend_span(
                words, source, span, rules.min_similarity
            )
            if end - start >= rules.min_words:
                last_end = end
                passages.append(
                    (
                        start,
                        end,
                        excerpt["source_id"],
                        *(offset + pos for pos in source_range),
                        edits,
                    )
                )
    for start, end, *rest in sorted(
        passages, key=lambda passage: (passage[0] - passage[1], passage[-1])
    ):
        if not removed[start:end].all():
            removed[start:end] = True
            yield start, end, *rest


def _find_passages(
    hashes: np.ndarray, excerpts: list[dict], rules: PassageRules
) -> tuple[list, np.ndarray]:
    """Return a document's passages, each with its source version, and a mask of the words they cover.

    Excerpts with the most seed matches are processed first.
    """
    passages = []
    removed = np.zeros(len(hashes), bool)
    min_bigrams = min_shared_bigrams(rules.min_words, rules.min_similarity)
    for excerpt in sorted(excerpts, key=lambda excerpt: -len(excerpt["seeds"])):
        seeds = np.frombuffer(excerpt["seeds"], np.int32).reshape(-1, 2).tolist()
        low = max(min(seeds)[0] - rules.min_words, 0)
        context = slice(low, max(seeds)[0] + rules.seed_words + rules.min_words)
        covered = removed[context]
        if covered.all():
            continue
        words = hashes[context]
        source = np.frombuffer(excerpt["words"], np.uint32)
        if not _has_shared_bigrams(words, source, min_bigrams):
            continue
        seeds = ((target_pos - low, source_pos) for target_pos, source_pos in seeds)
        spans = find_covering_spans(
            words.tolist(),
            source.tolist(),
            seeds,
            covered,
            rules.min_words,
            rules.min_similarity,
        )
        for start, end, *excerpt_range, edits in spans:
            source_range = (excerpt["start"] + position for position in excerpt_range)
            passage = (
                low + start,
                low + end,
                excerpt["source_id"],
                *source_range,
                edits,
            )
            passages.append((*passage, excerpt["source_version"]))
    return passages, removed


def _mask_to_ranges(mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _has_shared_bigrams(words: np.ndarray, source: np.ndarray, count: int) -> bool:
    """Return whether each sequence has at least ``count`` bigrams that also occur in the other."""
    bigrams = [
        np.sort(hashes[:-1].astype(np.uint64) << 32 | hashes[1:])
        for hashes in (words, source)
    ]
    return all(
        np.count_nonzero(right.searchsorted(left, "right") - right.searchsorted(left))
        >= count
        for left, right in (bigrams, bigrams[::-1])
    )


def _remove_words(
    text: bytes, starts: np.ndarray, ends: np.ndarray, removed: np.ndarray
) -> str:
    """Return the text without the ``removed`` words. Each gap keeps the whitespace from the side with more
    line feeds, or none at the start or end of the text."""
    parts, position = [], 0
    for range_start, range_end in _mask_to_ranges(removed):
        if range_start:
            parts.append(text[position : ends[range_start - 1]])
        position = starts[range_end] if range_end < len(starts) else len(text)
        if range_start and range_end < len(starts):
            separators = (
                text[ends[range_start - 1] : starts[range_start]],
                text[ends[range_end - 1] : position],
            )
            parts.append(max(separators, key=lambda separator: separator.count(b"\n")))
    return b"".join([*parts, text[position:]]).decode(errors="replace")
