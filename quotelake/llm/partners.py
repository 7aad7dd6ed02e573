"""Compare the context of each seed with the contexts of all its occurrences in earlier documents.

A context is a seed plus a flank of ``min_words`` words on each side. Nearly all context pairs share only
a phrase, a line or text that is already covered. Alignment is expensive, so these pairs are pruned using
bounds that never discard a pair that would cover a new word:

1. Prefilter each context by comparing its word bigrams with those of all earlier contexts in its tile at once
   (Ukkonen, "Approximate string-matching with q-grams and maximal matches", 1992).
2. Look up candidate sources for the remaining contexts in an inverted index with one bitset per bigram.
3. Use the words missing from the source to estimate the widest span each candidate pair could share.
4. Align candidates, widest first, as long as their estimated spans still contain uncovered words.
"""

from collections.abc import Iterable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

from quotelake.llm.arrays import (
    run_start_mask,
    columns_to_numpy,
    run_offsets,
    to_buffers,
    rebatch_by_group,
)
from quotelake.llm.chaining import EDIT_COST, min_shared_bigrams
from quotelake.tasks import pickle_module_by_value

if TYPE_CHECKING:
    from quotelake.llm.passages import PassageRules

pickle_module_by_value(__name__)

# Number of contexts indexed, or context pairs estimated or aligned, at a time.
_BLOCK_SIZE = 1024
# Number of contexts per index lookup, and number of estimates buffered before processing.
_LOOKUPS, _QUEUE = 256, 32768
# Aligning fewer pairs than this at once saves no time.
_SMALL_PAIR_COUNT = 128

# Each queue row holds the query (here) and source (there) context indices, a range in each context,
# the edit count, and one of these kinds.
_ESTIMATED, _STARTS_FIRST, _ENDS_LAST = range(3)


def further_stretches(
    batches: Iterator[pa.RecordBatch], rules: "PassageRules"
) -> Iterator[pa.RecordBatch]:
    """Yield matching spans that cover new words. Contexts must be sorted by seed, tile and corpus position."""
    for batch in rebatch_by_group(batches, "seed", "tile"):
        words = to_buffers(batch["words"])[0].view(np.uint32).reshape(len(batch), -1)
        covered = to_buffers(batch["covered"])[0].astype(bool).reshape(words.shape)
        spans = [np.empty((0, 8), np.int64)]
        for queue in _batch_estimates(
            _generate_candidates(batch, words, covered, rules)
        ):
            spans += _select_covering_spans(queue, words, covered, rules)
        here, there, start, end, source_start, source_end, edits, _ = np.vstack(spans).T
        context_start = batch["position"].to_numpy() - rules.min_words
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(here)
                    for name in ("rank", "version", "n_words")
                },
                **{
                    f"source_{name}": batch[name].take(there)
                    for name in ("rank", "version")
                },
                "start": context_start[here] + start,
                "end": context_start[here] + end,
                "source_start": context_start[there] + source_start,
                "source_end": context_start[there] + source_end,
                "edits": edits,
            }
        )


def _generate_candidates(
    batch: pa.RecordBatch, words: np.ndarray, covered: np.ndarray, rules: "PassageRules"
) -> Iterator[np.ndarray]:
    """Yield span estimates between contexts with uncovered words and earlier contexts from ``other_lot``."""
    seed, tile, lot, other_lot = columns_to_numpy(
        batch, "seed", "tile", "lot", "other_lot"
    )
    tile = np.cumsum(run_start_mask(seed, tile))
    side = np.sign(lot - other_lot)
    doc_ids = np.cumsum(run_start_mask(*columns_to_numpy(batch, "rank", "version")))
    content_ids = batch["words"].dictionary_encode().indices.to_numpy()
    is_source = np.zeros(len(batch), bool)
    is_source[
        np.unique((3 * tile + side) * len(batch) + content_ids, return_index=True)[1]
    ] = True
    uncovered_trigrams = ~(covered[:, :-2] & covered[:, 1:-1] & covered[:, 2:])
    for rows in _batch_by_tile(np.flatnonzero(is_source | ~covered.all(axis=1)), tile):
        bigrams = _encode_bigrams(words[rows], tile[rows])
        viable = _prefilter_contexts(
            bigrams, doc_ids[rows], covered[rows], uncovered_trigrams[rows], rules
        )
        if not len(viable):
            continue
        is_rare = np.zeros(bigrams.shape, bool)
        is_rare[viable] = _select_rarest_bigrams(
            np.bincount(bigrams.ravel())[bigrams[viable]] * (bigrams[viable] > 0), rules
        )
        is_queried = np.zeros(bigrams.max() + 1, bool)
        is_queried[bigrams[viable]] = bigrams[viable] > 0
        for query_side in np.unique(side[rows[viable]]):
            pending = viable[side[rows[viable]] == query_side]
            for block in _pieces(
                np.flatnonzero(is_source[rows] & (side[rows] == -query_side)),
                _BLOCK_SIZE,
            ):
                sources = rows[block]
                slot_by_bigram, bitsets = _build_bigram_index(
                    bigrams[block], is_queried
                )
                is_later = doc_ids[rows[pending]] > doc_ids[sources[0]]
                pending = pending[is_later & ~covered[rows[pending]].all(axis=1)]
                for chunk in _pieces(pending, _LOOKUPS):
                    queries = rows[chunk]
                    postings = bitsets.take(slot_by_bigram[bigrams[chunk].T], axis=0)
                    pairs = _find_candidate_pairs(
                        postings,
                        is_rare[chunk],
                        covered[queries],
                        uncovered_trigrams[queries],
                        rules,
                    )
                    pairs = pairs[
                        doc_ids[queries[pairs[:, 0]]] > doc_ids[sources[pairs[:, 1]]]
                    ]
                    matched, inverse = np.unique(pairs[:, 1], return_inverse=True)
                    counts = _word_bucket_counts(words[queries], rules)
                    source_counts = _word_bucket_counts(words[sources[matched]], rules)
                    for pair_idx in _pieces(np.arange(len(pairs)), _BLOCK_SIZE):
                        here, there = pairs[pair_idx].T
                        bitmask = (1 << there % 8).astype(np.uint8)[:, None]
                        is_shared = (
                            postings.view(np.uint8).transpose(1, 2, 0)[here, there // 8]
                            & bitmask
                            > 0
                        )
                        edits = _min_edits_from_words(
                            counts.take(here, axis=2),
                            source_counts.take(inverse[pair_idx], axis=2),
                        )
                        yield _estimate_spans(
                            queries[here],
                            sources[there],
                            is_shared,
                            edits,
                            covered,
                            rules,
                        )


def _pieces(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[offset : offset + size] for offset in range(0, len(rows), size))


def _batch_by_tile(rows: np.ndarray, tile: np.ndarray) -> list[np.ndarray]:
    """Give each large tile its own batch and coalesce small tiles into batches that fit in a block."""
    offsets = run_offsets(tile[rows])
    half_block = _BLOCK_SIZE // 2
    return np.split(
        rows,
        offsets[:-1][
            run_start_mask(offsets[:-1] // half_block, np.diff(offsets) > half_block)
        ][1:],
    )


def _encode_bigrams(words: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Assign IDs to each tile's bigrams in order of first appearance, using 0 for padding outside the text."""
    keys = words[:, :-1].astype(np.uint64) << 32 | words[:, 1:]
    keys += tile.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    bigrams = (
        pa.array(keys.ravel())
        .dictionary_encode()
        .indices.to_numpy()
        .reshape(keys.shape)
        + 1
    )
    bigrams[(words[:, :-1] == 0) | (words[:, 1:] == 0)] = 0
    return bigrams


def _prefilter_contexts(
    bigrams: np.ndarray,
    doc_ids: np.ndarray,
    covered: np.ndarray,
    uncovered_trigrams: np.ndarray,
    rules: "PassageRules",
) -> np.ndarray:
    """Return indices of contexts that could gain coverage from the union of all earlier documents' bigrams."""
    max_earlier_id = np.append(0, np.maximum.accumulate(bigrams.max(axis=1)))[
        np.searchsorted(doc_ids, doc_ids)
    ]
    is_shared = (bigrams > 0) & (bigrams <= max_earlier_id[:, None])
    rows = np.flatnonzero(
        (is_shared[:, :-1] & is_shared[:, 1:] & uncovered_trigrams).any(axis=1)
    )
    is_shared = _extract_flanks(is_shared[rows], rules)
    start, end, _ = _widest_feasible_range(
        _min_edits_from_bigrams(is_shared), is_shared, rules
    )
    return rows[_has_uncovered_words(covered, rows, start, end)]


def _select_rarest_bigrams(
    frequencies: np.ndarray, rules: "PassageRules"
) -> np.ndarray:
    """Flag enough of each context's rarest bigrams that any passage must include one (prefix filtering)."""
    n_common = max(min_shared_bigrams(rules.min_words, rules.min_similarity) - 1, 0)
    is_rare = np.ones(frequencies.shape, bool)
    np.put_along_axis(
        is_rare,
        np.argpartition(-frequencies, n_common, axis=1)[:, :n_common],
        False,
        axis=1,
    )
    return is_rare


def _build_bigram_index(
    bigrams: np.ndarray, is_queried: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Index the queried bigrams, returning each bigram's slot and a bitset of matching contexts per slot."""
    is_present = np.zeros_like(is_queried)
    is_present[bigrams] = True
    indexed_ids = np.flatnonzero(is_present & is_queried)
    slot_by_bigram = np.zeros(len(is_queried), np.int32)
    slot_by_bigram[indexed_ids] = np.arange(1, len(indexed_ids) + 1)
    bitsets = np.zeros((len(indexed_ids) + 1, (len(bigrams) + 63) // 64 * 8), np.uint8)
    for bit in range(8):
        slots = slot_by_bigram[bigrams[bit::8]]
        bitsets[slots, np.arange(len(slots))[:, None]] |= 1 << bit
    bitsets[0] = 0
    return slot_by_bigram, bitsets.view(np.uint64)


def _find_candidate_pairs(
    postings: np.ndarray,
    is_rare: np.ndarray,
    covered: np.ndarray,
    uncovered_trigrams: np.ndarray,
    rules: "PassageRules",
) -> np.ndarray:
    """Return (context, source) index pairs that may add coverage, given each bigram's bitset of sources.

    A pair must share a rare bigram, bigrams spanning the minimum passage length, two consecutive bigrams
    not fully covered initially, and a bigram at or beyond a word that is still uncovered.
    """

    def masked_union(bitsets: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return np.bitwise_or.reduce(
            bitsets * mask.T[:, :, None].astype(np.uint64), axis=0
        )

    flank_len = rules.min_words
    left_mask = np.logical_or.accumulate(~covered[:, flank_len::-1], axis=1)[:, :0:-1]
    right_mask = np.logical_or.accumulate(~covered[:, flank_len:], axis=1)[:, 1:]
    seen = np.zeros_like(postings[0])
    candidates = np.zeros_like(postings[0])
    for first, last in zip(postings, postings[max(flank_len - 2, 0) :]):
        seen |= first
        candidates |= seen & last
    candidates &= masked_union(postings, is_rare) & masked_union(
        postings, np.hstack([left_mask, right_mask])
    )
    candidates &= masked_union(postings[:-1] & postings[1:], uncovered_trigrams)
    bits = np.unpackbits(candidates.view(np.uint8), axis=1, bitorder="little").view(
        bool
    )
    return np.column_stack(np.divmod(np.flatnonzero(bits), bits.shape[1]))


def _estimate_spans(
    here: np.ndarray,
    there: np.ndarray,
    is_shared: np.ndarray,
    min_word_edits: np.ndarray,
    covered: np.ndarray,
    rules: "PassageRules",
) -> np.ndarray:
    """Return queue rows for the context pairs whose estimated span contains an uncovered word."""
    is_shared = _extract_flanks(is_shared, rules)
    start, end, edits = _widest_feasible_range(
        np.maximum(min_word_edits, _min_edits_from_bigrams(is_shared)), is_shared, rules
    )
    rows = np.column_stack(
        [here, there, start, end, start, end, edits, np.full(len(here), _ESTIMATED)]
    )
    return rows[_has_uncovered_words(covered, here, start, end)]


def _extract_flanks(rows: np.ndarray, rules: "PassageRules") -> np.ndarray:
    """Return the flanks as columns ordered outward from the seed: all left flanks, then all right flanks."""
    return np.vstack(
        [rows[:, rules.min_words - 1 :: -1], rows[:, -rules.min_words :]]
    ).T.copy()


def _min_edits_from_bigrams(is_shared: np.ndarray) -> np.ndarray:
    """Return a lower bound on edits per flank prefix, as one edit breaks at most two consecutive bigrams."""
    edits = np.zeros((len(is_shared) + 1, is_shared.shape[1]), np.int16)
    needs_edit = np.zeros(is_shared.shape[1], bool)
    for prefix_len, is_match in enumerate(is_shared, 1):
        needs_edit = ~(is_match | needs_edit)
        edits[prefix_len] = edits[prefix_len - 1] + needs_edit
    return edits


def _word_bucket_counts(words: np.ndarray, rules: "PassageRules") -> np.ndarray:
    """Count the words of each flank prefix in eight hash buckets, packed as one byte per bucket.

    Words are bucketed twice, using different hash bits. Counting stops before a byte could overflow.
    """
    flanks = np.stack(
        [words[:, rules.min_words - 1 :: -1], words[:, -rules.min_words :]]
    )
    increments = np.uint64(1) << (np.stack([flanks, flanks >> 3]) & 0b111000)
    increments[..., 255:] = 0
    return np.cumsum(increments, axis=-1, out=increments)


def _min_edits_from_words(counts: np.ndarray, source_counts: np.ndarray) -> np.ndarray:
    """Return a lower bound on edits per flank prefix, from words missing in the same-length source prefix."""
    common = np.minimum(counts.view(np.uint8), source_counts.view(np.uint8)).view(
        np.uint64
    )
    missing = np.subtract(counts, common, out=common)
    # The most significant byte of this product is the sum of all eight bytes.
    missing *= np.uint64(0x0101010101010101)
    missing >>= 56
    missing = np.vstack(missing.astype(np.uint8).max(axis=0)).T.copy()
    edits = np.zeros((len(missing) + 1, missing.shape[1]), np.int16)
    for prefix_len, row in enumerate(missing, 1):
        np.maximum(edits[prefix_len - 1], row, out=edits[prefix_len])
    return edits


def _widest_feasible_range(
    edits: np.ndarray, is_shared: np.ndarray, rules: "PassageRules"
) -> tuple[np.ndarray, ...]:
    """Return the start, end and edit bound of the range enclosing all spans the ``edits`` lower bounds allow.

    The range may be empty. A span must end in a shared bigram on each side; see ``_edits_to_ends``.
    """
    excess_edits = edits - (_edit_budgets(rules) + 1e-3).astype(np.float32)
    excess_edits[1:] += ~is_shared * np.float32(1e9)
    sides = np.hsplit(excess_edits, 2)
    ordinals = np.arange(1, len(edits) + 1, dtype=np.int16)[:, None]
    left_len, right_len = (
        (_fits_edit_budget(*sides[::step], rules) * ordinals).max(axis=0) - 1
        for step in (1, -1)
    )
    start = rules.min_words - left_len
    pair_idx = np.arange(len(left_len))
    end = np.where(left_len < 0, start, rules.min_words + rules.seed_words + right_len)
    return (
        start,
        end,
        edits[left_len, pair_idx] + edits[right_len, pair_idx + len(pair_idx)],
    )


def _edit_budgets(rules: "PassageRules") -> np.ndarray:
    """Return the number of edits allowed for each flank prefix plus half the seed."""
    prefix_lens = np.arange(rules.min_words + 1)[:, None]
    return (1 - rules.min_similarity + 1e-9) * (prefix_lens + rules.seed_words / 2)


def _fits_edit_budget(
    excess_edits: np.ndarray, other_excess: np.ndarray, rules: "PassageRules"
) -> np.ndarray:
    """Return whether the opposite flank can extend each prefix into a passage within their combined budget."""
    suffix_min = other_excess.copy()
    for i in reversed(range(len(suffix_min) - 1)):
        np.minimum(suffix_min[i], suffix_min[i + 1], out=suffix_min[i])
    return (
        excess_edits
        + suffix_min[
            np.maximum(
                rules.min_words - rules.seed_words - np.arange(len(excess_edits)), 0
            )
        ]
        <= 0
    )


def _has_uncovered_words(
    covered: np.ndarray, here: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return whether each context range contains an uncovered word."""
    is_run_start = run_start_mask(here)
    uncovered_counts = np.zeros((is_run_start.sum(), covered.shape[1] + 1), np.int16)
    np.cumsum(~covered[here[is_run_start]], axis=1, out=uncovered_counts[:, 1:])
    run_idx = np.cumsum(is_run_start) - 1
    return uncovered_counts[run_idx, end] > uncovered_counts[run_idx, start]


def _batch_estimates(estimates: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_rows = [], 0
    for chunk in estimates:
        buffer.append(chunk)
        n_rows += len(chunk)
        if n_rows >= _QUEUE:
            yield np.vstack(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield np.vstack(buffer)


def _select_covering_spans(
    queue: np.ndarray, words: np.ndarray, covered: np.ndarray, rules: "PassageRules"
) -> Iterator[np.ndarray]:
    """Greedily yield each context's spans that cover new words, updating ``covered`` in place.

    Spans are ordered longest first, then by fewest edits. An aligned span never sorts before its
    estimate, so one at the head of its context's queue is the best remaining span.
    """
    align_limit = 1
    positions = np.arange(words.shape[1])
    while len(queue := queue[_has_uncovered_words(covered, *queue.T[[0, 2, 3]])]):
        here, there, start, end, _, _, edits, kind = queue.T
        queue = queue[np.lexsort([there, kind == _ENDS_LAST, edits, start - end, here])]
        offsets = run_offsets(queue[:, 0])
        is_estimate = queue[:, -1] == _ESTIMATED
        heads = offsets[:-1]
        best_spans = queue[heads[~is_estimate[heads]]]
        covered[best_spans[:, 0]] |= (best_spans[:, [2]] <= positions) & (
            positions < best_spans[:, [3]]
        )
        if len(best_spans):
            yield best_spans
            continue
        head_by_row = np.repeat(heads, np.diff(offsets))
        align_limit = max(align_limit, _SMALL_PAIR_COUNT // len(heads))
        should_align = is_estimate & (np.arange(len(queue)) - head_by_row < align_limit)
        aligned = (
            _compute_spans(*pairs.T, words, rules)
            for pairs in _pieces(queue[should_align, :2], _BLOCK_SIZE)
        )
        queue, align_limit = np.vstack([queue[~should_align], *aligned]), min(
            3 * align_limit, _BLOCK_SIZE
        )


def _compute_spans(
    here: np.ndarray, there: np.ndarray, words: np.ndarray, rules: "PassageRules"
) -> np.ndarray:
    """Return queue rows for the earliest-starting and latest-ending spans of each pair sharing a passage."""
    flank_len = rules.min_words
    seed_end = rules.min_words + rules.seed_words
    pair_idx = np.arange(len(here))
    flanks = (_extract_flanks(words[rows], rules) for rows in (here, there))
    edits, source_lens = _edits_to_ends(*flanks, rules.seed_words)
    excess_edits = np.hsplit(edits - _edit_budgets(rules), 2)
    spans = []
    for step, kind in ((1, _STARTS_FIRST), (-1, _ENDS_LAST)):
        excess, other_excess = excess_edits[::step]
        is_feasible = _fits_edit_budget(excess, other_excess, rules)
        max_len = flank_len - is_feasible[::-1].argmax(axis=0)
        left_len, right_len = (
            max_len,
            flank_len
            - (excess[max_len, pair_idx] + other_excess <= 0)[::-1].argmax(axis=0),
        )[::step]
        left_idx = (left_len, pair_idx)
        right_idx = (right_len, pair_idx + len(pair_idx))
        query_range = flank_len - left_len, seed_end + right_len
        source_range = (
            flank_len - source_lens[left_idx],
            seed_end + source_lens[right_idx],
        )
        columns = (
            here,
            there,
            *query_range,
            *source_range,
            edits[left_idx] + edits[right_idx],
            np.full(len(pair_idx), kind),
        )
        spans.append(np.column_stack(columns)[is_feasible.any(axis=0)].astype(np.int64))
    return np.vstack(spans)


def _edits_to_ends(
    words: np.ndarray, source_words: np.ndarray, seed_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Align each flank prefix with its source and return the edit distances and aligned source lengths.

    As in ``chaining``, an alignment ends where its score is the best so far, or in or beyond a seed
    that follows a gap. All other prefixes get an infinite edit distance.
    """
    prefix_lens = np.arange(len(source_words) + 1, dtype=np.int16)[:, None]
    edits = np.repeat(prefix_lens, words.shape[1], axis=1)
    run_lens = np.zeros_like(edits)
    source_lens = np.zeros_like(edits)
    distances = np.full(edits.shape, np.inf)
    best_score = np.zeros(words.shape[1], np.int16)
    has_seed_after_gap = np.zeros(words.shape[1], bool)
    distances[0] = 0
    for i, word in enumerate(words, 1):
        is_match = (source_words == word) & (word != 0)
        run_lens[1:] = (run_lens[:-1] + 1) * is_match
        edits[1:], edits[0] = np.minimum(edits[:-1] - is_match, edits[1:]) + 1, i
        for step in (1 << bit for bit in range(len(source_words).bit_length())):
            np.minimum(edits[step:], edits[:-step] + step, out=edits[step:])
        score = i + (prefix_lens - 2 * EDIT_COST * edits).max(axis=0)
        longest_run = run_lens.max(axis=0)
        has_seed_after_gap |= (longest_run >= seed_words) & (score <= best_score)
        ending_flanks = np.flatnonzero(
            (score > best_score) | (has_seed_after_gap & (longest_run > 1))
        )
        match_edits = np.where(
            is_match[:, ending_flanks], edits[1:, ending_flanks], np.iinfo(np.int16).max
        )
        distances[i, ending_flanks], source_lens[i, ending_flanks] = (
            match_edits.min(axis=0),
            match_edits.argmin(axis=0) + 1,
        )
        best_score = np.maximum(best_score, score)
    return distances, source_lens
