"""Seed-chain-extend alignment: find similar spans between two word sequences from their shared seeds.

Seeds are extended into maximal exact matches. Collinear matches are chained under a linear gap cost
(Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison", 2005). The gaps and both
ends of a chain are aligned by edit distance with X-drop termination (Zhang et al., "A greedy algorithm for
aligning DNA sequences", 2000). A gap that fails the X-drop test is still bridged if matches would otherwise
remain uncovered and the span across it meets the similarity threshold.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from quotelake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# A matched word scores 1. Chaining subtracts GAP_COST for each word skipped in either sequence. Alignment
# subtracts EDIT_COST per edit and stops once the score falls more than MAX_DROP below the best so far.
GAP_COST = 0.125
EDIT_COST = 2
MAX_DROP = 15


class Match(NamedTuple):
    """An exact match between ``words[start:end]`` and ``source[start + shift : end + shift]``."""

    start: int
    end: int
    shift: int


class AlignedSpan(NamedTuple):
    """A word range, the source range it aligns to, and the number of edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class FenwickMax:
    """Fenwick tree for prefix-maximum queries over an array whose entries only increase."""

    def __init__(self, size: int, min_value: tuple):
        self._nodes = [min_value] * (size + 1)

    def lift(self, index: int, value: tuple) -> None:
        index += 1
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], value)
            index += index & -index

    def best_of_first(self, count: int) -> tuple:
        prefix_max = self._nodes[0]
        while count:
            prefix_max = max(prefix_max, self._nodes[count])
            count -= count & -count
        return prefix_max


def find_covering_spans(
    words: Sequence,
    source: Sequence,
    seeds: Iterable[tuple[int, int]],
    covered: np.ndarray,
    min_words: int,
    min_similarity: float,
) -> Iterator[AlignedSpan]:
    """Yield similar spans around the seeds that cover new words, updating the ``covered`` mask in place."""
    matches = drop_redundant_matches(
        find_maximal_matches(words, source, seeds), min_words
    )

    def has_uncovered_words(span: Match | AlignedSpan) -> bool:
        return not covered[span.start : span.end].all()

    def generate_candidate_spans() -> Iterator[AlignedSpan]:
        for chain in build_chains(matches):
            if not covered[chain[0].start : chain[-1].end].all():
                for alignment in align(words, source, chain):
                    yield from find_similar_spans(alignment, min_words, min_similarity)
        if len(matches) > 1 and any(map(has_uncovered_words, matches)):
            for chain in build_chains(_trim_overlaps(matches)):
                if len(chain) > 1 and any(map(has_uncovered_words, chain)):
                    yield from _find_bridged_spans(
                        words, source, chain, covered, min_words, min_similarity
                    )

    for span in filter(has_uncovered_words, generate_candidate_spans()):
        covered[span.start : span.end] = True
        yield span


def min_shared_bigrams(min_words: int, min_similarity: float) -> int:
    """Return a lower bound on a similar span's shared bigrams, given that an edit breaks at most two."""
    return int(min_words * (2 * min_similarity - 1)) - 1


def find_maximal_matches(
    words: Sequence, source: Sequence, seeds: Iterable[tuple[int, int]]
) -> list[Match]:
    """Extend ``(position, source_position)`` seeds into maximal exact matches, sorted by start."""
    matches, end_by_shift = [], {}
    for position, source_position in sorted(seeds):
        shift = source_position - position
        if position < end_by_shift.get(shift, 0):
            continue
        start = position
        end = _extend_exact_match(words, source, position, shift)
        if end > start:
            while (
                start > max(0, -shift) and words[start - 1] == source[start - 1 + shift]
            ):
                start -= 1
            matches.append(Match(start, end, shift))
            end_by_shift[shift] = end
    return sorted(matches)


def drop_redundant_matches(matches: Sequence[Match], min_words: int) -> list[Match]:
    """Drop matches that are fully covered by their neighbours. ``matches`` must be sorted.

    Periodic text matches at every shift, so only enough matches to preserve coverage are kept. Words in
    a match of at least ``min_words`` remain covered by such a match.
    """
    retained = []
    for match in matches:
        if retained and match.end <= retained[-1].end:
            continue
        if retained and match.start == retained[-1].start:
            retained.pop()
        retained.append(match)
        if len(retained) > 2 and retained[-3].end >= match.start:
            left_is_long, middle_is_long, right_is_long = (
                m.end - m.start >= min_words for m in retained[-3:]
            )
            if not middle_is_long or (left_is_long and right_is_long):
                del retained[-2]
    return retained


def build_chains(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Partition sorted matches into collinear chains, highest score first.

    A linear gap cost decomposes into one term per match. A sweep over the first sequence therefore needs
    only the best completed match that ends early enough in the source, which is a Fenwick tree query.
    """
    source_ends = sorted(match.end + match.shift for match in matches)
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    score_tree = FenwickMax(len(matches), (0.0, -1))
    scores, predecessors = [], []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            _, end, shift = matches[index := pending.pop()]
            adjusted_score = scores[index] + GAP_COST * (2 * end + shift)
            score_tree.lift(
                bisect_left(source_ends, end + shift), (adjusted_score, index)
            )
        adjusted_score, index = score_tree.best_of_first(
            bisect_right(source_ends, match.start + match.shift)
        )
        gain = adjusted_score - GAP_COST * (2 * match.start + match.shift)
        scores.append(match.end - match.start + max(gain, 0))
        predecessors.append(index if gain > 0 else None)

    unassigned = set(range(len(matches)))
    for index in sorted(unassigned, key=lambda index: -scores[index]):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align(
    words: Sequence, source: Sequence, chain: Sequence[Match]
) -> Iterator[list[Match]]:
    """Align a chain's gaps and extend both ends, splitting the chain at gaps that cannot be aligned."""
    alignment, lower_bound = [], (0, 0)
    upper_bounds = [(match.start, match.start + match.shift) for match in chain[1:]] + [
        (len(words), len(source))
    ]
    for match, upper_bound in zip(chain, upper_bounds):
        start, end, shift = match
        if not alignment:
            extension, _ = _extend_alignment(
                words[lower_bound[0] : start][::-1],
                source[lower_bound[1] : start + shift][::-1],
            )
            alignment = [
                Match(start - m.end, start - m.start, shift - m.shift)
                for m in extension[::-1]
            ]
        gap = words[end : upper_bound[0]], source[end + shift : upper_bound[1]]
        extension, bridged = _extend_alignment(*gap, bridge=match != chain[-1])
        alignment += [
            match,
            *(Match(end + m.start, end + m.end, shift + m.shift) for m in extension),
        ]
        if not bridged:
            yield alignment
            alignment, lower_bound = [], (end, end + shift)


def find_similar_spans(
    alignment: Sequence[Match], min_words: int, min_similarity: float
) -> Iterator[AlignedSpan]:
    """Yield maximal spans with at least ``min_words`` words and at most ``1 - min_similarity`` edits per word."""
    edits = list(
        accumulate(
            (_gap_size(left, right) for left, right in pairwise(alignment)), initial=0
        )
    )
    for first, last in _similar_ranges(alignment, edits, min_words, min_similarity):
        yield _stretch(alignment, edits, first, last)


def extend_span(
    words: Sequence, source: Sequence, span: AlignedSpan, min_similarity: float
) -> AlignedSpan:
    """Extend a span in both directions by X-drop alignment, without falling below ``min_similarity``."""

    def find_extension(
        flank: Sequence, source_flank: Sequence, length: int, edits: int
    ) -> tuple[int, int, int]:
        best = 0, 0, edits
        for left, right in pairwise(
            [Match(0, 0, 0), *_extend_alignment(flank, source_flank)[0]]
        ):
            edits += _gap_size(left, right)
            if edits <= (1 - min_similarity + 1e-9) * (length + right.end):
                best = right.end, right.end + right.shift, edits
        return best

    start, end, source_start, source_end, edits = span
    forward, source_forward, edits = find_extension(
        words[end:], source[source_end:], end - start, edits
    )
    end = end + forward
    source_end = source_end + source_forward
    backward, source_backward, edits = find_extension(
        words[:start][::-1], source[:source_start][::-1], end - start, edits
    )
    return AlignedSpan(
        start - backward, end, source_start - source_backward, source_end, edits
    )


def _similar_ranges(
    alignment: Sequence[Match],
    edits: Sequence[int],
    min_words: int,
    min_similarity: float,
) -> Iterator[tuple[int, int]]:
    """Yield the first and last match index of each maximal similar span, given cumulative ``edits`` per match."""
    max_edit_rate = 1 - min_similarity + 1e-9
    excess_edits = [
        edit_count - max_edit_rate * match.end
        for match, edit_count in zip(alignment, edits)
    ]
    suffix_min_excess = list(accumulate(reversed(excess_edits), min))[::-1]
    previous_last = -1
    for index, first_match in enumerate(alignment):
        last = (
            bisect_right(
                suffix_min_excess, edits[index] - max_edit_rate * first_match.start
            )
            - 1
        )
        if (
            last > previous_last
            and alignment[last].end - first_match.start >= min_words
        ):
            previous_last = last
            yield index, last


def _stretch(
    alignment: Sequence[Match], edits: Sequence[int], first: int, last: int
) -> AlignedSpan:
    (start, _, start_shift), (_, end, end_shift) = alignment[first], alignment[last]
    return AlignedSpan(
        start, end, start + start_shift, end + end_shift, edits[last] - edits[first]
    )


def _find_bridged_spans(
    words: Sequence,
    source: Sequence,
    chain: Sequence[Match],
    covered: np.ndarray,
    min_words: int,
    min_similarity: float,
) -> Iterator[AlignedSpan]:
    """Yield the similar spans of a whole chain, bridging the gaps at which ``align`` splits it.

    Similarity is evaluated on the full span, which is then split at gaps treated as original text: those
    with both sides already ``covered``, and those with at least ``min_words`` words missing from the source.
    """
    merged, edits, split_indices = [], [], []
    for alignment in align(words, source, chain):
        if merged:
            alignment = [
                match for match in alignment if _overlap(merged[-1], match) <= 0
            ]
            left, right = merged[-1], alignment[0]
            gap = (
                words[left.end : right.start],
                source[left.end + left.shift : right.start + right.shift],
            )
            distance = _edit_distance(*gap)
            unmatched_count = distance - max(0, right.shift - left.shift)
            if unmatched_count >= min_words or (
                covered[left.end - 1] and covered[right.start]
            ):
                split_indices.append(len(merged))
        gap_sizes = (_gap_size(left, right) for left, right in pairwise(alignment))
        edits += accumulate(gap_sizes, initial=edits[-1] + distance if merged else 0)
        merged += alignment
    for first, last in _similar_ranges(merged, edits, min_words, min_similarity):
        boundaries = [
            first,
            *(index for index in split_indices if first < index <= last),
            last + 1,
        ]
        yield from (
            _stretch(merged, edits, start, stop - 1)
            for start, stop in pairwise(boundaries)
        )


def _trim_overlaps(matches: Sequence[Match]) -> list[Match]:
    """Trim sorted matches so they can be chained where repeated words at a gap's edge make them overlap."""
    _, ends, shifts = np.array(matches).T
    trimmed = []
    for index, (start, end, shift) in enumerate(matches):
        overlaps = ends[:index] - start + np.maximum(shifts[:index] - shift, 0)
        trimmed.append(
            Match(
                start + int(overlaps[overlaps < end - start].max(initial=0)), end, shift
            )
        )
    return sorted(trimmed)


def _overlap(left: Match, right: Match) -> int:
    """Return how many words ``right`` starts before ``left`` ends, taking the maximum over both sequences."""
    return left.end - right.start + max(0, left.shift - right.shift)


def _edit_distance(words: Sequence, source: Sequence) -> int:
    shorter, longer = sorted((words, source), key=len)
    longer, offsets = np.array(longer), np.arange(len(longer) + 1)
    row = offsets.copy()
    for row_index, word in enumerate(shorter, 1):
        row[1:], row[0] = (
            np.minimum(row[:-1] + (longer != word), row[1:] + 1),
            row_index,
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def _gap_size(left: Match, right: Match) -> int:
    """Return the number of words between two matches, taking the maximum over both sequences."""
    return right.start - left.end + max(0, right.shift - left.shift)


def _extend_exact_match(
    words: Sequence, source: Sequence, position: int, shift: int
) -> int:
    limit = min(len(words), len(source) - shift)
    while position < limit and words[position] == source[position + shift]:
        position += 1
    return position


def _may_pay(words: Sequence, source: Sequence, start: int, bridge: bool) -> bool:
    """Check whether aligning both sequences from ``start`` could score above 0 or ``bridge`` all the words.

    Uses an upper bound: every word found in the reachable part of the source counts as a match, and
    every other word as a substitution.
    """
    indel_cost = EDIT_COST - 0.5
    lookahead = int(MAX_DROP / indel_cost) + 1
    reachable_words = set(source[start : start + lookahead])
    score = 0
    for position in range(start, len(words)):
        reachable_words.update(source[position + lookahead : position + lookahead + 1])
        score += 1 if words[position] in reachable_words else 1 - EDIT_COST
        if not -MAX_DROP - indel_cost <= score <= 0:
            return score > 0
    return bridge


def _extend_alignment(
    words: Sequence, source: Sequence, bridge: bool = False
) -> tuple[list[Match], bool]:
    """Return the matches of the best prefix alignment, and whether it bridges both sequences end to end.

    A path is a linked list of ``(start, end, shift, predecessor)``: a possibly empty match and the path one
    edit earlier. For each edit count, ``wavefront`` holds the furthest-reaching path on each diagonal.
    """
    size = len(words)
    source_size = len(source)
    best_score = _extend_exact_match(words, source, 0, 0)
    best_path = (0, best_score, 0, None)
    edits = 0
    bridged = False
    wavefront = {0: best_path} if _may_pay(words, source, best_score, bridge) else {}
    while wavefront:
        final_path = wavefront.get(source_size - size)
        if bridge and final_path and final_path[1] == size:
            best_path, bridged = final_path, True
            break
        edits += 1
        starts, predecessors = {}, {}
        for shift, path in wavefront.items():
            end = path[1]
            for start, diagonal in (
                (end + 1, shift),
                (end + 1, shift - 1),
                (end, shift + 1),
            ):
                if (
                    starts.get(diagonal, -1) < start <= size
                    and start + diagonal <= source_size
                ):
                    starts[diagonal], predecessors[diagonal] = start, path
        wavefront = {}
        for shift, start in starts.items():
            end = start
            while (
                end < size
                and end + shift < source_size
                and words[end] == source[end + shift]
            ):
                end += 1
            score = end + shift / 2 - EDIT_COST * edits
            if score >= best_score - MAX_DROP:
                wavefront[shift] = start, end, shift, predecessors[shift]
                if score > best_score:
                    best_path, best_score = wavefront[shift], score

    matches = []
    while best_path:
        start, end, shift, best_path = best_path
        if end > start:
            matches.append(Match(start, end, shift))
    return matches[::-1], bridged
