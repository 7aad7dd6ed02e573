"""Test context pruning bounds against all-pairs alignment. All words are synthetic integers."""

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm import partners
from quotelake.llm.passages import PassageRules

RULES = PassageRules()
WIDTH, SEED = 105, slice(50, 55)


def find_matching_spans(contexts):
    """Return the matching spans among contexts in a single tile, each from a different document."""
    columns = dict.fromkeys(
        ("seed", "tile", "lot", "other_lot", "version"), [0] * len(contexts)
    )
    columns |= {
        "rank": range(len(contexts)),
        "position": [50] * len(contexts),
        "n_words": [WIDTH] * len(contexts),
    }
    columns |= {
        "words": [row.tobytes() for row in contexts],
        "covered": [bytes(WIDTH)] * len(contexts),
    }
    batches = partners.further_stretches(iter([pa.record_batch(columns)]), RULES)
    return pa.Table.from_batches(list(batches)).to_pylist()


def make_random_contexts(count):
    return np.random.default_rng(1).integers(1, 2**32, (count, WIDTH), np.uint32)


@pytest.fixture
def aligned(monkeypatch):
    """Record the number of pairs processed by each alignment call."""
    pair_counts = []
    original_align = partners._edits_to_ends

    def align_spy(words, *args):
        pair_counts.append(words.shape[1] // 2)
        return original_align(words, *args)

    monkeypatch.setattr(partners, "_edits_to_ends", align_spy)
    return pair_counts


def test_skips_alignment_for_shared_text_below_min_length(aligned):
    contexts = make_random_contexts(300)
    contexts[:, 35:70], contexts[:, 100:102] = contexts[0, 35:70], contexts[0, 100:102]
    assert find_matching_spans(contexts) == [] and sum(aligned) == 0


def test_shared_passage_is_aligned_about_once_per_copy(aligned):
    contexts = make_random_contexts(300)
    contexts[:, 20:80] = contexts[0, 20:80]
    actual = [
        (row["rank"], row["source_rank"], row["start"], row["end"])
        for row in find_matching_spans(contexts)
    ]
    assert sorted(actual) == [(rank, 0, 20, 80) for rank in range(1, 300)]
    assert sum(aligned) < 400


@pytest.mark.parametrize("periodic", [False, True])
def test_pruning_preserves_all_pairs_word_coverage(periodic):
    rng, (vocabulary, passage), contexts = (
        np.random.default_rng(2),
        make_random_contexts(2),
        make_random_contexts(120),
    )
    for row in contexts:
        if periodic:
            row[:] = np.repeat(rng.choice(vocabulary[:3], 30), rng.integers(4, 40, 30))[
                :WIDTH
            ]
        else:
            for flank in (slice(49, None, -1), slice(55, None)):
                edited = np.where(rng.random(50) < 0.1, row[flank], passage[flank])
                edited = np.repeat(edited, rng.choice(3, 50, p=[0.02, 0.96, 0.02]))
                row[flank] = np.append(edited, row[flank])[:50]
        row[SEED] = vocabulary[0]
    all_spans = partners._compute_spans(
        *np.tril_indices(len(contexts), -1), contexts, RULES
    ).tolist()
    expected = {
        (rank, pos)
        for rank, _, start, end, *_ in all_spans
        for pos in range(start, end)
    }
    actual = {
        (row["rank"], pos)
        for row in find_matching_spans(contexts)
        for pos in range(row["start"], row["end"])
    }
    assert actual == expected and len(expected) > 1000
