import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelake.llm import queries
from quotelake.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack,
    plan_slots,
)
from quotelake.llm.tokens import vocabulary_path
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_prose,
)

WORD_VOCABULARY_PATH = vocabulary_path(queries.WORD_VOCABULARY)


def best_fit_decreasing(lengths, capacity):
    """Pack pieces one at a time using best-fit decreasing and return the sorted sequence fill sizes."""
    fill_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (size for size in fill_sizes if size + length <= capacity), default=0
        )
        if best_fit:
            fill_sizes.remove(best_fit)
        fill_sizes.append(best_fit + length)
    return sorted(fill_sizes)


def get_contiguous_fill_sizes(slots):
    fill_sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == fill_sizes[sequence_id]
        fill_sizes[sequence_id] += length
    return sorted(fill_sizes.values())


def assert_valid_packing(manifest_df, rows):
    tokenizer = Tokenizer.from_file(WORD_VOCABULARY_PATH)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_idx, piece_tokens in enumerate(
            np.split(ids, range(4096, len(ids), 4096))
        ):
            expected.append(
                (
                    doc_id,
                    piece_idx,
                    4096 * piece_idx,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    actual = manifest_df.collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    fill_sizes = get_contiguous_fill_sizes(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert fill_sizes == best_fit_decreasing([row[3] for row in expected], 4096)


@given(st.lists(st.integers(1, 30), max_size=200))
def test_slot_plan_matches_best_fit_decreasing(lengths):
    assigned, slots = [], []
    for run in plan_slots(Counter(lengths), 30):
        for i, rank in enumerate(range(run.first_rank, run.last_rank + 1)):
            sequence_idx, slot_idx = divmod(i, run.per_sequence)
            assigned.append((run.length, rank))
            slots.append(
                (
                    run.first_sequence + sequence_idx,
                    run.first_offset + slot_idx * run.length,
                    run.length,
                )
            )
    assert sorted(assigned) == sorted(
        (size, rank) for size, n in Counter(lengths).items() for rank in range(n)
    )
    assert get_contiguous_fill_sizes(slots) == best_fit_decreasing(lengths, 30)


def test_slot_plan_stays_small_for_large_counts():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 513)}, 512))
        < 3000
    )


def test_query_packs_every_piece(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.01/documents.parquet").to_pydict()
    assert_valid_packing(
        queries.packed_pieces(spark, f"{data_root}/sf0.01"),
        zip(table["doc_id"], table["text"]),
    )


@pytest.mark.parametrize("empty", [False, True], ids=["odd rows", "no rows"])
def test_manifest_handles_edge_cases(spark, empty):
    rows = make_edge_case_documents() + [
        (size, "a " * size) for size in (4095, 4096, 8191)
    ]
    rows += [(100 + i, "One common length") for i in range(2000)] + [
        (20, "É, ΟΔΟΣ. İ ́x")
    ]
    rows = [] if empty else rows
    assert_valid_packing(
        queries.packing_manifest(create_documents_df(spark, rows, clashing=True)), rows
    )


def test_sequences_contain_each_piece_at_its_offset(spark):
    rows = [(doc_id, generate_prose(1 + 3 * doc_id, doc_id)) for doc_id in range(20)]
    packed_df = pack(
        split_into_pieces(
            create_documents_df(spark, rows), WORD_VOCABULARY_PATH, 64, end_id=1
        ),
        64,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset :].startswith(piece.ids)
            and len(sequence.ids) <= 4 * 64
        )
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)
