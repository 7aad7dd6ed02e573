import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelake.llm import bpe, queries, tokens
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    collect_sorted_rows,
)

BYTE_VOCABULARY_PATH = tokens.vocabulary_path(queries.BYTE_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_file(BYTE_VOCABULARY_PATH)
CODEC = bpe.BytePairCodec(Path(BYTE_VOCABULARY_PATH).read_text("utf-8"))

FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0 　.,'1×é東́՘",
    "a",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
    "".join
)


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_encode_matches_reference_tokenizer_and_round_trips(texts):
    ids = CODEC.encode(pa.array(texts))
    assert ids.to_pylist() == [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert CODEC.decode(ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300)))
def test_decode_matches_reference_tokenizer(ids):
    decoded = CODEC.decode(pa.array([ids, None], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False),
        "",
    ]


def test_segment_tree_root_tracks_minimum_leaf():
    rng = np.random.default_rng(0)
    leaves = rng.integers(100, size=(5, 16))
    rows = np.arange(5)
    trees = bpe.PairSegmentTrees(leaves)
    for positions, values in zip(
        rng.integers(16, size=(200, 5)), rng.integers(100, size=(200, 5))
    ):
        leaves[rows, positions] = values
        trees.update(rows, positions, values)
        assert trees.roots(rows).tolist() == leaves.min(axis=1).tolist()


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_CHUNKS", 3)
    for text in ("one two three", "one two four five", "five one"):
        assert CODEC.encode(pa.array([text])).to_pylist() == [
            REFERENCE_TOKENIZER.encode(text).ids
        ]


def test_round_trip_query_matches_reference_tokenizer(spark, data_root):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    table = pq.read_table(f"{data_root}/sf0.01/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(encoding),
            sha256_hex(",".join(map(str, encoding.ids))),
            sha256_hex(REFERENCE_TOKENIZER.decode(encoding.ids, False)),
        )
        for doc_id, encoding in zip(
            table["doc_id"],
            REFERENCE_TOKENIZER.encode_batch(table["text"], add_special_tokens=False),
        )
    ]
    assert collect_sorted_rows(
        queries.bpe_round_trip(spark, f"{data_root}/sf0.01")
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), []], ids=["odd rows", "no rows"]
)
def test_encodes_and_decodes_columns(spark, rows):
    encoded_df = create_documents_df(spark, rows, clashing=True).withColumn(
        "ids", bpe.encode("text", BYTE_VOCABULARY_PATH)
    )
    assert collect_sorted_rows(
        encoded_df, "doc_id", "ids", bpe.decode("ids", BYTE_VOCABULARY_PATH)
    ) == sort_rows(
        (doc_id, REFERENCE_TOKENIZER.encode(text or "").ids, text or "")
        for doc_id, text in rows
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(
            Path(tokens.vocabulary_path(queries.WORD_VOCABULARY)).read_text("utf-8")
        )
