"""Tests for the encoded chunk cache. The words are synthetic, and their token IDs are their UTF-8 bytes."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm import tokens
from tests.llm.support import generate_prose


def as_bytes(chunks):
    return np.frombuffer("".join(chunks).encode(), np.uint8), [
        len(chunk.encode()) for chunk in chunks
    ]


def test_encoder_memory_does_not_grow_with_distinct_words():
    tracemalloc.start()
    try:
        encoder = tokens.ChunkedEncoder(as_bytes)
        initial_bytes, _ = tracemalloc.get_traced_memory()
        for text_index in range(10):
            encoder.encode(
                pa.array(
                    [
                        " ".join(
                            f"w{text_index}x{word_index}"
                            for word_index in range(10_000)
                        )
                    ]
                )
            )
        final_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert initial_bytes < 90e6 and final_bytes - initial_bytes < 1e6


@pytest.mark.parametrize("capacity", [1, 20, 200])
def test_slot_collisions_and_full_cache_preserve_token_ids(monkeypatch, capacity):
    monkeypatch.setattr(tokens, "CACHED_CHUNKS", capacity)
    encoder = tokens.ChunkedEncoder(as_bytes)
    for text in [
        None,
        "",
        "é" * 50,
        *(generate_prose(seed % 15 + 1, seed % 40) for seed in range(300)),
    ]:
        for _ in range(2):
            (token_ids,) = encoder.encode(pa.array([text], pa.string())).to_pylist()
            assert np.frombuffer(token_ids, tokens.ID_TYPE).tolist() == list(
                (text or "").encode()
            )


def test_encodes_only_uncached_or_oversized_chunks():
    encode_calls = []
    long_chunk = " " + "x" * tokens.CACHED_CHUNK_BYTES

    def spy_encode(chunks):
        encode_calls.append(chunks)
        return as_bytes(chunks)

    encoder = tokens.ChunkedEncoder(spy_encode)
    for text in ("one two two", "one two three"):
        encoder.encode(pa.array([text + long_chunk]))
    assert encode_calls == [["one", " two", long_chunk], [" three", long_chunk]]
