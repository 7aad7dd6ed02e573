"""Tokenize full texts, using a cache to encode each distinct word once per worker.

Tokenizers that pre-tokenize on word boundaries never merge a word with the following space or punctuation.
Texts are split into chunks at those boundaries, and only chunks missing from the worker's cache are encoded.
"""

import os
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotelake.llm.arrays import (
    apply_in_slices,
    from_buffers,
    sizes_to_offsets,
    to_buffers,
)
from quotelake.llm.words import hash_values, is_space
from quotelake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

ID_TYPE = np.dtype("<u4")
CACHED_CHUNKS = 1_300_000
CACHED_CHUNK_BYTES = 40

# Encoding objects are many times larger than their token ids, so encode in batches to limit memory use.
_ENCODE_BATCH_SIZE = 1024

# Used to detect tokenizers whose tokens span chunk boundaries.
_PROBE_TEXT = "Two  words, it's 12.5 été.\n\n New York  end. "

Tool = TypeVar("Tool")


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_ids(text: Column | str, tokenizer_path: str) -> Column:
    """Encode text with a ``tokenizers`` file and return the token ids packed as little-endian uint32.

    No special tokens are added and nothing is truncated. Null text produces no ids.
    """
    get_encoder = _library_encoder(tokenizer_path)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return get_encoder().encode(texts).cast(pa.binary())

    return ids(text)


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Return the number of tokens that ``token_ids`` produces for a text."""
    get_encoder = _library_encoder(tokenizer_path)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pc.divide(
            pc.binary_length(get_encoder().encode(texts)), ID_TYPE.itemsize
        )

    return count(text)


def load_once_per_worker(
    path: str, factory: Callable[[str], Tool]
) -> Callable[[], Tool]:
    """Broadcast a vocabulary file and return a getter that calls ``factory`` on its text once per worker.

    Workers retain broadcast values between tasks, so the instance is cached inside the broadcast value.
    """
    broadcast = SparkSession.active().sparkContext.broadcast(
        {"text": Path(path).read_text("utf-8")}
    )

    def get_or_create() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(cache["text"])
        return cache["tool"]

    return get_or_create


class ChunkCache:
    """Token id cache for short chunks, backed by fixed-size flat arrays and cleared when full.

    Python objects would use far more memory, which a worker retains even after they are freed.
    Each chunk hashes to a slot that points to the slot's latest entry: a chunk followed by its token ids.
    """

    def __init__(self):
        self._slots = np.zeros(4 * CACHED_CHUNKS, np.int32)
        self._offsets = np.zeros(2 * CACHED_CHUNKS + 3, np.int32)
        self._data = np.zeros(CACHED_CHUNKS * CACHED_CHUNK_BYTES, np.uint8)
        self._clear()

    def ids_of(
        self, chunks: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids for each chunk, passing only cache misses to ``encode``."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        cached = pa.Array.from_buffers(pa.binary(), self._count, buffers)
        slots = hash_values(chunks) % len(self._slots)
        entries = self._slots[slots]
        is_miss = pc.not_equal(cached.take(entries), chunks)
        new_chunks = chunks.filter(is_miss)
        new_ids = encode(new_chunks)
        ids = pc.replace_with_mask(
            cached.take(entries + 1).cast(new_ids.type), is_miss, new_ids
        )
        self._keep(slots[is_miss.to_numpy(zero_copy_only=False)], new_chunks, new_ids)
        return ids

    def _clear(self) -> None:
        """Reset all slots to a single sentinel entry: the empty chunk with no token ids."""
        self._slots[:], self._count = 0, 2

    def _keep(self, slots: np.ndarray, chunks: pa.Array, ids: pa.Array) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(chunks).to_numpy() <= CACHED_CHUNK_BYTES
        )
        interleaved = np.column_stack([cacheable, cacheable + len(chunks)]).ravel()
        data, offsets = to_buffers(pa.concat_arrays([chunks, ids]).take(interleaved))
        start = self._count
        end = self._count + len(interleaved)
        byte_offset = int(self._offsets[self._count])
        if end >= len(self._offsets) or byte_offset + len(data) > len(self._data):
            self._clear()
            return
        self._data[byte_offset : byte_offset + len(data)] = data
        self._offsets[start : end + 1] = byte_offset + offsets
        self._slots[slots[cacheable]], self._count = np.arange(start, end, 2), end


class ChunkedEncoder:
    """Caching text encoder. ``encode_chunks`` maps strings to flattened token ids and per-string counts."""

    def __init__(
        self, encode_chunks: Callable[[Sequence[str]], tuple[np.ndarray, Sequence[int]]]
    ):
        self._encode_chunks = encode_chunks
        self._known = ChunkCache()
        self._ends_space = _build_suffix_table(str.isspace, below=0x3001)
        self._ends_letter = _build_suffix_table(str.isalpha, below=0x500)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as packed ``ID_TYPE`` bytes."""
        return apply_in_slices(self._encode_slice, texts)

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_buffers(texts)
        boundaries = self._borders(data, text_offsets)
        chunks = from_buffers(data, boundaries).dictionary_encode()
        ids, offsets = to_buffers(
            self._known.ids_of(chunks.dictionary, self._ids_of).take(chunks.indices)
        )
        return from_buffers(ids, offsets[np.searchsorted(boundaries, text_offsets)])

    def _borders(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find chunk boundaries: where whitespace starts, and between a letter and a period or comma."""
        candidates = (
            np.flatnonzero(
                (is_space(data) | (data == ord(".")) | (data == ord(",")))[2:]
            )
            + 2
        )
        suffix = data[candidates - 2], data[candidates - 1]
        mask = np.zeros(len(data) + 1, bool)
        mask[candidates] = np.where(
            is_space(data[candidates]),
            ~self._ends_space[suffix],
            self._ends_letter[suffix],
        )
        mask[text_offsets] = True
        return np.flatnonzero(mask)

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        strings = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        ids, counts = self._encode_chunks(strings)
        return from_buffers(ids.astype(ID_TYPE), sizes_to_offsets(counts))


def _build_suffix_table(predicate: Callable[[str], bool], below: int) -> np.ndarray:
    """Build a lookup table from a text's last two bytes to whether its last character matches ``predicate``."""
    table = np.zeros((256, 256), bool)
    for character in filter(predicate, map(chr, range(below))):
        *leading, last = character.encode()
        table[leading[-1] if leading else slice(None), last] = True
    return table


def _library_encoder(tokenizer_path: str) -> Callable[[], ChunkedEncoder]:
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    chunked_ids = (
        _build_encoder(tokenizer_json).encode(pa.array([_PROBE_TEXT]))[0].as_py()
    )
    expected = _load_tokenizer(tokenizer_json).encode(
        _PROBE_TEXT, add_special_tokens=False
    )
    if np.frombuffer(chunked_ids, ID_TYPE).tolist() != expected.ids:
        raise ValueError(f"{tokenizer_path} has tokens that reach across word borders.")
    return load_once_per_worker(tokenizer_path, _build_encoder)


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Spark runs one worker per core, so the library must not start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_encoder(tokenizer_json: str) -> ChunkedEncoder:
    tokenizer = _load_tokenizer(tokenizer_json)

    def encode_chunks(chunks: Sequence[str]) -> tuple[np.ndarray, list[int]]:
        encoded = []
        for i in range(0, len(chunks), _ENCODE_BATCH_SIZE):
            batch = tokenizer.encode_batch_fast(
                chunks[i : i + _ENCODE_BATCH_SIZE], add_special_tokens=False
            )
            encoded += [encoding.ids for encoding in batch]
        return np.array([token for ids in encoded for token in ids], ID_TYPE), list(
            map(len, encoded)
        )

    return ChunkedEncoder(encode_chunks)
