"""Vectorized word splitting. Words are delimited by ASCII whitespace (0x20 and 0x09-0x0D)."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from quotelake.llm.arrays import (
    from_buffers,
    sizes_to_offsets,
    expand_ranges,
    to_buffers,
)
from quotelake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# The golden ratio in fixed point. The multiplier must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    hashes = map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(values))


@dataclass(frozen=True)
class Words:
    """Flattened words from a batch of texts. The words of text ``i`` start at index ``first[i]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    strings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, offsets = to_buffers(texts)
        is_word_byte = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        strings = from_buffers(data[is_word_byte], sizes_to_offsets(ends - starts))
        return cls(
            data, offsets, starts, ends, np.searchsorted(starts, offsets), strings
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``size`` words within a text."""
        return expand_ranges(self.first[:-1], np.maximum(self.counts - size + 1, 0))

    def hashes(self, mask: np.ndarray | None = None) -> np.ndarray:
        """Return a 64-bit hash per word, optionally filtered by ``mask``. Each distinct word is hashed once."""
        encoded = (
            self.strings if mask is None else self.strings.filter(mask)
        ).dictionary_encode()
        return hash_values(encoded.dictionary)[encoded.indices.to_numpy()]


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial rolling hash for each full window of ``size`` values."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    window_sums = prefix_sums[size:] - prefix_sums[:-size]
    return window_sums * np.cumprod(
        np.full(len(window_sums), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
