"""Byte-level BPE encoding and decoding, with a segment tree over the ranks of adjacent pairs.

Each word's tree has one leaf per adjacent symbol pair, and each node stores the minimum (rank, position)
in its subtree. The root is therefore the leftmost pair with the lowest rank. Each merge updates three
leaves and their paths to the root, so encoding an n-byte word is O(n log n) in the worst case.

Token ids match those of the ``tokenizers`` library. Only pre-tokenization is delegated to that library,
because it depends on the version of the Unicode tables.
"""

import json
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from quotelake.llm.arrays import (
    from_buffers,
    sizes_to_offsets,
    expand_ranges,
    to_buffers,
    to_lists,
)
from quotelake.llm.tokens import ID_TYPE, ChunkedEncoder, load_once_per_worker
from quotelake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

_NO_PAIR = np.iinfo(np.int64).max
_NO_SYMBOL = -1


def encode(text: Column | str, tokenizer_path: str) -> Column:
    """Encode text as an array of token ids. Null or empty text yields an empty array.

    Added tokens such as the end-of-text marker are recognised but never appended, and nothing is truncated.
    Rows are encoded independently, so duplicates, extra columns and empty tables need no special handling.
    """
    get_codec = load_once_per_worker(tokenizer_path, BytePairCodec)

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return get_codec().encode(texts)

    return encode_udf(text)


def decode(ids: Column | str, tokenizer_path: str) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 bytes become replacement characters.
    """
    get_codec = load_once_per_worker(tokenizer_path, BytePairCodec)

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return get_codec().decode(id_lists)

    return decode_udf(ids)


def round_trip(text: Column | str, tokenizer_path: str) -> Column:
    """Encode and decode text in a single UDF, returning a struct of ``ids`` and ``decoded``."""
    get_codec = load_once_per_worker(tokenizer_path, BytePairCodec)

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_codec().decode(ids)], ["ids", "decoded"]
        )

    return round_trip_udf(text)


class PairSegmentTrees:
    """A batch of min segment trees, one per row of ``leaves``. The row width must be a power of two."""

    def __init__(self, leaves: np.ndarray):
        self._width = leaves.shape[1]
        levels = [leaves]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        self._nodes = np.hstack([levels[0], *levels]).ravel()
        self._heights = np.arange(len(levels))[:, None]

    def roots(self, tree_indices: np.ndarray) -> np.ndarray:
        return self._nodes[tree_indices * 2 * self._width + 1]

    def update(
        self,
        tree_indices: np.ndarray,
        leaf_indices: np.ndarray,
        values: np.ndarray | int,
    ) -> None:
        """Set one leaf per tree and update its ancestors with a running minimum over the path's siblings."""
        path = tree_indices * 2 * self._width + (
            (leaf_indices + self._width) >> self._heights
        )
        minima = np.empty_like(path)
        minima[0], minima[1:] = values, self._nodes[path[:-1] ^ 1]
        self._nodes[path] = np.minimum.accumulate(minima)


class MergeRules:
    """BPE merge rules, given as (left id, right id, merged id) triples in rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.array(rules, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)

    def apply(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Apply merges within consecutive words of the given sizes. Consumed symbols become ``_NO_SYMBOL``.

        Words of similar size are batched, with one merge per word per step, to keep the loop vectorized.
        """
        merged = symbols.copy()
        starts = sizes_to_offsets(sizes)[:-1]
        widths = 2 ** np.frexp(sizes)[1].astype(np.int64)
        for width in np.unique(widths[sizes > 1]).tolist():
            word_indices = np.flatnonzero(widths == width)
            rows, symbol_indices = expand_ranges(
                starts[word_indices], sizes[word_indices]
            )
            cells = rows, symbol_indices - starts[word_indices][rows]
            grid = np.full((len(word_indices), width), _NO_SYMBOL)
            grid[cells] = symbols[symbol_indices]
            merged[symbol_indices] = self._merge_rows(grid)[cells]
        return merged

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, position: np.ndarray
    ) -> np.ndarray:
        rank = self._pairs.get_indexer(left << 32 | right)
        return np.where(rank < 0, _NO_PAIR, rank << 32 | position)

    def _merge_rows(self, grid: np.ndarray) -> np.ndarray:
        """Merge each row as a circular linked list. Its trailing ``_NO_SYMBOL`` avoids boundary checks."""
        num_rows, width = grid.shape
        symbols = grid.ravel()
        position = np.tile(np.arange(width), num_rows)
        next_pos = (position + 1) % width
        prev_pos = (position - 1) % width
        trees = PairSegmentTrees(
            self._leaves(symbols, np.roll(symbols, -1), position).reshape(grid.shape)
        )
        active_rows = np.arange(num_rows)
        while len(active_rows := active_rows[trees.roots(active_rows) != _NO_PAIR]):
            best_pair = trees.roots(active_rows)
            base = active_rows * width
            left = best_pair & 0xFFFFFFFF
            right = next_pos[base + left]
            before = prev_pos[base + left]
            after = next_pos[base + right]
            merged_id = self._merged[best_pair >> 32]
            symbols[base + left], symbols[base + right] = merged_id, _NO_SYMBOL
            next_pos[base + left], prev_pos[base + after] = after, left
            trees.update(active_rows, right, _NO_PAIR)
            trees.update(
                active_rows, left, self._leaves(merged_id, symbols[base + after], left)
            )
            trees.update(
                active_rows,
                before,
                self._leaves(symbols[base + before], merged_id, before),
            )
        return grid


class BytePairCodec:
    """Encoder and decoder for a plain byte-level BPE model, built from a ``tokenizers`` JSON string."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )
        self._merges = MergeRules(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._encoder = ChunkedEncoder(self._encode_chunks)

        codepoint_to_byte = _byte_level_alphabet()
        self._id_of_letter = np.full(max(codepoint_to_byte) + 1, _NO_SYMBOL)
        self._id_of_letter[list(codepoint_to_byte)] = [
            vocabulary[chr(codepoint)] for codepoint in codepoint_to_byte
        ]
        id_to_bytes = {
            id_: token.translate(codepoint_to_byte).encode("latin-1")
            for token, id_ in vocabulary.items()
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in self._added.items()}
        self._bytes = pa.array(
            [id_to_bytes.get(id_) for id_ in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_buffers(self._encoder.encode(texts))
        return to_lists(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._bytes)))
        data, offsets = to_buffers(self._bytes.take(valid_ids))
        texts = from_buffers(
            data,
            offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        words = []
        chunk_word_offsets = [0]
        added_token_ids = {}
        for chunk in chunks:
            for index, part in enumerate(self._added_pattern.split(chunk)):
                if index % 2:
                    added_token_ids[len(words)] = self._added[part]
                    words.append(" ")
                else:
                    words += [word for word, _ in self._splitter.pre_tokenize_str(part)]
            chunk_word_offsets.append(len(words))

        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = sizes_to_offsets(sizes)
        symbols = self._id_of_letter[
            np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        ]
        symbols[starts[list(added_token_ids)]] = list(added_token_ids.values())
        merged = self._merges.apply(symbols, sizes)
        is_token = merged != _NO_SYMBOL
        return merged[is_token], np.diff(
            sizes_to_offsets(is_token)[starts[chunk_word_offsets]]
        )


def _byte_level_alphabet() -> dict[int, int]:
    """Map each code point in the byte-level alphabet to the byte it represents.

    Visible Latin-1 characters map to themselves. The other bytes are assigned code points starting at 256.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {byte: byte for byte in range(256) if byte not in remapped_bytes} | dict(
        enumerate(remapped_bytes, 256)
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normalization, prefixes or suffixes is supported."
        )
