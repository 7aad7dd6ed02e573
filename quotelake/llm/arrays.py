"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotelake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

SLICE_BYTES = 1 << 20


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from buffers. ``offsets`` are measured in elements of ``data``, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an array of integer lists by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two parallel arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of each run of equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def columns_to_numpy(
    batch: pa.RecordBatch | pa.Table, *col_names: str
) -> list[np.ndarray]:
    return [batch[col_name].to_numpy(zero_copy_only=False) for col_name in col_names]


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield contiguous row slices of about ``SLICE_BYTES`` each. A longer text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(np.cumsum(sizes) // SLICE_BYTES).tolist())
    )


def apply_in_slices(
    func: Callable[..., pa.Array], texts: pa.Array, *extra_columns: pa.Array
) -> pa.Array:
    """Apply ``func`` to one slice of rows at a time to bound memory usage."""
    results = [
        func(*(column[row_slice] for column in (texts, *extra_columns)))
        for row_slice in text_slices(texts)
    ]
    return pa.concat_arrays(results)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans multiple batches. Groups must be of bounded size."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(*columns_to_numpy(batch, *keys))[-2]
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending
