"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time, to bound memory usage.
SLICE_BYTES = 2**20

_SPACE = ord(" ")
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_offsets(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Yield contiguous row slices, each spanning less than ``size`` excluding its last row."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*starts.tolist(), len(offsets) - 1])
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_offsets(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), max_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], max_bytes)
    )


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. Inverse of ``flatten_strings``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return list offsets into the flattened values, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hashes(strings: pa.Array) -> np.ndarray:
    """Compute a platform-independent 64-bit hash over the full contents of each string."""
    data, offsets = flatten_strings(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_block(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        block = uint64_view[positions] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return mix64(block + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA)

    result = hash_block(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_tail = (lengths[long_idx] - 1) // 8
    skip = 8 * concat_ranges(1, n_tail)
    tail_hashes = hash_block(
        np.repeat(starts[long_idx], n_tail) + skip,
        np.repeat(lengths[long_idx], n_tail) - skip,
    )
    result[long_idx] += np.add.reduceat(tail_hashes, lengths_to_offsets(n_tail)[:-1])
    return result


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two sub-windows that cover it."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into a single hash."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = left * _GOLDEN_GAMMA
        combined += right
        combined ^= combined >> 29
        return combined

    return sliding_reduce(values, width, combine)


class Words(NamedTuple):
    """The words of a batch of texts, stored in one buffer with a single space after each word."""

    data: np.ndarray
    word_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. The input must not contain nulls."""
        data, offsets = flatten_strings(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        is_space = (data == _SPACE) | (data - np.uint8(9) < 5)
        keep_mask = ~is_space
        keep_mask[1:] |= ~is_space[:-1]
        data = data[keep_mask]
        ends = np.flatnonzero(is_space[keep_mask])
        data[ends] = _SPACE
        new_offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
        return cls(
            data, np.concatenate([[0], ends + 1]), np.searchsorted(ends, new_offsets)
        )

    def strings(self) -> pa.Array:
        """Return all words, each including its trailing space."""
        return unflatten_strings(self.data, self.word_offsets)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.text_offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window in each text."""
        n_windows = np.maximum(self.counts() - width + 1, 0)
        text_idx = np.repeat(np.arange(len(n_windows)), n_windows)
        return text_idx, concat_ranges(self.text_offsets[:-1], n_windows)
