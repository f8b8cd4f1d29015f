"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus segment offsets."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which every key is constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def balanced_slices(weights: np.ndarray, weight_limit: int) -> list[slice]:
    """Partition the elements into contiguous slices of similar total weight.

    The weight of each slice, excluding its last element, is at most ``weight_limit``.
    """
    offsets = lengths_to_offsets(weights)
    total_weight = max(int(offsets[-1]), 1)
    target_weight = math.ceil(total_weight / math.ceil(total_weight / weight_limit))
    return [
        slice(start, stop)
        for start, stop in pairwise(
            find_run_offsets(offsets[:-1] // target_weight).tolist()
        )
    ]


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative 64-bit integers in ascending order and return them with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting values is several times faster than argsort, so pack each index into the low bits of its key.
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each segment and return them sorted by start."""
    order = np.argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    segment_ids = segment_ids[order]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > running_max_end[:-1]) | (
        segment_ids[1:] != segment_ids[:-1]
    )
    return starts[is_boundary[:-1]], running_max_end[is_boundary[1:]]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers uniformly over their range using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from the slices of ``data`` between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(values: pa.LargeBinaryArray) -> tuple[pa.Buffer, np.ndarray]:
    """Return the data buffer and byte offsets of a binary array. Inverse of :func:`to_binary_array`."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_by_segment(
    values: pa.Array, segment_ids: np.ndarray, num_segments: int
) -> pa.ListArray:
    """Group values into one list per segment. The values must already be sorted by segment ID."""
    return pa.ListArray.from_arrays(
        np.searchsorted(segment_ids, np.arange(num_segments + 1)).astype(np.int32),
        values,
    )
