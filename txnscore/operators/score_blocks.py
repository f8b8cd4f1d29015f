"""Executor-side functions for ranking score arrays: packing scores into blocks and counting pairs in a slice.

A score and its label are encoded as one integer key that preserves score order. This module is pickled by value and
shipped to the executors, so it must not import the rest of the package.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCKS_DDL = "trial int, position int, slice int, keys binary, counts binary"
SLICES_DDL = "trial int, position int, slice int, positives bigint, negatives bigint, credit decimal(38,0)"

_SCORES_PER_BATCH = 4_000_000


def packed(
    cuts: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack ``(trial, label, scores)`` rows into blocks of keys and counts, split at each position's cut points."""
    for table in _coalesce_batches(batches, _SCORES_PER_BATCH // len(cuts)):
        scores = (
            table["scores"]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(cuts))
        )
        trials = table["trial"].to_numpy()
        labels = table["label"].to_numpy()
        for trial in np.unique(trials):
            row_indices = np.flatnonzero(trials == trial)
            for position, values in enumerate(
                np.ascontiguousarray(scores[row_indices].T)
            ):
                yield _pack_blocks(trial, position, values, labels[row_indices], cuts)


def pack_score_batches(
    cuts: np.ndarray, score_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Like :func:`packed`, for ``(labels, scores)`` batches with scores indexed by trial, position and row."""
    score_batches = iter(score_batches)
    for first_batch in score_batches:
        buffer = [first_batch]
        while sum(scores.size for _, scores in buffer) < _SCORES_PER_BATCH and (
            batch := next(score_batches, None)
        ):
            buffer.append(batch)
        labels = np.concatenate([batch_labels for batch_labels, _ in buffer])
        for trial, position in np.ndindex(first_batch[1].shape[:2]):
            values = np.concatenate([scores[trial, position] for _, scores in buffer])
            yield _pack_blocks(trial, position, values, labels, cuts)


def count_pairs(blocks: pa.Table) -> pa.Table:
    """Compute one slice's class counts and ``credit``: two per concordant pair and one per tied pair."""
    keys = np.frombuffer(b"".join(blocks["keys"].to_pylist()), np.int64)
    counts = np.frombuffer(b"".join(blocks["counts"].to_pylist()), np.int32)
    distinct_keys, totals = np.unique(keys, return_counts=True)
    repeated_indices = np.flatnonzero(counts > 1)
    np.add.at(
        totals,
        np.searchsorted(distinct_keys, keys[repeated_indices]),
        counts[repeated_indices].astype(np.int64) - 1,
    )
    positives = totals * (distinct_keys & 1)
    negatives = totals - positives
    tied_negatives = np.append(0, negatives[:-1] * (np.diff(distinct_keys) == 1))
    class_counts = {
        "positives": int(positives.sum()),
        "negatives": int(negatives.sum()),
    }
    safe_dtype = (
        np.int64
        if class_counts["positives"] * class_counts["negatives"] < 2**62
        else object
    )
    credit = int(
        positives.astype(safe_dtype)
        @ (2 * negatives.cumsum() - tied_negatives).astype(safe_dtype)
    )
    group_key = {name: blocks[name][:1] for name in ("trial", "position", "slice")}
    aggregates = {name: [count] for name, count in class_counts.items()} | {
        "credit": pa.array([credit], pa.decimal128(38))
    }
    return pa.table(group_key | aggregates)


def _encode_sort_keys(scores: np.ndarray) -> np.ndarray:
    return np.abs(scores).view(np.int64) << 1


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_blocks(
    trial: int, position: int, values: np.ndarray, labels: np.ndarray, cuts: np.ndarray
) -> pa.RecordBatch:
    keys, counts = np.unique(
        (_encode_sort_keys(values) + labels)[(values >= 0) & (values <= 1)],
        return_counts=True,
    )
    bounds = np.concatenate(
        [[0], np.searchsorted(keys, _encode_sort_keys(cuts[position])), [len(keys)]]
    )
    nonempty_slices = np.flatnonzero(np.diff(bounds)).astype(np.int32)

    def to_binary_slices(array: np.ndarray) -> pa.Array:
        offsets = (np.unique(bounds) * array.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(nonempty_slices),
            [None, pa.py_buffer(offsets), pa.py_buffer(array)],
        )

    group_key = {
        "trial": np.full_like(nonempty_slices, trial),
        "position": np.full_like(nonempty_slices, position),
        "slice": nonempty_slices,
    }
    return pa.record_batch(
        group_key
        | {
            "keys": to_binary_slices(keys),
            "counts": to_binary_slices(counts.astype(np.int32)),
        }
    )
