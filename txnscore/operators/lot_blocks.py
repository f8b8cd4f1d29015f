"""Executor-side functions that align several random permutations of the same rows.

Each row has a random sort key (``lot``) per permutation (``turn``), with ``serial`` as the tiebreaker. A block covers
the same range of positions in every permutation. This module is serialized with the tasks, so it must not import the
rest of the package.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

CHUNKS_DDL = "block int, turn int, rows binary"
SORT_KEY_DTYPE = np.dtype([("lot", "i8"), ("serial", "i8")])

# Keep chunks small, because Spark sorts and batches them by record count rather than by size.
_CHUNK_BYTES = 16_384
_ROWS_PER_BATCH = 10_000


def parcels(
    starts: np.ndarray, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each row to one block per permutation and yield the rows as binary chunks.

    ``starts`` holds, per permutation, the first sort key of every block except the first.
    """
    for batch in batches:
        rows = np.empty(len(batch), _row_dtype(width))
        rows["serial"], rows["label"] = (
            batch["serial"].to_numpy(),
            batch["label"].to_numpy(),
        )
        rows["features"] = batch["features"].flatten().to_numpy().reshape(-1, width)
        for turn, sort_keys in enumerate(
            batch["lots"].flatten().to_numpy().reshape(-1, len(starts)).T
        ):
            rows["lot"] = sort_keys
            yield _pack_chunks(rows, _assign_blocks(starts[turn], rows), turn)


def iter_aligned_batches(
    num_permutations: int, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Unpack chunks sorted by block into ``(labels, features)`` batches aligned by position.

    Labels come from the first permutation. Features have shape ``(num_permutations, width, batch_size)``.
    """
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(*batch.to_pydict().values(), strict=True)
    )
    for _, block_chunks in groupby(chunks, itemgetter(0)):
        buffers = [bytearray() for _ in range(num_permutations)]
        for _, turn, rows in block_chunks:
            buffers[turn] += rows
        unpacked = [np.frombuffer(rows, _row_dtype(width)) for rows in buffers]
        sort_indices = np.array([_argsort_by_key(rows) for rows in unpacked])
        for start in range(0, sort_indices.shape[1], _ROWS_PER_BATCH):
            aligned = [
                rows.take(order[start : start + _ROWS_PER_BATCH])
                for rows, order in zip(unpacked, sort_indices, strict=True)
            ]
            yield aligned[0]["label"], np.array(
                [rows["features"].T for rows in aligned]
            )


def _row_dtype(width: int) -> np.dtype:
    return np.dtype(
        [*SORT_KEY_DTYPE.descr, ("label", "i8"), ("features", "f8", (width,))]
    )


def _assign_blocks(starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    block_ids = np.searchsorted(starts["lot"], rows["lot"], side="right")
    if len(starts):
        tied = np.flatnonzero(starts["lot"][block_ids - 1] == rows["lot"])
        block_ids[tied] = np.searchsorted(
            starts,
            rows[tied][list(SORT_KEY_DTYPE.names)].astype(SORT_KEY_DTYPE),
            side="right",
        )
    return block_ids


def _pack_chunks(rows: np.ndarray, block_ids: np.ndarray, turn: int) -> pa.RecordBatch:
    order = np.argsort(block_ids)
    block_ids = block_ids.take(order).astype(np.int32)
    data = rows.take(order).view(np.uint8)
    is_chunk_start = np.diff(block_ids, prepend=-1) > 0
    is_chunk_start[:: max(1, _CHUNK_BYTES // rows.itemsize)] = True
    offsets = (
        np.append(np.flatnonzero(is_chunk_start), len(rows)) * rows.itemsize
    ).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return pa.record_batch(
        {
            "block": block_ids[is_chunk_start],
            "turn": np.full(len(chunks), turn, np.int32),
            "rows": chunks,
        }
    )


def _argsort_by_key(rows: np.ndarray) -> np.ndarray:
    sort_keys = rows["lot"].copy()
    order = np.argsort(sort_keys)
    return (
        order
        if np.diff(sort_keys.take(order)).all()
        else np.lexsort([rows["serial"], sort_keys])
    )
