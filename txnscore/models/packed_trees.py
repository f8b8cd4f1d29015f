"""Tree serialization between executors and the driver. Trees are compressed individually and decompressed on access.

This module is shipped to executors, so its only import from the package must be ``tree_walk``, which is also shipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnscore.models.tree_walk import LEAF, NODE_DTYPE

PACKED_DDL = "tree bigint, nodes binary"
STORED_DDL = "array<array<struct<feature int, threshold double, low int, high int, share double>>>"

_CODEC = "lz4"
_HEADER_BYTES = 8


class PackedTrees(Sequence):
    """A sequence of node arrays, backed by the compressed ``parts`` that :func:`pack` produces."""

    def __init__(self, parts: Iterable[bytes]):
        self.parts = tuple(parts)

    def __len__(self) -> int:
        return len(self.parts)

    def __getitem__(self, index: int | slice) -> np.ndarray | PackedTrees:
        if isinstance(index, slice):
            return PackedTrees(self.parts[index])
        part = memoryview(self.parts[index])
        return np.frombuffer(
            pa.decompress(
                part[_HEADER_BYTES:], node_count(part) * NODE_DTYPE.itemsize, _CODEC
            ),
            NODE_DTYPE,
        )

    @property
    def nodes(self) -> int:
        return sum(map(node_count, self.parts))


def pack(tree: np.ndarray) -> bytes:
    """Serialize a tree as a node-count header followed by the compressed nodes."""
    return len(tree).to_bytes(_HEADER_BYTES) + pa.compress(
        np.asarray(tree, NODE_DTYPE).tobytes(), _CODEC, asbytes=True
    )


def node_count(part: bytes) -> int:
    return int.from_bytes(part[:_HEADER_BYTES])


def to_storage_format(trees: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert to the storage schema, with a one-tree list per row. Leaves set only ``share``; it is null elsewhere."""
    nodes = np.concatenate(trees)
    is_leaf = nodes["feature"] == LEAF
    fields = [
        pa.array(nodes[name], mask=~is_leaf if name == "share" else is_leaf)
        for name in NODE_DTYPE.names
    ]
    offsets = np.cumsum([0, *map(len, trees)], dtype=np.int32)
    node_lists = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, NODE_DTYPE.names)
    )
    return pa.ListArray.from_arrays(np.arange(len(offsets), dtype=np.int32), node_lists)


def from_stored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode stored ``trees`` into one packed row per tree, keyed by the first column of its source row."""
    for batch in batches:
        row_ids = batch[0].take(pc.list_parent_indices(batch["trees"])).to_pylist()
        for row_id, nodes in zip(row_ids, batch["trees"].flatten(), strict=True):
            tree = np.zeros(len(nodes), NODE_DTYPE)
            for name in NODE_DTYPE.names:
                tree[name] = (
                    pc.struct_field(nodes.values, name).fill_null(LEAF).to_numpy()
                )
            yield pa.record_batch({"tree": [row_id], "nodes": [pack(tree)]})
