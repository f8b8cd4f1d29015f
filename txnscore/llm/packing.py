"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Pieces of equal length are interchangeable, so only the length histogram is collected to the driver. The resulting
bin-packing plan is a small table of slots. Pieces are ranked within each length, in slices to avoid skew from
very common lengths, and matched to slots by rank. Token IDs are excluded from these steps and joined to the
slot assignments at the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from txnscore.llm.arrays import to_binary_array, concat_ranges
from txnscore.llm.configuration_lp import Configuration, plan_bins
from txnscore.llm.corpus import TEXT, nest_rows, unnest_rows, broadcast_by_value
from txnscore.llm.tokens import TOKEN_DTYPE, Encoder
from txnscore.operators.joins import lookup_join
from txnscore.operators.ranking import number_rows
from txnscore.runtime import materialize, materialize_columnar, create_small_dataframe
from txnscore.schemas import require_columns

_SLOTS_DDL = "array<struct<first_rank long, ranks long, first_sequence long, first_offset long, per_sequence long>>"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encode each text with a ``tokenizers`` file, append ``end_id``, and split into pieces of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, and ``ids`` as
    little-endian uint32 binary. Only a document's last piece can be shorter. A null or empty text yields one piece
    containing ``end_id``. All rows are processed, including duplicates and null IDs. Other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = nest_rows(docs).select("doc_id", make_valid_utf8(TEXT).alias("text"))
    batch_fn = partial(
        _tokenize_and_split,
        encoder=broadcast_by_value(docs.sparkSession, Encoder(tokenizer, end_id)),
        capacity=capacity,
    )
    return texts.mapInArrow(
        batch_fn, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece, given ``doc_id``, ``piece`` and ``length`` columns.

    Sequence IDs start at 0, and each sequence is filled contiguously from offset 0. Pieces of equal length are
    assigned slots in ``doc_id``, ``piece`` order; duplicates get separate slots. Raises ``ValueError`` if a length
    is null or outside ``[1, capacity]``. Empty input produces no sequences.
    """
    require_columns(pieces, ("doc_id", "piece", "length"), "the pieces")
    length = col("length").cast("bigint")
    join_key = monotonically_increasing_id().alias("key")
    keyed_pieces = materialize_columnar(
        pieces.select("doc_id", "piece", length, join_key, struct("*").alias("row"))
    )
    histogram = dict(
        keyed_pieces.groupBy(when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    plan = plan_bins(np.array([histogram.get(size, 0) for size in range(capacity + 1)]))
    slots = create_small_dataframe(
        pieces.sparkSession,
        _slots_by_length(plan).items(),
        f"length bigint, slots {_SLOTS_DDL}",
    )

    ranked = number_rows(
        keyed_pieces.drop("row"), ["length"], [col("doc_id"), col("piece")], "rank"
    )
    candidates = lookup_join(ranked, slots, ["length"]).select(
        "key", "length", "rank", inline("slots")
    )
    matched = candidates.withColumn("place", col("rank") - col("first_rank")).where(
        "place >= 0 AND place < ranks"
    )
    assignments = matched.selectExpr(
        "key",
        "first_sequence + place DIV per_sequence AS sequence_id",
        "first_offset + place % per_sequence * length AS offset",
    )
    return unnest_rows(
        lookup_join(
            keyed_pieces.select("key", "row"), materialize(assignments), ["key"]
        ),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, plus ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _slots_by_length(plan: Mapping[Configuration, int]) -> dict[int, list[tuple]]:
    """For each piece length, map ranges of ranks to their target sequences and offsets."""
    slots = {}
    assigned_counts = Counter()
    next_sequence_id = 0
    for configuration, n_bins in sorted(plan.items()):
        offset = 0
        for length, count in configuration:
            slots.setdefault(length, []).append(
                (
                    assigned_counts[length] + 1,
                    n_bins * count,
                    next_sequence_id,
                    offset,
                    count,
                )
            )
            assigned_counts[length] += n_bins * count
            offset += length * count
        next_sequence_id += n_bins
    return slots


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, capacity: int
) -> Iterator[pa.RecordBatch]:
    for docs, token_ids, doc_offsets in encoder.value.encode_batches(batches):
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        doc_idx = np.repeat(np.arange(len(docs)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_offsets = np.append(
            doc_offsets[doc_idx] + piece_idx * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": np.diff(piece_offsets),
                "ids": to_binary_array(
                    token_ids, piece_offsets * TOKEN_DTYPE.itemsize
                ).cast(pa.binary()),
            }
        )
