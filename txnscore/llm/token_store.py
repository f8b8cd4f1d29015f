"""Stores a corpus as grammar-compressed token ids, with random access to individual documents.

A store consists of two Parquet datasets. ``shards`` has one row per group of consecutive whole documents, with
their ids, their lengths and the fields of their Re-Pair :class:`Grammar`. Each field is binary: a one-byte width
followed by little-endian unsigned integers of that width. The shards written by one task form a volume. Each shard
records its ``offset`` within its volume, and the small ``index`` table holds each volume's global token offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import fields
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    make_valid_utf8,
    spark_partition_id,
)

from txnscore.llm.arrays import to_binary_array, lengths_to_offsets, balanced_slices
from txnscore.llm.corpus import TEXT, TEXT_KEY, nest_rows, broadcast_by_value
from txnscore.llm.grammar import Grammar
from txnscore.llm.tokens import TOKEN_DTYPE, Encoder
from txnscore.operators.joins import lookup_join
from txnscore.operators.ranking import running_totals
from txnscore.sources.commits import publish_output, resolve_published_path

_GRAMMAR_FIELDS = tuple(field.name for field in fields(Grammar))
_HEADER_DDL = (
    "doc_ids array<bigint>, doc_lengths binary, offset bigint, n_tokens bigint"
)
_CONTENTS_DDL = ", ".join(
    [_HEADER_DDL, *(f"{name} binary" for name in _GRAMMAR_FIELDS)]
)
_SHARDS_DDL = f"{_CONTENTS_DDL}, volume bigint, first_id bigint, last_id bigint"
_INDEX_DDL = "volume bigint, start bigint"

# Shard rows are large. Parquet must check its buffer size after every row, or a row group would hold hundreds.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_tokens: int = 1 << 19,
) -> str:
    """Encode every text with a ``tokenizers`` file, append ``end_id``, and write the token ids in ``doc_id`` order.

    Documents never span shards. A shard holds at most ``shard_tokens`` tokens, excluding its last document.

    Null or empty text encodes to just ``end_id``. Rows are not deduplicated. Null ids sort first, and rows with the
    same id are ordered by text hash. Other columns are dropped. A rerun replaces the store atomically.
    Returns the output directory.
    """
    spark = docs.sparkSession
    # Using the input partition id as the last range key spreads heavily duplicated rows across several tasks.
    source_partition = spark_partition_id().alias("source")
    keyed_df = nest_rows(docs).select(
        *TEXT_KEY, source_partition, make_valid_utf8(TEXT).alias("text")
    )
    sorted_df = (
        keyed_df.repartitionByRange(*TEXT_KEY, "source")
        .sortWithinPartitions(*TEXT_KEY)
        .select("doc_id", "text")
    )
    compress = partial(
        _compress,
        encoder=broadcast_by_value(spark, Encoder(tokenizer_path, end_id)),
        shard_tokens=shard_tokens,
    )
    id_bounds = {"first_id": array_min("doc_ids"), "last_id": array_max("doc_ids")}
    shards_df = sorted_df.mapInArrow(compress, _CONTENTS_DDL).withColumns(
        {"volume": spark_partition_id(), **id_bounds}
    )

    def write_store(output_dir: str) -> None:
        shards_df.write.options(**_PARQUET_OPTIONS).parquet(f"{output_dir}/shards")
        written_df = spark.read.schema(_SHARDS_DDL).parquet(f"{output_dir}/shards")
        volume_sizes_df = written_df.groupBy("volume").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        offsets_df = running_totals(
            volume_sizes_df, [], col("volume"), {"end": "n_tokens"}
        )
        offsets_df.select(
            "volume", (col("end") - col("n_tokens")).alias("start")
        ).write.parquet(f"{output_dir}/index")

    return publish_output(spark, path, write_store)


def read_tokens(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers. Given an inclusive ``id_range``,
    only overlapping shards are read, and only documents in the range are decoded.
    """
    store_dir = resolve_published_path(spark, path)
    shards_df = spark.read.schema(_SHARDS_DDL).parquet(f"{store_dir}/shards")
    if id_range is not None:
        shards_df = shards_df.where(
            (col("last_id") >= id_range[0]) & (col("first_id") <= id_range[1])
        )
    indexed_df = lookup_join(
        shards_df,
        spark.read.schema(_INDEX_DDL).parquet(f"{store_dir}/index"),
        ["volume"],
    )
    output_schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return indexed_df.mapInArrow(partial(_decompress, id_range=id_range), output_schema)


def _compress(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    shard_offset = 0
    for docs, token_ids, batch_offsets in encoder.value.encode_batches(batches):
        for shard_slice in balanced_slices(np.diff(batch_offsets), shard_tokens):
            doc_offsets = batch_offsets[shard_slice.start : shard_slice.stop + 1]
            grammar = Grammar.compress(token_ids[doc_offsets[0] : doc_offsets[-1]])
            header = {
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(doc_offsets) - 1], docs["doc_id"][shard_slice]
                ),
                "doc_lengths": [_pack_uints(np.diff(doc_offsets))],
                "offset": [shard_offset],
                "n_tokens": [doc_offsets[-1] - doc_offsets[0]],
            }
            shard_offset += doc_offsets[-1] - doc_offsets[0]
            yield pa.record_batch(
                header
                | {
                    name: [_pack_uints(getattr(grammar, name))]
                    for name in _GRAMMAR_FIELDS
                }
            )


def _decompress(
    batches: Iterator[pa.RecordBatch], id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            doc_ids = batch["doc_ids"][i].values
            doc_offsets = lengths_to_offsets(_unpack_uints(batch["doc_lengths"][i]))
            if id_range is not None:
                in_range = pc.and_(
                    pc.greater_equal(doc_ids, id_range[0]),
                    pc.less_equal(doc_ids, id_range[1]),
                )
                matches = pc.indices_nonzero(in_range).to_pylist()
                if not matches:
                    continue
                doc_ids = doc_ids[matches[0] : matches[-1] + 1]
                doc_offsets = doc_offsets[matches[0] : matches[-1] + 2]
            grammar = Grammar(
                *(_unpack_uints(batch[name][i]) for name in _GRAMMAR_FIELDS)
            )
            token_ids = grammar.decode(
                int(doc_offsets[0]), int(doc_offsets[-1])
            ).astype(TOKEN_DTYPE)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": batch["start"][i].as_py()
                    + batch["offset"][i].as_py()
                    + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": to_binary_array(
                        token_ids, (doc_offsets - doc_offsets[0]) * TOKEN_DTYPE.itemsize
                    ).cast(pa.binary()),
                }
            )


def _pack_uints(values: np.ndarray) -> bytes:
    byte_width = np.min_scalar_type(values.max(initial=0)).itemsize
    return bytes([byte_width]) + values.astype(f"<u{byte_width}").tobytes()


def _unpack_uints(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_buffer()
    return np.frombuffer(data[1:].to_pybytes(), f"<u{data[0]}")
