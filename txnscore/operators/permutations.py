"""Uniform random permutations of a whole table, aligned by position with one shuffle.

Each permutation sorts the rows by a seeded hash. Scans of the ids alone find the boundary keys that split every
permutation into the same position ranges. The vectors are then shuffled directly to their block, where they are sorted
and aligned with the rows at the same positions in the other permutations.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    shiftright,
    xxhash64,
)

from txnscore.operators import lot_blocks
from txnscore.operators.joins import slice_size
from txnscore.operators.ranking import exclusive_running_sum
from txnscore.operators.splits import ROW_ID, with_row_id
from txnscore.runtime import materialize_columnar
from txnscore.schemas import LABEL_COLUMN

cloudpickle.register_pickle_by_value(lot_blocks)

# A task holds one block in memory at a time, covering all permutations.
_VALUES_PER_BLOCK = 6_000_000
_BUCKETS_PER_BLOCK = 16


def with_serial_numbers(table: DataFrame) -> DataFrame:
    """Materialize rows with a ``row_id`` and a unique ``serial`` number that distinguishes rows with the same id."""
    return materialize_columnar(
        with_row_id(table).withColumn("serial", monotonically_increasing_id())
    )


def generate_permutations(
    table: DataFrame, feature_count: int, num_permutations: int, seed: int
) -> DataFrame:
    """Generate independent permutations of the labelled vectors from :func:`with_serial_numbers`.

    Read the result with :func:`lot_blocks.iter_aligned_batches`.
    """
    row_count = table.count()
    sc = table.sparkSession.sparkContext
    max_block_size = max(
        1,
        min(
            slice_size(table),
            _VALUES_PER_BLOCK // (num_permutations * (feature_count + 3)),
        ),
    )
    task_waves = max(1, math.ceil(row_count / max_block_size / sc.defaultParallelism))
    block_size = max(1, math.ceil(row_count / (task_waves * sc.defaultParallelism)))

    sort_hashes = array(
        *(
            xxhash64(lit(seed), lit(permutation), ROW_ID)
            for permutation in range(num_permutations)
        )
    ).alias("lots")
    hashed_df = table.select(
        sort_hashes, "serial", col(LABEL_COLUMN).alias("label"), "features"
    )
    boundaries = _compute_block_boundaries(
        hashed_df, row_count, block_size, num_permutations
    )
    chunks_df = hashed_df.mapInArrow(
        partial(lot_blocks.parcels, boundaries, feature_count), lot_blocks.CHUNKS_DDL
    )
    return chunks_df.repartitionById(
        boundaries.shape[1] + 1, "block"
    ).sortWithinPartitions("block")


def _compute_block_boundaries(
    hashed_df: DataFrame, row_count: int, block_size: int, num_permutations: int
) -> np.ndarray:
    """Return the sort key that follows every ``block_size`` rows in each permutation.

    Hashes are bucketed by their leading bits and counted, so only buckets that contain a boundary are ranked.
    """
    boundaries = np.empty(
        (num_permutations, max(row_count - 1, 0) // block_size),
        lot_blocks.SORT_KEY_DTYPE,
    )
    if not boundaries.size:
        return boundaries
    prefix_bits = (boundaries.shape[1] * _BUCKETS_PER_BLOCK).bit_length()
    bucket_cols = ["turn", "bucket"]
    keys_df = hashed_df.select("serial", posexplode("lots").alias("turn", "lot"))
    keys_df = keys_df.withColumn("bucket", shiftright("lot", 64 - prefix_bits))
    buckets_df = (
        keys_df.groupBy(*bucket_cols)
        .count()
        .withColumn("before", exclusive_running_sum("count", ["turn"], ["bucket"]))
    )
    boundary_buckets_df = buckets_df.where(
        pmod(-col("before"), block_size) < col("count")
    )
    position = (
        col("before")
        + row_number().over(Window.partitionBy(*bucket_cols).orderBy("lot", "serial"))
        - 1
    )
    ranked_df = keys_df.join(broadcast(boundary_buckets_df), bucket_cols).select(
        "turn", position.alias("place"), "lot", "serial"
    )
    boundary_keys = ranked_df.where(
        (col("place") > 0) & (col("place") % block_size == 0)
    ).toArrow()
    boundary_keys = boundary_keys.sort_by(
        [("turn", "ascending"), ("place", "ascending")]
    )
    for name in lot_blocks.SORT_KEY_DTYPE.names:
        boundaries[name] = boundary_keys[name].to_numpy().reshape(boundaries.shape)
    return boundaries
