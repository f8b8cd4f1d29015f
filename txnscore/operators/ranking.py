"""Row numbers and running totals within groups of any size.

A window partitioned by the group alone sends each group to one task. Here the rows are range-partitioned
into slices of similar size. Each slice is processed independently, and only per-slice totals are combined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    struct,
    when,
)

from txnscore.functions.columns import nested_literal
from txnscore.operators.joins import lookup_join
from txnscore.runtime import materialize

SLICE = "_slice"

_POSITION = "_position"
_EXTENT = "_extent"
_SOURCE = "_source"
# Slices are hash-partitioned across tasks; several slices per partition reduce the skew from collisions.
_SLICES_PER_PARTITION = 8
_MAX_SLICES = 1 << 17
_SAMPLES_PER_SLICE = 20


def assign_range_slices(table: DataFrame, value: Column) -> DataFrame:
    """Materialize a table and add a slice number that is non-decreasing in a numeric ``value``.

    Equal values share a slice. The boundaries come from a small sample and are embedded in the plan as literals,
    so a window over the slices needs no shuffle beyond its own.
    """
    materialized_df = materialize(table)
    num_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    depth = (min(_SLICES_PER_PARTITION * num_partitions, _MAX_SLICES) - 1).bit_length()
    fraction = min(1.0, _SAMPLES_PER_SLICE * 2**depth / max(materialized_df.count(), 1))
    sample = np.sort(
        materialized_df.select(value.cast("double"))
        .sample(fraction, seed=0)
        .toArrow()[0]
        .to_numpy()
    )
    stride = len(sample) // 2**depth + 1
    boundaries = nested_literal(sample[stride::stride].tolist(), "array<double>")
    sliced_df = materialized_df.withColumn(SLICE, lit(0))
    for step in (2**level for level in reversed(range(depth))):
        exceeds_boundary = value.cast("double") > get(
            boundaries, col(SLICE) + (step - 1)
        )
        sliced_df = sliced_df.withColumn(
            SLICE, when(exceeds_boundary, step).otherwise(0) + col(SLICE)
        )
    return sliced_df


def exclusive_running_sum(
    value_col: str, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum a column over the preceding rows of the group. Use only for groups of bounded size."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(preceding_window), lit(0))


def number_rows(
    table: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    num_slices: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, in the given order. Ties are broken arbitrarily."""
    # Using the input partition id as the last range key lets a large set of ties span several slices.
    tagged_df = table.withColumn(_SOURCE, spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        *([num_slices] if num_slices else []), *group_cols, *order_by, _SOURCE
    ).drop(_SOURCE)
    sorted_df = partitioned_df.sortWithinPartitions(*group_cols, *order_by).withColumn(
        SLICE, spark_partition_id()
    )
    return number_blocks(
        materialize(with_positions(sorted_df)), group_cols, SLICE, output_col
    ).drop(SLICE)


def with_positions(table: DataFrame) -> DataFrame:
    """Add a position id that is consecutive within each partition, for :func:`number_blocks`."""
    return table.withColumn(_POSITION, monotonically_increasing_id())


def number_blocks(
    positioned_df: DataFrame, group_cols: Sequence[str], block_col: str, output_col: str
) -> DataFrame:
    """Number the rows of groups that are already arranged in ordered blocks, without shuffling them.

    The rows of one group and block must be contiguous and sorted within one partition. One scan counts each
    block's rows and a second numbers them, so :func:`with_positions` must give the same result on both; the job
    fails if it does not.
    """
    blocks_df = positioned_df.groupBy(*group_cols, block_col).agg(
        count("*").alias("rows"), F.min(_POSITION).alias("first")
    )
    extent = struct(
        "first",
        "rows",
        exclusive_running_sum("rows", group_cols, [block_col]).alias("before"),
    )
    extents_df = materialize(
        blocks_df.select(*group_cols, block_col, "rows", extent.alias(_EXTENT))
    )
    offset = col(_POSITION) - col(_EXTENT)["first"]
    row_number = when(
        (offset >= 0) & (offset < col(_EXTENT)["rows"]),
        col(_EXTENT)["before"] + offset + 1,
    )
    checked_row_number = row_number.otherwise(
        raise_error(
            lit("the input changed, or was split differently, between two scans")
        )
    )
    joined_df = lookup_join(
        positioned_df, extents_df, [*group_cols, block_col], rows_per_key="rows"
    )
    return joined_df.withColumn(output_col, checked_row_number).drop(_POSITION, _EXTENT)


def running_totals(
    table: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    sum_cols: Mapping[str, str],
    descending: bool = False,
) -> DataFrame:
    """For each ``name: column`` in ``sum_cols``, add the running sum ``<name>`` and the group total ``<name>_total``.

    A running sum includes the current row. ``sort_key`` must be numeric and unique within a group.
    """
    sliced_df = assign_range_slices(table, -sort_key if descending else sort_key)
    order_by = sort_key.desc() if descending else sort_key
    slice_totals_df = sliced_df.groupBy(*group_cols, SLICE).agg(
        *(F.sum(column).alias(name) for name, column in sum_cols.items())
    )
    offsets_df = slice_totals_df.select(
        *group_cols,
        SLICE,
        *(
            exclusive_running_sum(name, group_cols, [SLICE]).alias(name)
            for name in sum_cols
        ),
        *(
            F.sum(name).over(Window.partitionBy(*group_cols)).alias(f"{name}_total")
            for name in sum_cols
        ),
    )
    running_window = (
        Window.partitionBy(*group_cols, SLICE)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: col(name) + F.sum(column).over(running_window)
        for name, column in sum_cols.items()
    }
    return (
        lookup_join(sliced_df, materialize(offsets_df), [*group_cols, SLICE])
        .withColumns(running_sums)
        .drop(SLICE)
    )
