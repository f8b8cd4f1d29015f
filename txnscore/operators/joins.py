"""A many-to-one join that handles skewed keys by broadcasting or salting."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    isnull,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from txnscore.runtime import materialize

BROADCAST_SETTING = "spark.txnscore.join.maxBroadcastBytes"
SLICE_SETTING = "spark.txnscore.join.rowsPerSlice"

_DEFAULT_BROADCAST_BYTES = 64 << 20
_DEFAULT_ROWS_PER_SLICE = 500_000
_MAX_HOT_KEYS = 500_000
# Rows sampled per slice for hot key detection, enough to estimate their row counts to about 10%.
_SAMPLES_PER_SLICE = 100
# Per-row overhead of a broadcast hash table: a copy of the key, headers and a slot.
_BYTES_PER_ENTRY = 80

_HOT = "_hot"
_SLICES = "_slices"
_SALT = "_salt"


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    rows_per_key: str | None = None,
) -> DataFrame:
    """Add the columns of ``lookup``, which has one row per key, to every row of ``facts``.

    This is a null-safe left join. The lookup is scanned first to estimate its size, so it should be
    materialized. A small lookup is broadcast. A large one is shuffled with salting: each hot key is
    split into slices, and its lookup row is replicated once per slice.

    ``rows_per_key`` names a lookup column holding each key's fact row count. It saves the scan for
    hot keys and is dropped from the result. Either way, the counts affect only the query plan.
    """
    conf = facts.sparkSession.conf
    payload = lookup.drop(rows_per_key) if rows_per_key else lookup
    if _estimate_table_bytes(payload) <= int(
        conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    ):
        return _left_join(facts, broadcast(payload), keys)

    rows_per_slice = slice_size(facts)
    if rows_per_key:
        counts = lookup.select(*keys, col(rows_per_key).alias("count"))
    else:
        counts = _estimate_large_keys(facts, keys, rows_per_slice)
    hot_keys = broadcast(_select_hot_keys(counts, keys, rows_per_slice))
    num_slices = coalesce(col(_SLICES), lit(1))
    # Salt by input partition ID: it is stable across retries and, unlike a row hash, also spreads duplicate rows.
    salted = _left_join(facts, hot_keys, keys).withColumn(
        _SALT, spark_partition_id() % num_slices
    )
    replicated = _left_join(payload, hot_keys, keys).withColumn(
        _SALT, explode(sequence(lit(0), num_slices - 1))
    )
    return _left_join(
        salted.drop(_SLICES), replicated.drop(_SLICES).hint("merge"), [*keys, _SALT]
    ).drop(_SALT)


def slice_size(df: DataFrame) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(df.sparkSession.conf.get(SLICE_SETTING, str(_DEFAULT_ROWS_PER_SLICE)))


def split_off_hot_keys(
    facts: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split a materialized table into rows whose key fits in a slice and hot key rows (``None`` if there are none)."""
    hot_keys = _estimate_large_keys(facts, keys, slice_size(facts)).select(
        *keys, lit(True).alias(_HOT)
    )
    if hot_keys.isEmpty():
        return facts, None
    flagged = lookup_join(facts, hot_keys, keys)
    return flagged.where(isnull(_HOT)).drop(_HOT), flagged.where(_HOT).drop(_HOT)


def _estimate_large_keys(
    facts: DataFrame, keys: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Return the keys whose estimated ``count`` exceeds the slice size. Sampling avoids shuffling every key."""
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    sample = facts.select(*keys).sample(fraction, seed=0)
    counts = sample.groupBy(*keys).agg((count("*") / fraction).alias("count"))
    return materialize(counts.where(col("count") > rows_per_slice))


def _select_hot_keys(
    counts: DataFrame, keys: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Return the keys that need multiple slices, raising the slice size so that at most ``_MAX_HOT_KEYS`` qualify."""
    total = counts.agg(F.sum("count")).first()[0] or 0
    size = max(rows_per_slice, math.ceil(total / _MAX_HOT_KEYS))
    num_slices = ceil(col("count") / size).cast("int")
    return counts.where(col("count") > size).select(*keys, num_slices.alias(_SLICES))


def _left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, "left").drop(
        *key_aliases.values()
    )


def _estimate_table_bytes(df: DataFrame) -> int:
    column_bytes = (F.sum(_estimate_cell_bytes(field)) for field in df.schema)
    return sum(
        size or 0
        for size in df.agg(count("*") * _BYTES_PER_ENTRY, *column_bytes).first()
    )


def _estimate_cell_bytes(field: StructField) -> Column:
    if isinstance(
        field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
    ):
        return coalesce(octet_length(col(field.name).cast("string")), lit(0)) + 16
    return lit(8)
