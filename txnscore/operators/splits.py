"""Stratified hold-out splits and cross-validation folds with exact class counts.

Ranking rows within each class would shuffle the whole table into two tasks. Instead, :class:`RankIndex`
finds the few boundary values, and each row is compared with them without a shuffle.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from txnscore.functions.columns import nested_literal, named
from txnscore.operators.joins import lookup_join
from txnscore.operators.order_statistics import RankIndex
from txnscore.operators.ranking import number_rows
from txnscore.runtime import materialize, get_partition_count
from txnscore.schemas import DEFAULT_SEED, LABEL_COLUMN, require_columns

CLASSES = (0, 1)
ROW_ID = "row_id"

_COPIES = "_copies"
_COPY = "_copy"


def filter_labelled(df: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    require_columns(df, [label])
    return df.where(named(label).isin(*CLASSES))


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a deterministic ``row_id`` to a stored table that lacks one, independent of its storage layout.

    The id is a hash of the row. Only rows that share a hash are shuffled: they are numbered and rehashed,
    so that exact duplicates get different ids and are sampled separately.
    """
    if ROW_ID in df.columns:
        return df
    columns = [named(name) for name in df.columns]
    # xxhash64 skips nulls, so hash each column's null indicator too.
    hashed = df.withColumn(ROW_ID, xxhash64(*columns, *map(isnull, columns)))
    duplicate_ids = materialize(
        hashed.groupBy(ROW_ID).agg(F.count("*").alias(_COPIES)).where(col(_COPIES) > 1)
    )
    if duplicate_ids.isEmpty():
        return hashed
    flagged = lookup_join(
        hashed, duplicate_ids.withColumn(_COPY, lit(0)), [ROW_ID], rows_per_key=_COPIES
    )
    # Numbering makes duplicates adjacent, so they compress very well and size-based partitioning would
    # assign them all to one task. Set the partition count explicitly and repartition afterwards to avoid skew.
    num_partitions = max(1, get_partition_count(df))
    numbered = number_rows(
        flagged.where(isnotnull(_COPY)), [], [col(ROW_ID)], _COPY, num_partitions
    )
    rehashed = numbered.withColumn(ROW_ID, xxhash64(ROW_ID, _COPY)).repartition(
        num_partitions, ROW_ID
    )
    return flagged.where(isnull(_COPY)).unionByName(rehashed).drop(_COPY)


def stratified_split(
    df: DataFrame,
    label: str = LABEL_COLUMN,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set each labelled row's ``subset`` to ``train`` or ``test``, using a seeded hash of its unique ``row_id``.

    Exactly ceil(n * test_share) rows are held out, allocated to the classes by the largest remainder method.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    labelled = _labelled_rows_with_key(df, label, ROW_ID)
    index = _index_by_class(labelled, label, _seeded_hash(ROW_ID, seed))
    quotas = _allocate_quotas(
        index.counts, math.ceil(sum(index.counts.values()) * Fraction(str(test_share)))
    )
    is_test = _seeded_hash(ROW_ID, seed) <= _quota_cutoff(index, quotas, label)
    return labelled.withColumn("subset", when(is_test, "test").otherwise("train"))


def stratified_sample(
    df: DataFrame, max_rows: int, label: str = LABEL_COLUMN, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly min(n, ``max_rows``) labelled rows proportionally, with at least one per class present."""
    if max_rows < len(CLASSES):
        raise ValueError(f"{max_rows} rows cannot hold both classes")
    labelled = _labelled_rows_with_key(df, label, ROW_ID)
    index = _index_by_class(labelled, label, _seeded_hash(ROW_ID, seed))
    quotas = _allocate_quotas(index.counts, min(max_rows, sum(index.counts.values())))
    for rare_class in [class_id for class_id, quota in quotas.items() if not quota]:
        quotas[max(quotas, key=quotas.get)] -= 1
        quotas[rare_class] = 1
    return labelled.where(
        _seeded_hash(ROW_ID, seed) <= _quota_cutoff(index, quotas, label)
    )


def assign_folds(
    df: DataFrame,
    label: str = LABEL_COLUMN,
    folds: int = 3,
    key: str = ROW_ID,
    seed: int | None = None,
) -> DataFrame:
    """Assign a stratified cross-validation ``fold`` to each labelled row.

    Within a class, folds are contiguous ranges of the unique ``key``, or random if a seed is given.
    Fold sizes differ by at most one, overall and within each class.
    """
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    labelled = _labelled_rows_with_key(df, label, key)
    sort_key = col(key).cast("bigint") if seed is None else _seeded_hash(key, seed)
    index = _index_by_class(labelled, label, sort_key)

    # Compute fold sizes by round-robin allocation, taking the classes in order of first appearance.
    start_ranks, offset = {}, 0
    for class_id in sorted(index.counts, key=index.minimum):
        count = index.counts[class_id]
        fold_sizes = [
            len(range((fold - offset) % folds, count, folds)) for fold in range(folds)
        ]
        start_ranks[class_id] = [
            rank for rank in accumulate(fold_sizes) if rank < count
        ]
        offset += count

    start_keys = index.select(start_ranks)
    bounds = [
        [start_keys[class_id, rank] for rank in start_ranks.get(class_id, [])]
        for class_id in CLASSES
    ]
    class_bounds = get(
        nested_literal(bounds, "array<array<bigint>>"), named(label).cast("int")
    )
    fold_cases = [
        when(sort_key >= get(class_bounds, fold - 1), fold)
        for fold in range(folds - 1, 0, -1)
    ]
    return labelled.withColumn("fold", coalesce(*fold_cases, lit(0)))


def _labelled_rows_with_key(df: DataFrame, label: str, key: str) -> DataFrame:
    require_columns(df, [label, key])
    return filter_labelled(df, label)


def _seeded_hash(key: str, seed: int) -> Column:
    # For a fixed seed this hash is one-to-one on 64-bit integers, so unique keys never collide.
    return xxhash64(lit(seed).cast("bigint"), col(key).cast("bigint"))


def _quota_cutoff(index: RankIndex, quotas: dict[int, int], label: str) -> Column:
    """Return the largest value within the quota of each row's class, or null if the class has no quota."""
    values_by_rank = index.select(
        {class_id: [quota - 1] for class_id, quota in quotas.items() if quota}
    )
    cutoffs = [
        values_by_rank.get((class_id, quotas.get(class_id, 0) - 1))
        for class_id in CLASSES
    ]
    return get(nested_literal(cutoffs, "array<bigint>"), named(label).cast("int"))


def _index_by_class(df: DataFrame, label: str, value: Column) -> RankIndex:
    series = named(label).cast("int").alias("series")
    return RankIndex(df.select(series, value.alias("value"), lit(1).alias("weight")))


def _allocate_quotas(counts: dict[int, int], sample_size: int) -> dict[int, int]:
    total = sum(counts.values())
    quotas = {
        class_id: sample_size * count // total for class_id, count in counts.items()
    }
    by_remainder = sorted(
        counts, key=lambda class_id: -(sample_size * counts[class_id] % total)
    )
    for class_id in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[class_id] += 1
    return quotas
