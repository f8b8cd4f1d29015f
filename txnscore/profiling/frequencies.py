"""Value frequencies for label and string columns.

Strings are compared exactly: case, whitespace and Unicode normalization matter, and an empty string counts as a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from txnscore.functions.columns import named
from txnscore.operators.categories import count_values
from txnscore.operators.ranking import number_rows
from txnscore.runtime import cap_partitions
from txnscore.schemas import require_columns, get_string_columns


def class_balance(table: DataFrame, label: str) -> DataFrame:
    """Return the row count and share of each class, excluding rows with a null label."""
    require_columns(table, [label])
    counts = (
        table.where(isnotnull(named(label)))
        .groupBy(named(label))
        .agg(count("*").alias("row_count"))
    )
    return counts.withColumn(
        "share", col("row_count") / counts.select(F.sum("row_count")).scalar()
    )


def value_counts(table: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count each non-null value per string column, ranking by descending count and then by code point."""
    counts = count_values(
        table, get_string_columns(table) if columns is None else columns
    )
    ranked = number_rows(
        counts,
        ["column_name"],
        [desc("row_count"), col("column_value")],
        "frequency_rank",
    )
    return ranked.select(*counts.columns, "frequency_rank")


def frequent_values(
    table: DataFrame, columns: Sequence[str] | None = None, min_share: float = 0.01
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of a string column's non-null rows.

    The first scan builds a Misra-Gries sketch of ``2 / min_share`` candidates per column, with no false
    negatives. The second computes exact counts for the candidates without counting every distinct value.
    """
    columns = get_string_columns(table) if columns is None else list(columns)
    aliased = table.select(
        *(named(name).alias(f"text{index}") for index, name in enumerate(columns))
    )
    sketches = (
        cap_partitions(aliased).freqItems(aliased.columns, min_share / 2).first()
        if columns
        else ()
    )
    structs = [
        struct(
            lit(name), isnotnull(alias), when(col(alias).isin(candidates), col(alias))
        )
        for name, alias, candidates in zip(
            columns, aliased.columns, sketches, strict=True
        )
    ]
    struct_array = array(*structs).cast(
        "array<struct<column_name string, present boolean, column_value string>>"
    )
    # Non-candidate values are grouped under null so that the counts sum to the column's non-null total.
    counts = (
        aliased.select(inline(struct_array))
        .where("present")
        .groupBy("column_name", "column_value")
        .count()
    )
    stats = counts.select(
        "column_name",
        "column_value",
        col("count").alias("estimated_count"),
        expr("sum(count) OVER (PARTITION BY column_name)").alias("value_count"),
    )
    return stats.where(
        isnotnull("column_value")
        & (col("estimated_count") / col("value_count") >= min_share)
    )
