"""Pearson correlation matrix in long format."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    covar_pop,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from txnscore.functions.columns import nested_literal, name_at, named
from txnscore.functions.numbers import finite
from txnscore.schemas import get_numeric_columns


def correlation_matrix(
    table: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of numeric columns in a single scan.

    Each pair uses only the rows where both values are finite. The correlation is null if either
    column is constant on those rows, a case in which Spark's ``corr`` fails. Each task shuffles
    one partial aggregate per column pair, regardless of its row count.
    """
    columns = get_numeric_columns(table) if columns is None else list(columns)
    arrays = table.select(
        array(*(finite(named(name)) for name in columns))
        .cast("array<double>")
        .alias("cells")
    )
    # Append a null row so that every pair appears in the result even if the table is empty.
    arrays = arrays.union(table.sparkSession.range(0, 1, 1, 1).select(lit(None)))
    upper_triangle = [
        {"a": a, "b": b}
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    ]
    pairs = arrays.select(
        "cells", inline(nested_literal(upper_triangle, "array<struct<a int, b int>>"))
    )

    value_a = get("cells", "a")
    value_b = get("cells", "b")
    values = pairs.select(
        "a",
        "b",
        when(isnotnull(value_b), value_a).alias("x"),
        when(isnotnull(value_a), value_b).alias("y"),
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    pair_stats = values.groupBy("a", "b").agg(
        count("x").alias("pair_count"), when(both_vary, pearson).alias("r")
    )

    r = col("r")
    clamped_r = when((col("a") == col("b")) | (F.abs(r) > 1), signum(r)).otherwise(r)
    matrix = pair_stats.withColumn(
        "pair", explode(array_distinct(array(array("a", "b"), array("b", "a"))))
    )
    return matrix.select(
        name_at(columns, get("pair", 0)).alias("column_a"),
        name_at(columns, get("pair", 1)).alias("column_b"),
        "pair_count",
        clamped_r.alias("correlation"),
    )
