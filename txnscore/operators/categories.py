"""Unpivot categorical columns to long format, so that one scan and one aggregation cover all of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from txnscore.functions.columns import named


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one ``(column_name, category)`` row per non-null value in ``columns``, with the ``keep`` columns first."""
    id_columns = [named(name) for name in keep]
    if columns:
        unpivoted = df.unpivot(
            id_columns, [named(name) for name in columns], "column_name", "category"
        )
    else:
        unpivoted = df.select(
            *id_columns,
            lit("").alias("column_name"),
            lit(None).cast("string").alias("category"),
        )
    return unpivoted.where(isnotnull("category"))


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, column_value, row_count)`` for each distinct non-null value of the string columns."""
    counts = unpivot_categories(df, columns).groupBy("column_name", "category").count()
    return counts.toDF("column_name", "column_value", "row_count")
