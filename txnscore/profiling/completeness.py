"""Completeness profiling: a row preview, a column overview and missing-value statistics.

A value is missing if it is null or NaN. Infinities, empty strings and strings such as ``NA`` are not missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    col,
    count,
    count_if,
    posexplode,
    try_divide,
    when,
)
from pyspark.sql.types import AtomicType, VariantType

from txnscore.functions.columns import name_at, named
from txnscore.functions.numbers import is_missing

_MISSING_SUFFIX = "_missing"


def preview(table: DataFrame, rows: int = 5) -> DataFrame:
    """Return the first rows sorted by all columns, nulls last, so the result is independent of storage order."""
    sort_keys = [
        (
            named(field.name)
            if _is_directly_sortable(field.dataType)
            else named(field.name).cast("string")
        )
        for field in table.schema
    ]
    return table.orderBy(*(column.asc_nulls_last() for column in sort_keys)).limit(rows)


def _is_directly_sortable(data_type: object) -> bool:
    return isinstance(data_type, AtomicType) and not isinstance(data_type, VariantType)


def overview(table: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-missing count, along with the table's row count."""
    missing_per_column = array(*(count_if(is_missing(field)) for field in table.schema))
    counts = table.agg(
        count("*").alias("row_count"), missing_per_column.alias("missing")
    )
    position = col("position")
    return counts.select(
        "row_count", posexplode("missing").alias("position", "missing")
    ).select(
        name_at(table.columns, position).alias("column_name"),
        (position + 1).alias("column_no"),
        name_at([data_type for _, data_type in table.dtypes], position).alias(
            "data_type"
        ),
        "row_count",
        (col("row_count") - col("missing")).alias("present"),
    )


def missing_counts(columns: DataFrame) -> DataFrame:
    """Return the count and fraction of missing values for each column in an :func:`overview` that has any."""
    missing_count = col("row_count") - col("present")
    ratio = try_divide(missing_count, "row_count")
    return columns.where(missing_count > 0).select(
        "column_name", missing_count.alias("missing"), ratio.alias("share")
    )


def missing_indicators(table: DataFrame, key: str | None = None) -> DataFrame:
    """Return one row per input row, with the optional ``key`` and a ``<column>_missing`` flag per column."""
    flags = [
        is_missing(field).alias(field.name + _MISSING_SUFFIX) for field in table.schema
    ]
    return table.select(*([named(key)] if key else []), *flags)


def missing_patterns(flags: DataFrame) -> DataFrame:
    """Count rows per combination of missing columns, given :func:`missing_indicators` output without a key."""
    patterns = flags.groupBy(*map(named, flags.columns)).agg(
        count("*").alias("row_count")
    )
    names = array_compact(
        array(
            *(
                when(named(flag), flag.removesuffix(_MISSING_SUFFIX))
                for flag in flags.columns
            )
        )
    )
    return patterns.select(
        array_join(names, ",").alias("missing_columns"),
        array_size(names).alias("missing_count"),
        "row_count",
    )
