"""The eight derived transaction features: calendar parts and per-customer amount statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    raise_error,
    struct,
    trim,
    when,
)

from txnscore.functions.columns import nested_literal, named
from txnscore.functions.numbers import finite
from txnscore.functions.timestamps import calendar_parts, parse_iso_timestamp
from txnscore.operators.customers import amount_aggregates, customer_features
from txnscore.operators.joins import lookup_join, split_off_hot_keys
from txnscore.runtime import materialize
from txnscore.schemas import require_columns

# Number of transactions that a task can sort without spilling.
_ROWS_PER_TASK = 1_000_000


def parse_times(df: DataFrame, column: str, strict: bool = False) -> DataFrame:
    """Parse a column of ISO 8601 strings into ``parsed_at`` and its calendar parts.

    ``status`` is ``ok``, ``invalid`` or, for null or blank values, ``missing``. In strict mode an
    invalid value fails the job instead.
    """
    require_columns(df, [column])
    text = named(column)
    parsed = df.withColumn("parsed_at", parse_iso_timestamp(text))
    on_invalid = (
        raise_error(concat(lit(f"{column} is not a valid time: "), text))
        if strict
        else "invalid"
    )
    status = (
        when(isnotnull("parsed_at"), "ok")
        .when(trim(text) != "", on_invalid)
        .otherwise("missing")
    )
    result = parsed.select(*map(named, df.columns), status.alias("status"), "parsed_at")
    if strict:
        # Use a filter so that the check is not pruned when the caller never selects the status.
        result = result.where(length("status") > 0)
    return result.withColumns(calendar_parts(col("parsed_at")))


def with_row_features(transactions: DataFrame) -> DataFrame:
    """Replace non-finite numbers with null and add the calendar parts. Requires no shuffle."""
    cleaned = {
        name: finite(named(name))
        for name, dtype in transactions.dtypes
        if dtype in ("double", "float")
    }
    return transactions.withColumns(cleaned | calendar_parts(col("transaction_date")))


def with_features(transactions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add all eight features to every transaction.

    Customer statistics are grouped by ``customer_id`` and any ``within`` columns. They are aggregated
    and joined back, because a window would send all rows of a high-volume customer to one task.
    """
    keys = [*within, "customer_id"]
    require_columns(transactions, [*keys, "transaction_amount", "transaction_date"])
    summaries = transactions.groupBy(*keys).agg(*amount_aggregates())
    statistics = materialize(summaries.select(*keys, "row_count", *customer_features()))
    return lookup_join(
        with_row_features(transactions), statistics, keys, rows_per_key="row_count"
    )


def with_nested_batch_features(
    transactions: DataFrame, batch_key_col: str, levels: Sequence[int]
) -> DataFrame:
    """Return each transaction once per level, stored in ``series``, with features computed within its batch.

    A row's batch is ``batch_key_col`` modulo ``2 ** level``. The batches are nested, so one shuffle and sort by
    customer covers all levels, and rows are replicated only afterwards. Customers with too many rows for one task
    fall back to :func:`with_features`. The input should be materialized.
    """
    require_columns(
        transactions,
        [batch_key_col, "customer_id", "transaction_amount", "transaction_date"],
    )
    regular_rows, hot_rows = (
        split_off_hot_keys(transactions, ["customer_id"])
        if levels
        else (None, transactions)
    )
    parts = (
        []
        if regular_rows is None
        else [_with_nested_batch_stats(regular_rows, batch_key_col, sorted(levels))]
    )
    if hot_rows is not None:
        replicated = hot_rows.withColumn(
            "series", explode(nested_literal(list(levels), "array<int>"))
        )
        batched = replicated.withColumn(
            "_batch", named(batch_key_col) % expr("shiftleft(1L, series)")
        )
        parts.append(with_features(batched, ["series", "_batch"]).drop("_batch"))
    return reduce(DataFrame.unionByName, parts)


def _with_nested_batch_stats(
    df: DataFrame, batch_key_col: str, levels: Sequence[int]
) -> DataFrame:
    batch_columns = {f"_batch{level}": col("_batch") % (1 << level) for level in levels}
    num_partitions = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        df.count() // _ROWS_PER_TASK,
    )
    partitioned = df.withColumn(
        "_batch", named(batch_key_col) % (1 << levels[-1])
    ).repartition(num_partitions, "customer_id")
    rows = with_row_features(
        partitioned.withColumns(batch_columns).sortWithinPartitions(
            "customer_id", *batch_columns
        )
    )
    passthrough = [named(name) for name in rows.drop("_batch", *batch_columns).columns]
    keys, summaries = ["customer_id"], []
    for level, batch_col in zip(levels, batch_columns, strict=True):
        keys.append(batch_col)
        summaries.append(
            struct(
                lit(level).alias("series"),
                *amount_aggregates(Window.partitionBy(*keys)),
            )
        )
    replicated = rows.select(
        *passthrough, array(*summaries).alias("_summaries")
    ).select(*passthrough, inline("_summaries"))
    return replicated.select(*passthrough, "series", *customer_features())
