"""Per-customer statistics, and the features and RFM values derived from them.

Everything derives from one *summary* per customer: a fixed-size aggregate that is combined on the
map side, so high-volume customers do not cause skew. Summaries of separate loads can be merged
into the summary of their union. Rows with a null ``customer_id`` are summarized too, under the null
key, because they count towards the table's latest date and towards per-transaction statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from txnscore.functions.columns import named
from txnscore.functions.numbers import finite
from txnscore.functions.timestamps import elapsed_days
from txnscore.runtime import materialize
from txnscore.schemas import require_columns

RFM = ("recency", "frequency", "monetary")


def normalize_ledger_columns(
    df: DataFrame,
    customer_col: str,
    transaction_col: str,
    date_col: str,
    amount_col: str,
) -> DataFrame:
    """Map an order or payment ledger to the four standard columns required for RFM."""
    require_columns(
        df, [customer_col, transaction_col, date_col, amount_col], "the ledger"
    )
    return df.select(
        named(customer_col).alias("customer_id"),
        named(transaction_col).alias("transaction_id"),
        named(date_col).cast("timestamp_ntz").alias("transaction_date"),
        named(amount_col).alias("transaction_amount"),
    )


def amount_aggregates(window: WindowSpec | None = None) -> list[Column]:
    """Return the row count and finite-amount aggregates of a summary, for a group or over a ``window``."""
    amount = finite(col("transaction_amount"))
    aggregates = {
        "row_count": F.count("*"),
        "amount_count": F.count(amount),
        "amount_sum": F.sum(amount),
        "amount_variance": var_pop(amount),
        "amount_min": F.min(amount),
        "amount_max": F.max(amount),
    }
    return [
        (expr if window is None else expr.over(window)).alias(name)
        for name, expr in aggregates.items()
    ]


def summarize_customers(
    transactions: DataFrame, extra_aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame to one summary per ``customer_id``, with any ``extra_aggregates``."""
    return transactions.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_transaction_date"),
        F.count("transaction_id").alias("frequency"),
        *amount_aggregates(),
        *extra_aggregates,
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries from separate loads into one per customer. Assumes each customer has only a few."""
    count = col("amount_count")
    customer_window = Window.partitionBy("customer_id")
    overall_mean = try_divide(
        F.sum("amount_sum").over(customer_window), F.sum(count).over(customer_window)
    )
    mean_delta = try_divide("amount_sum", count) - overall_mean
    with_squares = summaries.withColumn(
        "squares", count * (col("amount_variance") + mean_delta * mean_delta)
    )
    return with_squares.groupBy("customer_id").agg(
        F.max("last_transaction_date").alias("last_transaction_date"),
        *(
            F.sum(name).alias(name)
            for name in ("frequency", "row_count", "amount_count", "amount_sum")
        ),
        try_divide(F.sum("squares"), F.sum(count)).alias("amount_variance"),
        F.min("amount_min").alias("amount_min"),
        F.max("amount_max").alias("amount_max"),
    )


def customer_features() -> list[Column]:
    """Return the total, mean, count and sample standard deviation of a summary's amounts.

    For a null ``customer_id``, the total, mean and count are null and the standard deviation is 0.
    """
    has_customer = isnotnull("customer_id")
    count = col("amount_count")
    has_variance = has_customer & (col("amount_min") < col("amount_max"))
    mean = when(has_variance, try_divide("amount_sum", count)).when(
        has_customer, col("amount_min")
    )
    std_dev = when(
        has_variance, sqrt(col("amount_variance") * try_divide(count, count - 1))
    )
    return [
        when(has_customer, _amount_total()).alias("total_transaction_amount"),
        mean.alias("average_transaction_amount"),
        when(has_customer, count).alias("transaction_count"),
        coalesce(std_dev, lit(0.0)).alias("std_dev_transaction_amounts"),
    ]


def max_date_subquery(df: DataFrame, date_col: str) -> Column:
    """Return the maximum of a date column as a scalar subquery."""
    return df.select(F.max(date_col)).scalar()


def recency(last_date: Column, max_date: Column) -> Column:
    """Count whole 24-hour periods from a customer's ``last_date`` to the snapshot, 24 hours after ``max_date``."""
    return elapsed_days(last_date, max_date) + 1


def with_rfm(summaries: DataFrame, max_date: Column) -> DataFrame:
    """Add ``recency`` and ``monetary`` to summaries, which already contain ``frequency``."""
    return summaries.withColumns(
        {
            "recency": recency(col("last_transaction_date"), max_date),
            "monetary": _amount_total(),
        }
    )


def materialize_rfm_summaries(
    transactions: DataFrame, extra_aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Materialize customer summaries in a single scan and add RFM values as of the latest transaction."""
    summaries = materialize(summarize_customers(transactions, extra_aggregates))
    (max_date,) = summaries.agg(F.max("last_transaction_date").cast("string")).first()
    return with_rfm(
        summaries,
        lit(max_date).cast(summaries.schema["last_transaction_date"].dataType),
    )


def drop_null_customers(summaries: DataFrame) -> DataFrame:
    """Drop the summary with a null ``customer_id``."""
    return summaries.where(isnotnull("customer_id"))


def rfm_table(transactions: DataFrame) -> DataFrame:
    """Return each customer's recency in days, transaction ID count and signed sum of amounts."""
    summaries = with_rfm(
        summarize_customers(transactions),
        max_date_subquery(transactions, "transaction_date"),
    )
    return drop_null_customers(summaries).select("customer_id", *RFM)


def _amount_total() -> Column:
    return coalesce("amount_sum", lit(0.0))
