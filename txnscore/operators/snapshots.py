"""Month-end snapshots of RFM (recency, frequency, monetary) values."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lead,
    lit,
)

from txnscore.functions.columns import nested_literal
from txnscore.functions.numbers import finite
from txnscore.functions.timestamps import month_start
from txnscore.operators.customers import drop_null_customers, recency

SNAPSHOT_DDL = "month_start date, customer_id bigint, recency bigint, frequency bigint, monetary double"


def monthly_rfm(
    transactions: DataFrame, months: Collection[dt.date] | None = None
) -> DataFrame:
    """For each month with transactions, return one RFM row per customer seen to date, including inactive ones.

    ``months`` filters the result by month start date. The history is aggregated once by customer and
    month, so the window below sees at most one row per month, regardless of a customer's transaction volume.
    """
    dated_df = transactions.where(isnotnull("transaction_date"))
    dated_df = dated_df.withColumn("month", month_start(col("transaction_date")))
    if months:
        cutoff_date = (max(months) + dt.timedelta(days=31)).replace(day=1)
        dated_df = dated_df.where(
            col("transaction_date") < lit(cutoff_date).cast("timestamp_ntz")
        )

    # Collect one row per calendar month. A month's latest transaction is also the latest in the history to date.
    as_of_timestamps = sorted(
        row[1]
        for row in dated_df.groupBy("month").agg(F.max("transaction_date")).collect()
    )
    as_of_array = nested_literal(
        [ts.isoformat() for ts in as_of_timestamps], "array<string>"
    ).cast("array<timestamp_ntz>")
    month_starts = nested_literal(
        [ts.date().replace(day=1).isoformat() for ts in as_of_timestamps], "array<date>"
    )

    monthly_activity_df = (
        drop_null_customers(dated_df)
        .groupBy("customer_id", "month")
        .agg(
            F.max("transaction_date").alias("last_date"),
            count("transaction_id").alias("ids"),
            F.sum(finite(col("transaction_amount"))).alias("amount"),
        )
        .withColumn("month_no", array_position(month_starts, col("month")).cast("int"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_no")
    running_window = customer_window.rowsBetween(Window.unboundedPreceding, 0)
    cumulative_df = monthly_activity_df.select(
        "customer_id",
        "last_date",
        "month_no",
        F.sum("ids").over(running_window).alias("frequency"),
        coalesce(F.sum("amount").over(running_window), lit(0.0)).alias("monetary"),
        lead("month_no", 1, len(as_of_timestamps) + 1)
        .over(customer_window)
        .alias("next_active"),
    )
    forward_fill_timestamps = F.slice(
        as_of_array, "month_no", col("next_active") - col("month_no")
    )
    snapshots_df = cumulative_df.withColumn(
        "latest", explode(forward_fill_timestamps)
    ).select(
        month_start(col("latest")).alias("month_start"),
        "customer_id",
        recency(col("last_date"), col("latest")).alias("recency"),
        "frequency",
        "monetary",
    )
    return (
        snapshots_df
        if months is None
        else snapshots_df.where(col("month_start").isin(list(months)))
    )
