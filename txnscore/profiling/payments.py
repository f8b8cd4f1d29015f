"""Refund and fraud profiling for a payments table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, isnotnull, try_divide, when

from txnscore.functions.columns import named
from txnscore.functions.numbers import finite
from txnscore.operators.categories import unpivot_categories
from txnscore.operators.splits import filter_labelled
from txnscore.schemas import (
    PAYMENT_CATEGORICAL_FEATURES,
    PAYMENT_LABEL_COLUMN,
    require_columns,
)


def refunds_by_group(
    payments: DataFrame,
    group_columns: Sequence[str] = ("product_category", "channel_id"),
    amount_column: str = "amount",
    label: str = PAYMENT_LABEL_COLUMN,
) -> DataFrame:
    """Aggregate counts, signed totals and fraud counts per group for charges and refunds (negative amounts)."""
    require_columns(payments, [*group_columns, amount_column, label])
    value = finite(named(amount_column))
    is_fraud = named(label) == 1
    is_refund, is_charge = value < 0, value >= 0
    return (
        payments.where(isnotnull(value))
        .groupBy(*map(named, group_columns))
        .agg(
            count_if(is_charge).alias("charges"),
            count_if(is_refund).alias("refunds"),
            F.sum(when(is_charge, value).otherwise(0.0)).alias("charge_total"),
            F.sum(when(is_refund, value).otherwise(0.0)).alias("refund_total"),
            (count_if(is_refund) / count("*")).alias("refund_share"),
            count_if(is_charge & is_fraud).alias("fraud_charges"),
            count_if(is_refund & is_fraud).alias("fraud_refunds"),
        )
    )


def fraud_by_category(
    payments: DataFrame,
    columns: Sequence[str] = PAYMENT_CATEGORICAL_FEATURES,
    label: str = PAYMENT_LABEL_COLUMN,
) -> DataFrame:
    """Compute the fraud rate per category and its ``lift`` over the base rate of all labelled rows."""
    require_columns(payments, columns)
    labelled = filter_labelled(payments, label)
    is_fraud = named(label).cast("bigint")
    rates = (
        unpivot_categories(labelled, columns, keep=[label])
        .groupBy("column_name", "category")
        .agg(
            count("*").alias("row_count"),
            F.sum(is_fraud).alias("frauds"),
            avg(is_fraud).alias("fraud_rate"),
        )
    )
    return rates.withColumn(
        "lift", try_divide("fraud_rate", labelled.select(avg(is_fraud)).scalar())
    )
