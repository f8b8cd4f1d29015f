"""Queries for customer segmentation, proxy risk labelling and label validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators.customers import (
    RFM,
    normalize_ledger_columns,
    drop_null_customers,
)
from txnscore.operators.labels import (
    SCALED_RFM,
    attach_labels,
    describe_segments,
    label_customers,
    label_share_by_category,
    label_share_by_outcome,
    segmented,
)
from txnscore.schemas import LABEL_COLUMN, TRANSACTIONS_SCHEMA
from txnscore.sources.tables import load_table


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's standardized RFM values, k-means segment and squared distance to the centroid."""
    customers = label_customers(load_table(spark, data_dir, "customer_txns"))
    return segmented(customers).select(
        "customer_id", *SCALED_RFM, "segment", "squared_distance"
    )


def segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, centroid, k-means cost and high-risk flag for each of the three segments."""
    return describe_segments(
        label_customers(load_table(spark, data_dir, "customer_txns"))
    )


def proxy_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM values, segment and proxy label, which marks disengaged customers as high risk."""
    return _labelled_customers(load_table(spark, data_dir, "customer_txns"))


def label_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute proxy risk labels from the orders table after mapping its columns to the transaction schema."""
    orders = load_table(spark, data_dir, "orders")
    return _labelled_customers(
        normalize_ledger_columns(
            orders, "o_custkey", "o_orderkey", "o_orderdate", "o_totalprice"
        )
    )


def _labelled_customers(transactions: DataFrame) -> DataFrame:
    return drop_null_customers(label_customers(transactions)).select(
        "customer_id", *RFM, "segment", LABEL_COLUMN
    )


def label_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its customer's proxy risk label."""
    transactions = load_table(spark, data_dir, "customer_txns").select(
        *TRANSACTIONS_SCHEMA.names
    )
    return attach_labels(transactions, label_customers(transactions))


def risk_share_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution by gender, education and marital status."""
    transactions = load_table(spark, data_dir, "customer_txns")
    return label_share_by_category(transactions, label_customers(transactions))


def proxy_label_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the proxy label and the outcome flag in the source data."""
    return label_share_by_outcome(load_table(spark, data_dir, "customer_txns"))
