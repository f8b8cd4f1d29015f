"""Transaction feature and RFM queries: batch, monthly snapshot, incremental and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators.customers import RFM, rfm_table
from txnscore.operators.features import parse_times, with_features
from txnscore.plans.incremental import backfill_snapshots, merge_customers
from txnscore.runtime import new_scratch_path
from txnscore.schemas import CUSTOMER_FEATURES, PAYMENT_KEY, TRANSACTIONS_SCHEMA
from txnscore.sources.tables import load_table, get_table_path
from txnscore.streaming.arrivals import create_table_stream_source
from txnscore.streaming.transactions import read_tracked_customers, track_customers


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payment's start timestamp and extract the hour, day, month and year."""
    return parse_times(
        load_table(spark, data_dir, "wallet_payments").select(
            PAYMENT_KEY, "started_at"
        ),
        "started_at",
    )


CALENDAR_FEATURES_SQL = r"""
WITH parsed AS (
    SELECT payment_ref, started_at, trim(started_at, ' ') AS text,
           CASE WHEN regexp_full_match(text,
                    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
                THEN try_cast(regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END AS parsed_at
    FROM wallet_payments)
SELECT payment_ref, started_at,
       CASE WHEN coalesce(text, '') = '' THEN 'missing' WHEN parsed_at IS NULL THEN 'invalid' ELSE 'ok' END AS status,
       parsed_at, hour(parsed_at)::INT AS transaction_hour, day(parsed_at)::INT AS transaction_day,
       month(parsed_at)::INT AS transaction_month, year(parsed_at)::INT AS transaction_year
FROM parsed
"""


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with calendar features and per-customer amount statistics."""
    return with_features(
        load_table(spark, data_dir, "customer_txns").select(*TRANSACTIONS_SCHEMA.names)
    )


FEATURES_SQL_TEMPLATE = """
SELECT *, hour(transaction_date)::INT AS transaction_hour, day(transaction_date)::INT AS transaction_day,
       month(transaction_date)::INT AS transaction_month, year(transaction_date)::INT AS transaction_year,
       if(customer_id IS NULL, NULL, coalesce(sum(transaction_amount) OVER own, 0)) AS total_transaction_amount,
       if(customer_id IS NULL, NULL, avg(transaction_amount) OVER own) AS average_transaction_amount,
       if(customer_id IS NULL, NULL, count(transaction_amount) OVER own) AS transaction_count,
       if(customer_id IS NULL, 0, coalesce(stddev_samp(transaction_amount) OVER own, 0))
           AS std_dev_transaction_amounts
FROM (SELECT * REPLACE (if(isfinite(transaction_amount), transaction_amount, NULL) AS transaction_amount,
                        if(isfinite(income), income, NULL) AS income)
      FROM {table})
WINDOW own AS (PARTITION BY {keys})
"""
TRANSACTION_FEATURES_SQL = f"""
SELECT * EXCLUDE (loaded_at) FROM ({FEATURES_SQL_TEMPLATE.format(table="customer_txns", keys="customer_id")})
"""


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each customer."""
    return rfm_table(load_table(spark, data_dir, "customer_txns"))


def merge_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the transaction history into the customer table in three incremental loads and return the table."""
    state = merge_customers(
        spark,
        get_table_path(data_dir, "customer_txns"),
        new_scratch_path(spark, "customers"),
    )
    amount_columns = (
        "transaction_count",
        "average_transaction_amount",
        "std_dev_transaction_amounts",
    )
    return state.select("customer_id", *RFM, "last_transaction_date", *amount_columns)


def rfm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction history and return each customer's final RFM values."""
    return _run_customer_stream(spark, data_dir).select("customer_id", *RFM)


def customer_aggregates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction history and return each customer's four amount features."""
    return _run_customer_stream(spark, data_dir).select(
        "customer_id", *CUSTOMER_FEATURES
    )


def _run_customer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "tracked-customers")
    source = create_table_stream_source(data_dir, "customer_txns")
    track_customers(
        spark, source, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return read_tracked_customers(spark, f"{scratch_dir}/table")


CUSTOMER_STATE_SQL = """
SELECT customer_id,
       epoch_us((SELECT max(transaction_date) FROM customer_txns) - max(transaction_date)) // 86400000000 + 1
           AS recency,
       count(transaction_id) AS frequency, coalesce(sum(amount), 0) AS monetary,
       max(transaction_date) AS last_transaction_date, count(amount) AS transaction_count,
       avg(amount) AS average_transaction_amount, coalesce(stddev_samp(amount), 0) AS std_dev_transaction_amounts
FROM (SELECT *, if(isfinite(transaction_amount), transaction_amount, NULL) AS amount FROM customer_txns)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""
CUSTOMER_RFM_SQL = (
    f"SELECT customer_id, recency, frequency, monetary FROM ({CUSTOMER_STATE_SQL})"
)
CUSTOMER_AGGREGATES_SQL = f"""
SELECT customer_id, monetary AS total_transaction_amount, average_transaction_amount, transaction_count,
       std_dev_transaction_amounts
FROM ({CUSTOMER_STATE_SQL})
"""


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return month-end snapshots of each customer's RFM values."""
    return backfill_snapshots(
        spark,
        get_table_path(data_dir, "customer_txns"),
        new_scratch_path(spark, "snapshots"),
    )


MONTHLY_RFM_SQL = """
WITH months AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month_start, max(transaction_date) AS latest
    FROM customer_txns WHERE transaction_date IS NOT NULL GROUP BY 1)
SELECT month_start, customer_id, epoch_us(latest - max(transaction_date)) // 86400000000 + 1 AS recency,
       count(transaction_id) AS frequency,
       coalesce(sum(transaction_amount) FILTER (isfinite(transaction_amount)), 0) AS monetary
FROM months JOIN customer_txns ON transaction_date <= latest
WHERE customer_id IS NOT NULL
GROUP BY month_start, latest, customer_id
"""
