"""The tables that the jobs exchange, and the order of the model's inputs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LABEL_COLUMN = "is_high_risk"
DEFAULT_SEED = 42

TRANSACTIONS_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("transaction_id", LongType()),
        StructField("transaction_amount", DoubleType()),
        StructField("transaction_date", TimestampNTZType()),
        StructField("age", LongType()),
        StructField("income", DoubleType()),
        StructField("gender", StringType()),
        StructField("education", StringType()),
        StructField("marital_status", StringType()),
        StructField("target", IntegerType()),
    ]
)

# The source's own outcome flag is never a feature, so inputs may leave it out.
OPTIONAL_COLUMNS = ("target",)
HISTORY_SCHEMA = StructType(
    [field for field in TRANSACTIONS_SCHEMA if field.name not in OPTIONAL_COLUMNS]
)
LEDGER_SCHEMA = StructType(TRANSACTIONS_SCHEMA.fields[:4])
LOADED_LEDGER_SCHEMA = StructType(
    [*LEDGER_SCHEMA, StructField("loaded_at", TimestampNTZType())]
)
SCORING_INPUT_SCHEMA = StructType(
    [field for field in HISTORY_SCHEMA if field.name != "transaction_id"]
)
DELIVERIES_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("batch_id", LongType()),
        *SCORING_INPUT_SCHEMA,
    ]
)

CSV_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("request_body", StringType()),
    ]
)

TRANSACTION_KEYS = ("customer_id", "transaction_id", "transaction_date")

# Scoring requests are positional, so the order of the features below is part of the interface.
RAW_NUMERIC_FEATURES = ("transaction_amount", "age", "income")
CALENDAR_FEATURES = (
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "transaction_year",
)
CUSTOMER_FEATURES = (
    "total_transaction_amount",
    "average_transaction_amount",
    "transaction_count",
    "std_dev_transaction_amounts",
)
NUMERIC_FEATURES = RAW_NUMERIC_FEATURES + CALENDAR_FEATURES + CUSTOMER_FEATURES
CATEGORICAL_FEATURES = ("gender", "education", "marital_status")

PAYMENT_KEY = "payment_ref"
PAYMENT_LABEL_COLUMN = "fraud_result"
PAYMENT_CATEGORICAL_FEATURES = (
    "product_category",
    "channel_id",
    "currency_code",
    "country_code",
)


def require_columns(
    table: DataFrame, names: Iterable[str], what: str = "the input"
) -> None:
    """Fail before any job starts, naming every column that is absent."""
    absent = [name for name in names if name not in table.columns]
    if absent:
        raise ValueError(f"{what} lacks required columns: {', '.join(absent)}")


def get_numeric_columns(table: DataFrame, without: Iterable[str] = ()) -> list[str]:
    """Names of the columns of any numeric type, in table order."""
    skipped = set(without)
    return [
        f.name
        for f in table.schema
        if isinstance(f.dataType, NumericType) and f.name not in skipped
    ]


def get_string_columns(table: DataFrame) -> list[str]:
    """Names of the string columns, in table order."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]
