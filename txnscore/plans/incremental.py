"""Per-customer tables that are updated incrementally with each load, without reprocessing the history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
)

from txnscore.models.registry import SavedModel
from txnscore.models.scoring import SCORE_COLUMNS, with_feature_vector, score_vectors
from txnscore.operators.customers import (
    RFM,
    amount_aggregates,
    customer_features,
    drop_null_customers,
    max_date_subquery,
    merge_summaries,
    summarize_customers,
    with_rfm,
)
from txnscore.operators.features import with_row_features
from txnscore.operators.joins import lookup_join
from txnscore.operators.ranking import number_rows
from txnscore.operators.snapshots import SNAPSHOT_DDL, monthly_rfm
from txnscore.plans.score import load_serving_model
from txnscore.runtime import materialize
from txnscore.schemas import DELIVERIES_SCHEMA, LEDGER_SCHEMA, LOADED_LEDGER_SCHEMA
from txnscore.sources.commits import CommitLog, read_parquet_dirs
from txnscore.sources.keyed_table import KeyedTable, make_deduplicator
from txnscore.sources.tables import read_table

_WATERMARK_FORMAT = "through-%Y%m%dT%H%M%S.%f"
_RECENCY_ORDER = ("transaction_date", "row_id")


def customer_state(summaries: DataFrame) -> DataFrame:
    """Derive each customer's RFM values, last transaction date and amount features from the summaries.

    Recency changes for every customer when a newer transaction arrives, so it is computed at read time.
    """
    customers = drop_null_customers(
        with_rfm(summaries, max_date_subquery(summaries, "last_transaction_date"))
    )
    return customers.select(
        "customer_id", *RFM, "last_transaction_date", *customer_features()
    )


def merge_customers(
    spark: SparkSession, input_path: str, table_path: str, loads: int = 3
) -> DataFrame:
    """Merge pending loads into the stored customer table, and return its current state.

    The table tracks every merged ``loaded_at``, so loads may arrive out of order. Pending loads are merged
    in up to ``loads`` batches. All rows with the same ``loaded_at`` must be in the input by then: an error is
    raised if a load has gained rows since it was merged.
    """
    transactions = read_table(spark, input_path, LOADED_LEDGER_SCHEMA)
    table = KeyedTable(spark, table_path, merge_summaries)
    pending_loads = _find_pending_loads(transactions, table)
    for start, end in _split_load_ranges(pending_loads, loads):
        in_range = col("loaded_at").between(
            _timestamp_ntz_literal(start), _timestamp_ntz_literal(end)
        )
        batch_loads = pending_loads.where(in_range)
        batch = lookup_join(
            transactions.where(in_range), batch_loads, ["loaded_at"]
        ).where(isnotnull("load_rows"))
        table.merge(
            end.strftime(_WATERMARK_FORMAT),
            summarize_customers(batch),
            receipt=batch_loads,
        )
    return customer_state(
        table.read()
        if table.last_load()
        else summarize_customers(transactions.limit(0))
    )


def _find_pending_loads(transactions: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the timestamp and row count of each input load that has not been merged yet."""
    merged = table.receipts(
        "loaded_at timestamp_ntz, load_rows bigint"
    ).withColumnRenamed("load_rows", "merged_rows")
    input_loads = transactions.groupBy("loaded_at").agg(count("*").alias("load_rows"))
    loads = materialize(input_loads.join(merged, "loaded_at", "left"))
    invalid_load = loads.where(
        isnull("loaded_at") | (col("load_rows") > col("merged_rows"))
    ).first()
    if invalid_load:
        raise ValueError(
            f"rows loaded at {invalid_load['loaded_at']} belong to no load that is still to be merged"
        )
    return loads.where(isnull("merged_rows")).drop("merged_rows")


def _timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def _split_load_ranges(
    pending_loads: DataFrame, loads: int
) -> list[tuple[dt.datetime, dt.datetime]]:
    """Split pending loads about evenly into up to ``loads`` batches, and return their inclusive time ranges."""
    numbered = number_rows(pending_loads, [], [col("loaded_at")], "number")
    bucket = floor((col("number") - 1) * max(loads, 1) / pending_loads.count())
    return sorted(
        row[1:]
        for row in numbered.groupBy(bucket)
        .agg(F.min("loaded_at"), F.max("loaded_at"))
        .collect()
    )


def upsert_scores(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    table_path: str,
    version: int | None = None,
) -> DataFrame:
    """Upsert scores from pending deliveries into the table of latest scores per customer, and return it.

    A late-arriving older transaction never replaces a newer one.
    """
    deliveries = read_table(spark, data_path, DELIVERIES_SCHEMA)
    model = load_serving_model(spark, model_path, version)
    table = KeyedTable(
        spark, table_path, make_deduplicator(["customer_id"], _RECENCY_ORDER)
    )
    scores = score_latest_transactions(deliveries, model)
    for (batch_id,) in (
        deliveries.select("batch_id").distinct().orderBy("batch_id").toLocalIterator()
    ):
        table.merge(f"delivery-{batch_id}", scores.where(col("batch_id") == batch_id))
    return table.read() if table.last_load() else scores


def score_latest_transactions(deliveries: DataFrame, model: SavedModel) -> DataFrame:
    """Score each customer's most recent transaction in each delivery.

    A single aggregation produces both that row and the customer's statistics, so no join is needed and
    no other row is scored. Filters on ``batch_id`` are pushed down to the scan.
    """
    keys = ["batch_id", "customer_id"]
    value_cols = [name for name in DELIVERIES_SCHEMA.names if name not in keys]
    latest = max_by(struct(*value_cols), struct(*_RECENCY_ORDER)).alias("latest")
    customers = (
        drop_null_customers(deliveries).groupBy(*keys).agg(latest, *amount_aggregates())
    )
    features = with_row_features(
        customers.select(*keys, "latest.*", *customer_features())
    )
    scored = score_vectors(with_feature_vector(features, model), model)
    return scored.select(
        "customer_id", "row_id", "batch_id", "transaction_date", *SCORE_COLUMNS
    )


def backfill_snapshots(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    months: Collection[dt.date] | None = None,
) -> DataFrame:
    """Write month-end RFM snapshots partitioned by month, and return all stored months.

    Rerunning with specific ``months``, each given as its first day, replaces only those partitions.
    """
    snapshots = monthly_rfm(read_table(spark, input_path, LEDGER_SCHEMA), months)
    writer = snapshots.withColumn(
        "month", col("month_start").cast("string")
    ).write.partitionBy("month")
    CommitLog(spark, output_path).add(
        "months", lambda commit: writer.parquet(commit.path)
    )
    return read_snapshots(spark, output_path)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of each monthly snapshot partition."""
    latest_by_month = {
        folder.rsplit("=", 1)[1]: folder
        for folder in CommitLog(spark, path).find("month=*")
    }
    return read_parquet_dirs(spark, latest_by_month.values(), SNAPSHOT_DDL)
