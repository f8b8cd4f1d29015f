"""Streaming transaction jobs: export ingestion, customer aggregation and delivery scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnscore.models.scoring import (
    SCORE_COLUMNS,
    require_preprocessor,
    score_transactions,
)
from txnscore.operators.customers import summarize_customers
from txnscore.plans.incremental import customer_state
from txnscore.plans.ingest import TransactionStore
from txnscore.plans.score import load_serving_model
from txnscore.runtime import ensure_parallelism
from txnscore.schemas import CSV_LINES_SCHEMA, DELIVERIES_SCHEMA, LEDGER_SCHEMA
from txnscore.sources.commits import CommitLog
from txnscore.sources.csv_lines import add_file_metadata, add_line_numbers
from txnscore.streaming.arrivals import (
    LARGE_STATE_CONF,
    FileStreamSource,
    open_upsert_table,
    start_upsert_stream,
    clone_session,
)

_SCORES_DDL = "row_id bigint, batch_id bigint, customer_id bigint, model_version bigint, probability double, prediction int"


def ingest_arrivals(
    spark: SparkSession, source: FileStreamSource, store_path: str, checkpoint_path: str
) -> StreamingQuery:
    """Ingest incoming exports into a transaction store, from raw ``csv`` files or files of numbered lines.

    All lines of an export must arrive in the same micro-batch. Replays are idempotent because the store
    tracks which files it has ingested.
    """
    store = TransactionStore(spark, store_path)
    is_raw_csv = source.file_format == "csv"
    lines = (
        add_file_metadata(source.reader(spark).text(source.path))
        if is_raw_csv
        else source.read(spark, CSV_LINES_SCHEMA)
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.load(
            add_line_numbers(batch_df) if is_raw_csv else ensure_parallelism(batch_df)
        )

    return source.start(lines.writeStream.foreachBatch(load_batch), checkpoint_path)


def track_customers(
    spark: SparkSession, source: FileStreamSource, table_path: str, checkpoint_path: str
) -> StreamingQuery:
    """Update each customer's RFM values and amount features as transactions arrive."""
    summaries = summarize_customers(
        source.read(clone_session(spark, LARGE_STATE_CONF), LEDGER_SCHEMA)
    )
    return start_upsert_stream(
        summaries,
        open_upsert_table(spark, table_path, ["customer_id"]),
        source,
        checkpoint_path,
    )


def read_tracked_customers(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the customer state maintained by :func:`track_customers`, as of the latest processed transaction."""
    return customer_state(open_upsert_table(spark, table_path, ["customer_id"]).read())


def score_deliveries(
    spark: SparkSession,
    source: FileStreamSource,
    model_path: str,
    output_path: str,
    checkpoint_path: str,
    version: int | None = None,
) -> StreamingQuery:
    """Score each incoming delivery of raw transactions and append the scores to a table.

    A delivery (the rows sharing a ``batch_id`` column value) must arrive within one micro-batch. Customer
    statistics are computed per delivery, independently of other deliveries in the same micro-batch.
    """
    model = load_serving_model(spark, model_path, version)
    require_preprocessor(model)
    commit_log = CommitLog(spark, output_path)

    def append_scores(batch_df: DataFrame, micro_batch_id: int) -> None:
        scored = score_transactions(batch_df, model, within=["batch_id"])
        scores = scored.select("row_id", "batch_id", "customer_id", *SCORE_COLUMNS)
        commit_log.add_once(
            f"batch-{micro_batch_id}", lambda commit: scores.write.parquet(commit.path)
        )

    return source.start(
        source.read(spark, DELIVERIES_SCHEMA).writeStream.foreachBatch(append_scores),
        checkpoint_path,
    )


def read_delivery_scores(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all scores written by :func:`score_deliveries`."""
    return CommitLog(spark, output_path).read_all(_SCORES_DDL)
