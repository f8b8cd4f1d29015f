"""Streaming jobs match their batch equivalents across multiple micro-batches and a restart."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.comparison import assert_matches_sql, assert_same_rows
from txnscore.plans.ingest import TransactionStore
from txnscore.plans.score import JSON_OPTIONS, RESPONSE_COLUMNS, read_responses
from txnscore.queries import customers, ingestion, profiling, scoring, serving
from txnscore.schemas import CUSTOMER_FEATURES, TRANSACTIONS_SCHEMA
from txnscore.sources import filesystem
from txnscore.sources.tables import load_table, get_table_path
from txnscore.streaming import profiles, service, transactions
from txnscore.streaming.arrivals import FileStreamSource


@pytest.fixture
def run_with_a_stop(spark, tiny_tables, tmp_path, monkeypatch):
    """Provide a runner that streams a table to a job as three out-of-order files and returns the output path.

    A failure is injected at the worst point: after the second micro-batch is written to the sink,
    but before Spark commits it to the checkpoint.
    """

    def run(table_name: str, partition_col: str, start_query) -> str:
        df = load_table(spark, tiny_tables, table_name)
        source = FileStreamSource(str(tmp_path / "landing"), max_files_per_batch=1)
        paths = str(tmp_path / "output"), str(tmp_path / "checkpoint")

        def write_and_process(bucket: int) -> None:
            df.where(pmod(F.hash(partition_col), lit(3)) == bucket).coalesce(
                1
            ).write.mode("append").parquet(source.path)
            start_query(source, *paths).awaitTermination()

        def create_marker_then_fail(session, path):
            original_create_marker(session, path)
            raise InterruptedError

        original_create_marker = filesystem.create_marker
        write_and_process(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(filesystem, "create_marker", create_marker_then_fail)
            write_and_process(1)
        write_and_process(2)
        return paths[0]

    return run


@pytest.fixture
def models(tiny_tables):
    return get_table_path(tiny_tables, "saved_models")


def test_customer_tracking(spark, tiny_tables, run_with_a_stop):
    output_path = run_with_a_stop(
        "customer_txns",
        "loaded_at",
        lambda *paths: transactions.track_customers(spark, *paths),
    )
    customers_df = transactions.read_tracked_customers(spark, output_path)
    assert_matches_sql(
        customers_df.select(*customers_df.columns[:4]),
        customers.CUSTOMER_RFM_SQL,
        tiny_tables,
    )
    features_df = customers_df.select("customer_id", *CUSTOMER_FEATURES)
    assert_matches_sql(features_df, customers.CUSTOMER_AGGREGATES_SQL, tiny_tables)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_delivery_scoring(spark, tiny_tables, models, run_with_a_stop):
    def start_query(source, *paths):
        return transactions.score_deliveries(spark, source, models, *paths)

    scores_df = transactions.read_delivery_scores(
        spark, run_with_a_stop("new_txns", "batch_id", start_query)
    )
    assert_matches_sql(scores_df, scoring.DELIVERY_SCORES_SQL, tiny_tables)


def test_hourly_monitoring(spark, tiny_tables, models, run_with_a_stop):
    def start_query(source, *paths):
        return service.monitor(spark, source, models, *paths)

    hourly_counts_df = service.read_hourly_counts(
        spark, run_with_a_stop("score_requests", "request_id", start_query)
    )
    assert_matches_sql(hourly_counts_df, serving.HOURLY_REQUEST_COUNTS_SQL, tiny_tables)


def test_running_profile(spark, tiny_tables, run_with_a_stop):
    schema = load_table(spark, tiny_tables, "wallet_payments").schema.toDDL()

    def start_query(source, *paths):
        return profiles.track_profile(spark, source, schema, *paths)

    profile_df = profiles.read_tracked_profile(
        spark, run_with_a_stop("wallet_payments", "payment_ref", start_query)
    )
    assert_matches_sql(profile_df, profiling.RUNNING_PROFILE_SQL, tiny_tables)


def test_ingestion_of_numbered_lines(spark, tiny_tables, run_with_a_stop):
    output_path = run_with_a_stop(
        "txn_csv_lines",
        "file_name",
        lambda *paths: transactions.ingest_arrivals(spark, *paths),
    )
    store = TransactionStore(spark, output_path)
    assert_matches_sql(store.ledger(), ingestion.FILE_LEDGER_SQL, tiny_tables)
    assert_matches_sql(
        store.transactions(), ingestion.ACCEPTED_TRANSACTIONS_SQL, tiny_tables
    )
    assert_matches_sql(store.quarantine(), ingestion.REJECTED_LINES_SQL, tiny_tables)


def test_corrupt_file_does_not_stop_ingestion(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    store_path = str(tmp_path / "store")
    landing_dir.mkdir()
    # The first file holds arbitrary bytes to simulate corruption.
    files = {
        "junk": b'\xff\x00"\n\xfe\n',
        "good": f"{','.join(TRANSACTIONS_SCHEMA.names)}\r\n1,2,3.5\r\n".encode(),
    }
    source = FileStreamSource(str(landing_dir), "csv")
    for name, content in files.items():
        (landing_dir / f"{name}.csv").write_bytes(content)
        transactions.ingest_arrivals(
            spark, source, store_path, str(tmp_path / "checkpoint")
        ).awaitTermination()
    ledger_df = TransactionStore(spark, store_path).ledger()
    assert_same_rows(
        ledger_df.select("accepted", "rejected", "amount_total"),
        [(0, 1, 0.0), (1, 0, 3.5)],
    )


def test_serving_json_requests_is_idempotent_on_batch_replay(
    spark, tiny_tables, models, tmp_path
):
    requests_df = load_table(spark, tiny_tables, "score_requests")
    source = FileStreamSource(str(tmp_path / "landing"), "json")
    output_path = str(tmp_path / "responses")
    requests_df.where("request_id % 2 = 0").write.options(**JSON_OPTIONS).json(
        source.path
    )
    service.serve(
        spark, source, models, output_path, str(tmp_path / "checkpoint")
    ).awaitTermination()

    # Copy the checkpoint without its commit log to simulate a crash right after the responses are written.
    shutil.copytree(
        tmp_path / "checkpoint",
        tmp_path / "stopped",
        ignore=shutil.ignore_patterns("commits"),
    )
    requests_df.where("request_id % 2 = 1").write.options(**JSON_OPTIONS).mode(
        "append"
    ).json(source.path)
    service.serve(
        spark, source, models, output_path, str(tmp_path / "stopped")
    ).awaitTermination()

    responses_df = read_responses(spark, output_path)
    assert_matches_sql(
        responses_df.select(*RESPONSE_COLUMNS),
        serving.SERVED_RESPONSES_SQL,
        tiny_tables,
    )
    rejected_df = responses_df.where("outcome = 'rejected'").select(
        *requests_df.columns
    )
    assert rejected_df.count() > 0 and rejected_df.exceptAll(requests_df).isEmpty()
    assert (
        '"probability":'
        in next(Path(output_path).glob("outcome=answered/*.json")).read_text()
    )
