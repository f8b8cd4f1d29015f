"""End-to-end tests for the batch jobs: outputs, error handling and recovery."""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import WORKED_EXAMPLE, ts, transactions
from txnscore.cli import JOBS, main
from txnscore.models.forest import ForestSettings
from txnscore.models.logistic import LogisticSettings
from txnscore.plans.incremental import (
    backfill_snapshots,
    merge_customers,
    upsert_scores,
)
from txnscore.plans.prepare import prepare, read_prepared
from txnscore.plans.score import encode_requests, replay, score
from txnscore.queries import customers, labels, preprocessing, scoring, serving
from txnscore.schemas import HISTORY_SCHEMA, LABEL_COLUMN, TRANSACTION_KEYS
from txnscore.sources import filesystem
from txnscore.sources.commits import CommitLog, resolve_published_path
from txnscore.sources.csv_records import MULTI_LINE_SETTING
from txnscore.sources.tables import load_table, read_table, get_table_path, write_csv

SMALL_GRID = (ForestSettings(4, 1, 5), ForestSettings(2, 1, 3), LogisticSettings(0.1))


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Interrupt a job once, after the named commit is written but before it becomes visible."""
    create_marker = filesystem.create_marker
    pending_failures = []

    def create_marker_or_fail(spark, path):
        if pending_failures and pending_failures[0] in path.rsplit("/", 1)[1]:
            raise InterruptedError(pending_failures.pop())
        create_marker(spark, path)

    monkeypatch.setattr(filesystem, "create_marker", create_marker_or_fail)
    return pending_failures.append


def test_prepare_writes_named_columns_and_rerun_overwrites_both_outputs(
    spark, tmp_path
):
    output_path = str(tmp_path / "new" / "prepared")
    for run, rows in enumerate([WORKED_EXAMPLE[2:], WORKED_EXAMPLE]):
        write_csv(transactions(spark, rows).drop("target"), str(tmp_path / f"raw{run}"))
        result_df = prepare(spark, str(tmp_path / f"raw{run}"), output_path)
    saved_df, preprocessor = read_prepared(spark, output_path)
    assert preprocessor.numeric_features[0].mean == pytest.approx(160.714286)
    with next(
        Path(resolve_published_path(spark, output_path)).glob("training_table/*.csv")
    ).open() as file:
        assert next(csv.reader(file)) == [*preprocessor.feature_names, LABEL_COLUMN]
    expected = [
        (*row["features"], float(row[LABEL_COLUMN])) for row in result_df.collect()
    ]
    assert_same_rows(saved_df, expected)


def test_training_table_matches_design_matrix_and_labels(spark, tiny_tables):
    training_df = preprocessing.prepare_training_table(spark, tiny_tables)
    assert_matches_sql(
        training_df.drop(LABEL_COLUMN), preprocessing.DESIGN_MATRIX_SQL, tiny_tables
    )
    labelled_df = labels.label_transactions(spark, tiny_tables)
    assert_same_rows(
        training_df.drop("features"),
        labelled_df.select(*TRANSACTION_KEYS, LABEL_COLUMN),
    )


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit):
        main([job, "--help"])
    assert "_path" in capsys.readouterr().out


def test_jobs_fail_fast_with_descriptive_errors(spark, tiny_tables, tmp_path):
    data_path = get_table_path(tiny_tables, "new_txns")
    models_path = get_table_path(tiny_tables, "saved_models")
    missing_name = "absent"
    output_path = str(tmp_path / "output")
    with pytest.raises(ValueError, match="lacks required columns: transaction_id"):
        prepare(spark, data_path, output_path)
    with pytest.raises(FileNotFoundError, match=missing_name):
        main(["train", str(tmp_path / missing_name), output_path])
    with pytest.raises(ValueError, match=LABEL_COLUMN):
        main(["train", data_path, output_path])
    with pytest.raises(FileNotFoundError, match="no saved models"):
        score(spark, data_path, str(tmp_path / missing_name), output_path)
    with pytest.raises(FileNotFoundError, match="no saved preprocessor"):
        score(
            spark,
            data_path,
            models_path,
            output_path,
            preprocessor_path=str(tmp_path / missing_name),
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("job", ["prepare", "score", "profile"])
def test_malformed_csv_raises_error_with_file_name(
    spark, tiny_tables, tmp_path, configure, job, multi_line
):
    configure({MULTI_LINE_SETTING: multi_line})
    output_path = str(tmp_path / "output")
    job_args = {
        "prepare": [output_path],
        "score": [get_table_path(tiny_tables, "saved_models"), output_path],
        "profile": ["age", output_path],
    }
    # Synthetic malformed records: an unclosed quote in the last field, and an unquoted comma.
    for name, bad_suffix in (
        ("open", 'graduate,"single'),
        ("extra", "graduate, honours,single"),
    ):
        lines = [
            f"{n},{n},9.5,2024-01-0{n} 10:30,30,1e4,man,{bad_suffix if n == 3 else 'graduate,single'}"
            for n in range(1, 9)
        ]
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([",".join(HISTORY_SCHEMA.names), *lines])
        )
        with pytest.raises(
            Exception, match=rf"{name}\.csv has .*(broken quoting|more fields)"
        ):
            JOBS[job](spark, str(tmp_path / f"{name}.csv"), *job_args[job])
    assert not Path(output_path).exists()


def test_jobs_accept_timestamps_without_seconds_and_unescaped_quotes(
    spark, tiny_tables, tmp_path
):
    lines = [
        f'{n},{n},{n}.5,2024-01-0{n} 10:30,30,1e4,man,5" course,single'
        for n in range(1, 9)
    ]
    data_path = tmp_path / "data.csv"
    data_path.write_text("\n".join([",".join(HISTORY_SCHEMA.names), *lines]))
    assert (
        prepare(spark, str(data_path), str(tmp_path / "prepared"))
        .where("minute(transaction_date) = 30")
        .count()
        == 8
    )
    scored_df = score(
        spark,
        str(data_path),
        get_table_path(tiny_tables, "saved_models"),
        str(tmp_path / "scores"),
    )
    assert scored_df.where("probability >= 0 AND length(education) = 9").count() == 8
    assert (
        JOBS["profile"](
            spark, str(data_path), "age", str(tmp_path / "profile")
        ).first()["row_count"]
        == 8
    )


def test_replayed_requests_match_batch_scores(spark, tiny_tables, tmp_path):
    data_path = get_table_path(tiny_tables, "new_txns")
    models_path = get_table_path(tiny_tables, "saved_models")
    batch_scores_df = scoring.score_new_transactions(spark, tiny_tables)
    encode_requests(spark, data_path, models_path, str(tmp_path / "requests"))
    version = batch_scores_df.first()["model_version"]
    responses_df = replay(
        spark,
        str(tmp_path / "requests"),
        models_path,
        str(tmp_path / "answers"),
        version,
    )
    assert_same_rows(
        responses_df.select("request_id", "probability"),
        batch_scores_df.select("row_id", "probability"),
    )
    for row in serving.encode_score_requests(spark, tiny_tables).collect():
        assert json.loads(row["request_body"]) == {"features": row["features"]}


def test_requests_are_written_once_per_input_and_model_version(
    spark, tiny_tables, tmp_path
):
    paths = (
        get_table_path(tiny_tables, "new_txns"),
        get_table_path(tiny_tables, "saved_models"),
        str(tmp_path / "requests"),
    )
    requests_per_row = []
    for version in (1, 1, 2):
        encode_requests(spark, *paths, version)
        requests_per_row.append(
            spark.read.parquet(paths[2]).count() / spark.read.parquet(paths[0]).count()
        )
    assert requests_per_row == [1, 1, 2]


def test_merge_accepts_backfilled_load_and_rejects_rows_added_to_merged_load(
    spark, tiny_tables, tmp_path
):
    history_path = str(tmp_path / "history")
    table_path = str(tmp_path / "table")
    transactions_df = load_table(spark, tiny_tables, "customer_txns")
    for predicate in ("month(loaded_at) != 3", "month(loaded_at) = 3"):
        transactions_df.where(predicate).write.mode("append").parquet(history_path)
        state_df = merge_customers(spark, history_path, table_path, loads=1)
    assert_matches_sql(
        state_df.select("customer_id", "recency", "frequency", "monetary"),
        customers.CUSTOMER_RFM_SQL,
        tiny_tables,
    )
    transactions_df.limit(1).write.mode("append").parquet(history_path)
    with pytest.raises(ValueError, match="belong to no load"):
        merge_customers(spark, history_path, table_path)


def test_merge_resumes_after_failure_and_processes_new_loads(
    spark, tiny_tables, tmp_path, stop_before_commit
):
    history_path = str(tmp_path / "history")
    table_path = str(tmp_path / "table")
    transactions_df = load_table(spark, tiny_tables, "customer_txns")
    transactions_df.where("year(loaded_at) = 2024").write.parquet(history_path)
    stop_before_commit("000002-")
    with pytest.raises(InterruptedError):
        merge_customers(spark, history_path, table_path)
    merge_customers(spark, history_path, table_path, loads=1)
    transactions_df.where("year(loaded_at) > 2024").write.mode("append").parquet(
        history_path
    )
    merge_customers(spark, history_path, table_path)

    state_df = merge_customers(spark, history_path, table_path)
    assert len(CommitLog(spark, table_path).commits()) == 5
    columns = customers.merge_customer_state(spark, tiny_tables).columns
    assert_matches_sql(
        state_df.select(*columns), customers.CUSTOMER_STATE_SQL, tiny_tables
    )


def test_upsert_resumes_after_failure_and_handles_out_of_order_batches(
    spark, tiny_tables, tmp_path, stop_before_commit
):
    paths = (
        str(tmp_path / "deliveries"),
        get_table_path(tiny_tables, "saved_models"),
        str(tmp_path / "table"),
    )
    transactions_df = load_table(spark, tiny_tables, "new_txns")
    transactions_df.where("batch_id % 2 = 0").write.parquet(paths[0])
    stop_before_commit("000003-")
    with pytest.raises(InterruptedError):
        upsert_scores(spark, *paths)
    transactions_df.where("batch_id % 2 = 1").write.mode("append").parquet(paths[0])
    upsert_scores(spark, *paths)

    assert_matches_sql(
        upsert_scores(spark, *paths), scoring.LATEST_SCORES_SQL, tiny_tables
    )
    assert (
        len(CommitLog(spark, paths[2]).commits())
        == transactions_df.select("batch_id").distinct().count()
    )


def test_backfill_overwrites_only_the_requested_month(spark, tmp_path):
    history_path = str(tmp_path / "history")
    output_path = str(tmp_path / "snapshots")
    rows = [
        (1, 1, 10.0, ts("2024-01-05")),
        (2, 2, 20.0, ts("2024-02-29 23:59")),
        (2, 3, 30.0, ts("2024-04-01")),
    ]
    transactions(spark, rows).write.parquet(history_path)
    backfill_snapshots(spark, history_path, output_path)
    transactions(spark, [(1, 4, 5.0, ts("2024-01-06"))]).write.mode("append").parquet(
        history_path
    )

    snapshots_df = backfill_snapshots(
        spark, history_path, output_path, [dt.date(2024, 2, 1)]
    )
    expected = [(1, 1, 1, 10.0), (2, 55, 2, 15.0), (4, 88, 1, 10.0)]
    customer_df = snapshots_df.where("customer_id = 1").selectExpr(
        "month(month_start)", "recency", "frequency", "monetary"
    )
    assert_same_rows(customer_df, expected)
