"""Tests for the physical plan properties that let queries scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from txnscore.models.examples import Examples
from txnscore.models.registry import PRODUCTION, load_model
from txnscore.operators.customers import materialize_rfm_summaries
from txnscore.operators.order_statistics import as_series
from txnscore.operators.splits import with_row_id
from txnscore.plans.incremental import score_latest_transactions
from txnscore.plans.ingest import read_lines
from txnscore.queries import (
    customers,
    evaluation,
    preprocessing,
    profiling,
    scoring,
    serving,
)
from txnscore.sources.tables import load_table


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def count_keyed_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (?:hash|range)partitioning", plan))


def test_rfm_prunes_columns_and_shuffles_only_partial_aggregates(
    spark, tiny_tables, plan_of
):
    plan = plan_of(customers.customer_rfm(spark, tiny_tables))
    assert (
        count_keyed_shuffles(plan) == 1 and "partial_max" in plan and "Join" not in plan
    )
    assert "gender" not in plan and "var_pop" not in plan


def test_features_use_broadcast_join_instead_of_window(spark, tiny_tables, plan_of):
    plan = plan_of(customers.transaction_features(spark, tiny_tables))
    assert (
        "BroadcastHashJoin" in plan
        and "Window" not in plan
        and count_keyed_shuffles(plan) == 0
    )


def test_large_customer_table_uses_salted_join_key(
    spark, tiny_tables, plan_of, as_if_large
):
    assert re.search(
        r"SortMergeJoin \[.*_salt",
        plan_of(customers.transaction_features(spark, tiny_tables)),
    )


@pytest.mark.parametrize(
    "query",
    [
        preprocessing.impute_median,
        preprocessing.one_hot_encode,
        profiling.profile_outliers,
        serving.decode_requests,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, tiny_tables, plan_of, query
):
    plan = plan_of(query(spark, tiny_tables))
    assert (
        count_keyed_shuffles(plan) == 0
        and "Python" not in plan
        and "SinglePartition" not in plan
    )


@pytest.mark.parametrize("query", [evaluation.roc_auc, evaluation.roc_curve])
def test_score_windows_are_partitioned_by_slice(spark, tiny_tables, plan_of, query):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specified", plan_of(query(spark, tiny_tables))
    )
    score_windows = [window for window in windows if "probability" in window]
    assert score_windows and all("_slice" in window for window in score_windows)


@pytest.mark.parametrize("query", [evaluation.roc_auc, evaluation.roc_curve])
def test_score_counts_are_shuffled_once(spark, tiny_tables, plan_of, query):
    plan = plan_of(query(spark, tiny_tables))
    assert (
        "rangepartitioning" not in plan
        and len(re.findall(r"Exchange hashpartitioning\(.*_slice", plan)) == 1
    )


def test_rfm_summaries_scan_history_once(spark, tiny_tables):
    history_df = load_table(spark, tiny_tables, "customer_txns")
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = history_df.mapInArrow(
        lambda batches: (rows_read.add(len(b)) or b for b in batches), history_df.schema
    )
    assert (
        materialize_rfm_summaries(instrumented_df).where("recency >= 1").count()
        and rows_read.value == history_df.count()
    )


def test_quantile_rescan_prunes_unused_columns(spark, tiny_tables, plan_of):
    plan = plan_of(
        as_series(
            load_table(spark, tiny_tables, "customer_txns"), ["age", "income"], only={1}
        )
    )
    assert "ReadSchema: struct<income:double>" in plan


def test_row_ids_for_unique_rows_require_no_shuffle(spark, plan_of):
    assert "Exchange" not in plan_of(with_row_id(spark.range(100)))


def test_csv_lines_are_numbered_without_materialization(spark, tmp_path, plan_of):
    (tmp_path / "a.csv").write_text("x\n1\n")
    plan = plan_of(read_lines(spark, str(tmp_path)))
    assert "FileScan text" in plan and count_keyed_shuffles(plan) == 0


def test_model_is_evaluated_once_per_row(spark, tiny_tables, plan_of, monkeypatch):
    # Disable checkpointing of the score counts so the plan includes the scoring step.
    monkeypatch.setattr("txnscore.operators.ranking.materialize", lambda df: df)
    assert (
        plan_of(scoring.score_with_forest(spark, tiny_tables)).count("ArrowEvalPython")
        == 1
    )
    assert plan_of(scoring.metrics_by_group(spark, tiny_tables)).count("EXP(") == 1


def test_examples_are_validated_per_vector_instead_of_per_column(spark, plan_of):
    df = spark.range(9).selectExpr(
        "int(id % 2) AS is_high_risk", *(f"sqrt(id + {n}) AS x{n}" for n in range(8))
    )
    assert plan_of(Examples.from_table(df).rows).count("SQRT") == 8


def test_upsert_pushes_down_batch_id_filter(spark, tiny_tables, plan_of):
    model = load_model(load_table(spark, tiny_tables, "saved_models"), stage=PRODUCTION)
    batch_df = score_latest_transactions(
        load_table(spark, tiny_tables, "new_txns"), model
    ).where(col("batch_id") == 7)
    assert "EqualTo(batch_id,7)" in plan_of(batch_df)
