"""Tests for classification metrics, exact and bounded ROC-AUC, and champion model selection."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.comparison import assert_same_rows
from tests.samples import NAN, collect_by_key
from txnscore.operators import metrics
from txnscore.operators.metrics import (
    bounded_roc_auc,
    evaluate,
    roc_points,
    threshold_metrics,
)
from txnscore.queries.evaluation import roc_auc, roc_auc_approx
from txnscore.runtime import create_small_dataframe

MODEL_KEY_COLUMNS = ["run_id", "model_family"]
TIED_SCORES = [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)]


def make_scores_df(spark, predictions_by_model):
    rows = [
        (*model_key, *prediction)
        for model_key, predictions in predictions_by_model.items()
        for prediction in predictions
    ]
    return create_small_dataframe(
        spark,
        rows,
        "run_id long, model_family string, is_high_risk int, probability double",
    )


def test_ties_get_half_credit_and_invalid_rows_are_ignored(spark):
    scores_df = make_scores_df(
        spark,
        {
            (1, "forest"): [
                *TIED_SCORES,
                (None, 0.3),
                (2, 0.3),
                (1, None),
                (1, NAN),
                (0, 1.5),
            ]
        },
    )
    (row,) = evaluate(scores_df, MODEL_KEY_COLUMNS).collect()
    assert (row["roc_auc"], row["tp"], row["fp"], row["fn"], row["tn"]) == (
        0.875,
        1,
        0,
        1,
        2,
    )
    assert_same_rows(
        roc_points(scores_df, MODEL_KEY_COLUMNS).drop(*MODEL_KEY_COLUMNS),
        [
            (0.9, 1, 0, 0.5, 0.0, 1.0),
            (0.5, 2, 1, 1.0, 0.5, 2 / 3),
            (0.1, 2, 2, 1.0, 1.0, 0.5),
        ],
    )


def test_metrics_are_zero_when_denominator_is_zero(spark):
    (row,) = threshold_metrics(
        make_scores_df(spark, {(1, "forest"): [(0, 0.5), (0, 0.2)]}), MODEL_KEY_COLUMNS
    ).collect()
    assert (row["accuracy"], row["precision"], row["recall"], row["f1_score"]) == (
        1,
        0,
        0,
        0,
    )


def test_pair_counts_beyond_64_bits_do_not_overflow(spark, monkeypatch):
    original_cases = metrics._cases

    def scale_case_counts(*args):
        return original_cases(*args).withColumns(
            {name: col(name) * 10**12 for name in ("positives", "negatives")}
        )

    monkeypatch.setattr(metrics, "_cases", scale_case_counts)
    assert evaluate(
        make_scores_df(spark, {(1, "forest"): TIED_SCORES}), MODEL_KEY_COLUMNS
    ).first()["roc_auc"] == pytest.approx(0.875, rel=1e-15)


def test_auc_bounds_hold_for_tightly_clustered_scores(spark, as_if_large):
    rng = np.random.default_rng(6)
    labels = rng.integers(0, 2, 1500)
    base_scores = brute_force.sigmoid(rng.normal(labels, 1.0))
    distributions = {
        "plain": base_scores,
        "near zero": base_scores * 1e-200,
        "near one": 1 - (1 - base_scores) * 1e-12,
        "near a half": 0.5 + base_scores * 1e-9,
        "votes": np.rint(base_scores * 2) / 2,
    }
    scores_df = make_scores_df(
        spark,
        {
            (1, name): zip(labels.tolist(), scores.tolist())
            for name, scores in distributions.items()
        },
    )
    exact, bounded = (
        collect_by_key(metric_fn(scores_df, MODEL_KEY_COLUMNS), "model_family")
        for metric_fn in (evaluate, bounded_roc_auc)
    )
    for name, scores in distributions.items():
        row = bounded[name]
        assert exact[name]["roc_auc"] == pytest.approx(
            brute_force.roc_auc(labels, scores), abs=1e-15
        )
        assert (
            row["auc_low"]
            <= exact[name]["roc_auc"]
            <= row["auc_high"]
            <= row["auc_low"] + 0.002
        )
        assert row["auc_low"] <= row["roc_auc"] <= row["auc_high"]


def test_auc_bounds_contain_exact_auc_for_logged_runs(spark, small_tables):
    bounded = collect_by_key(roc_auc_approx(spark, small_tables), *MODEL_KEY_COLUMNS)
    for model_key, exact in collect_by_key(
        roc_auc(spark, small_tables), *MODEL_KEY_COLUMNS
    ).items():
        row = bounded.pop(model_key)
        assert row[:4] == exact[:4]
        if exact["roc_auc"] is None:
            assert row[4:] == (None, None, None)
        else:
            assert (
                row["auc_low"]
                <= exact["roc_auc"]
                <= row["auc_high"]
                <= row["auc_low"] + 0.002
            )
    assert not bounded
