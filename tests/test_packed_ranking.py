"""Tests for exact ROC-AUC over an array of scores per row. All scores are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests import brute_force
from tests.samples import NAN, collect_by_key
from txnscore.operators.metrics import roc_auc_by_position
from txnscore.runtime import create_small_dataframe
from txnscore.schemas import LABEL_COLUMN


def test_auc_is_exact_across_slices_with_ties_and_invalid_scores(spark, as_if_large):
    rng = np.random.default_rng(3)
    base_scores = rng.random(400)
    labels = rng.integers(2, size=400)
    edge_case_scores = np.where(
        base_scores < 0.3,
        rng.choice([NAN, -0.0, 0.0, 1.0, 2.0, -1.0], 400),
        base_scores,
    )
    scores = np.column_stack(
        [base_scores, base_scores.round(1), np.full(400, 0.5), edge_case_scores]
    )
    scores_df = create_small_dataframe(
        spark,
        zip(labels.tolist(), scores.tolist()),
        f"{LABEL_COLUMN} int, scores array<double>",
    )
    auc_df = roc_auc_by_position(
        scores_df.repartition(3), lambda df: df.withColumn("trial", lit(0)), 1, 4
    )
    actual = collect_by_key(auc_df, "position")
    for position, position_scores in enumerate(scores.T):
        is_valid = (position_scores >= 0) & (position_scores <= 1)
        assert actual[position]["roc_auc"] == pytest.approx(
            brute_force.roc_auc(labels[is_valid], position_scores[is_valid]), abs=1e-12
        )
