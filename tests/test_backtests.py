"""Tests for backtesting, permutation importance and the scorecard, using synthetic data with known patterns."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.samples import NAN, ts, collect_by_key, transactions
from txnscore.models.examples import Examples
from txnscore.models.logistic import LogisticModel
from txnscore.models.registry import SavedModel
from txnscore.models.scorecard import Scorecard
from txnscore.operators.preprocessor import Preprocessor
from txnscore.runtime import create_small_dataframe
from txnscore.schemas import LABEL_COLUMN
from txnscore.validation.importance import compute_permutation_importance


def make_history_rows(num_customers: int, year: int, churned_group: int):
    """Yield 12 similar transactions per customer. Only the last date signals churn; income is unique per customer."""
    rng = np.random.default_rng(year)
    incomes = np.random.default_rng(0).permutation(num_customers).tolist()
    for customer_id in range(num_customers):
        last_date = (
            f"{year}-02-01"
            if customer_id % 3 == churned_group
            else f"{year}-12-{1 + customer_id % 2 * 20:02}"
        )
        for i, txn_date in enumerate(
            [*(f"{year}-01-{rng.integers(1, 29):02}" for _ in range(11)), last_date]
        ):
            yield customer_id, 100 * customer_id + i, 10.0, ts(txn_date), incomes[
                customer_id
            ], 1000.0 * incomes[customer_id], "man", "school", "single"


def test_permutation_importance_matches_expected_auc_drop_on_sorted_rows(spark):
    rng = np.random.default_rng(13)
    x = np.sort(rng.normal(size=1500))
    group = rng.integers(2, size=1500)
    labels = (x + group + rng.normal(size=1500) > 0.5).astype(int)
    examples_pdf = pd.DataFrame(
        {
            "num__x": x,
            "num__unused": x,
            "cat__a_b_no": 1.0 - group,
            "cat__a_b_yes": 1.0 * group,
            LABEL_COLUMN: labels,
        }
    )
    examples = Examples.from_table(spark.createDataFrame(examples_pdf))
    model = SavedModel(7, LogisticModel(0.0, (1.0, 0.0, 4.5, 5.5)), Preprocessor())
    importances = collect_by_key(
        compute_permutation_importance(examples, [model], categorical=["a", "a_b"]),
        "column_name",
    )

    baseline_auc = brute_force.roc_auc(labels, x + group)
    permuted_scorers = {
        "x": lambda: rng.permutation(x) + group,
        "a_b": lambda: x + rng.permutation(group),
    }
    assert set(importances) == {"x", "unused", "a_b"} and importances["unused"][
        3:
    ] == pytest.approx((baseline_auc, 0), abs=1e-9)
    for name, score_permuted in permuted_scorers.items():
        expected = baseline_auc - np.mean(
            [brute_force.roc_auc(labels, score_permuted()) for _ in range(30)]
        )
        assert importances[name]["importance"] == pytest.approx(expected, abs=0.02)
    with pytest.raises(ValueError, match="both classes"):
        compute_permutation_importance(
            examples.with_rows(examples.rows.where(f"{LABEL_COLUMN} = 1")), [model]
        )


def test_scorecard_matches_hand_computed_values(spark, tmp_path):
    rows = [
        (1.0, "a", 1),
        (2.0, "a", 1),
        *[(5.0, "A", 0)] * 6,
        (NAN, "a", 0),
        (0.0, "b", None),
    ]
    train_df = create_small_dataframe(
        spark, rows, f"x double, g string, {LABEL_COLUMN} int"
    )
    Scorecard.fit(train_df, ["x"], ["g"], quantiles=2).save(
        spark, str(tmp_path / "card")
    )
    scorecard = Scorecard.load(spark, str(tmp_path / "card"))
    assert [
        (b.kind, b.above, b.up_to, b.text, b.class_0_rows, b.class_1_rows)
        for b in scorecard.bands
    ] == [
        ("missing", None, None, None, 1, 0),
        ("range", None, 2.0, None, 0, 2),
        ("range", 2.0, None, None, 6, 0),
        ("missing", None, None, None, 0, 0),
        ("text", None, None, "A", 6, 0),
        ("text", None, None, "a", 1, 2),
    ]
    assert [b.evidence for b in scorecard.bands] == pytest.approx(
        np.log([6 / 7, 2 / 35, 26 / 7, 1, 26 / 7, 6 / 35])
    )
    scored_row = scorecard.score(
        create_small_dataframe(spark, [(2.0, "unseen")], "x double, g string")
    ).first()
    assert scored_row["probability"] == pytest.approx(
        brute_force.sigmoid(scorecard.intercept + scorecard.bands[1].log_odds)
    )
