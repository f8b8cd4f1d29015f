"""Tests that compare reports with hand-computed values on small synthetic tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, floor, lit, pmod, sqrt, when, xxhash64

from tests.comparison import assert_same_rows
from tests.samples import NAN, ts, make_single_column_df, transactions
from txnscore.models.examples import Examples
from txnscore.models.logistic import LogisticModel
from txnscore.models.registry import PRODUCTION, ModelRegistry, SavedModel, load_model
from txnscore.models.scoring import (
    compare_decisions,
    evaluate_by_indicator,
    evaluate_versions,
)
from txnscore.operators.drift import find_unseen_categories, numeric_shift
from txnscore.operators.preprocessor import (
    CategoryFeature,
    NumericFeature,
    Preprocessor,
)
from txnscore.profiling.frequencies import class_balance
from txnscore.profiling.payments import fraud_by_category, refunds_by_group
from txnscore.runtime import create_small_dataframe
from txnscore.schemas import LABEL_COLUMN
from txnscore.sources.tables import load_table
from txnscore.validation.cutoffs import find_best_thresholds, compute_gains_table
from txnscore.validation.explanations import (
    compute_reason_codes,
    compute_weight_of_evidence,
)
from txnscore.validation.stability import compute_population_stability

LN3 = math.log(3)
# Ages 30, 40 and 50 are standardized to -1, 0 and 1, and a missing age is imputed as 50.
# The one-hot columns for man and woman follow the age feature.
PREPROCESSOR = Preprocessor(
    (NumericFeature("age", median=50.0, mean=40.0, scale=10.0),),
    (CategoryFeature("gender", "man", ("man", "woman")),),
)


@pytest.fixture(scope="module")
def people(spark):
    rows = [
        (1, 30, "man"),
        (1, 50, "woman"),
        (2, None, "woman"),
        (3, 30, "woman"),
        (None, 50, "other"),
    ]
    return transactions(
        spark,
        [
            (customer_id, i, 1.0, ts("2024-01-01"), age, None, gender)
            for i, (customer_id, age, gender) in enumerate(rows)
        ],
    )


@pytest.fixture(scope="module")
def payments(spark):
    rows = [
        ("web", 10.0, 1),
        ("web", 0.0, 0),
        ("web", -4.0, 1),
        ("web", NAN, 0),
        ("shop", -1.0, 0),
        (None, 2.0, None),
    ]
    return create_small_dataframe(
        spark, rows, "channel string, amount double, fraud_result int"
    )


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        (0.9, 1),
        (0.8, 1),
        (0.7, 0),
        (0.6, 1),
        (0.4, 0),
        (0.4, 0),
        (0.2, 1),
        (0.1, 0),
        (NAN, 1),
        (0.5, None),
    ]
    return create_small_dataframe(
        spark, rows, f"probability double, {LABEL_COLUMN} int"
    )


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (2.0, 1.0, 0.0, 1),
        (1.0, 1.0, 0.0, 0),
        (-1.0, 1.0, 0.0, 1),
        (-2.0, 0.0, 1.0, 0),
        (-1.0, 0.0, 1.0, 0),
    ]
    return Examples.from_table(
        create_small_dataframe(
            spark,
            rows,
            f"num__x double, cat__g_a double, cat__g_b double, {LABEL_COLUMN} int",
        )
    )


def test_unseen_categories(spark, people):
    history_df = make_single_column_df(
        spark, ["man", "Woman", None], "string", "gender"
    )
    assert_same_rows(
        find_unseen_categories(history_df, people, ["gender"]),
        [("gender", "woman", 3, 3, 0.6), ("gender", "other", 1, 0, 0.2)],
    )


def test_numeric_feature_drift(people):
    assert_same_rows(
        numeric_shift(people, PREPROCESSOR, []),
        [("age", 5, 1, 0.2, math.sqrt(1 - 0.2**2))],
    )


def test_staging_vs_production_decisions(people):
    age_model = SavedModel(1, LogisticModel(0.0, (LN3, 0.0, 0.0)), PREPROCESSOR)
    gender_model = SavedModel(2, LogisticModel(0.0, (0.0, -LN3, 2 * LN3)), PREPROCESSOR)
    expected = [
        (0, 0, 1, 1, 0.25, 0.25, 0.0),
        (0, 1, 1, 1, 0.25, 0.9, 0.65),
        (1, 0, 1, 0, 0.75, 0.5, 0.25),
        (1, 1, 2, 2, 0.75, 0.9, 0.15),
    ]
    assert_same_rows(compare_decisions(people, age_model, gender_model), expected)


def test_reason_codes(people):
    model = SavedModel(1, LogisticModel(-1.5, (1.0, 0.5, 2.0)), PREPROCESSOR)
    probability = 1 / (1 + math.exp(-1.5))
    expected = [
        (txn_id, probability, *reason)
        for txn_id in (1, 2)
        for reason in ((1, "gender", 1.5), (2, "age", 1.0))
    ]
    assert_same_rows(
        compute_reason_codes(people, model, key="transaction_id"), expected
    )


def test_saved_model_metrics(spark, examples, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    for run_id, weight in enumerate((1.0, 0.0)):
        registry.register(
            LogisticModel(0.0, (weight, 0.0, 0.0)), Preprocessor(), run_id
        )
    expected = [
        (1, "logistic", 5, 0.6, 0.5, 0.5, 0.5, 4.5 / 6),
        (2, "logistic", 5, 0.6, 0.0, 0.0, 0.0, 0.5),
    ]
    assert_same_rows(evaluate_versions(examples, registry.table()), expected)


def test_metrics_by_group(examples):
    expected = [
        ("cat__g_a", 3, 1 / 3, 0.5, 0.5, 0.5, 0.5),
        ("cat__g_b", 2, 1.0, 0.0, 0.0, 0.0, None),
    ]
    assert_same_rows(
        evaluate_by_indicator(examples, LogisticModel(0.0, (1.0, 0.0, 0.0))), expected
    )


def test_refund_profile(payments):
    expected = [
        ("web", 2, 1, 10.0, -4.0, 1 / 3, 1, 1),
        ("shop", 0, 1, 0.0, -1.0, 1.0, 0, 0),
        (None, 1, 0, 2.0, 0.0, 0.0, 0, 0),
    ]
    assert_same_rows(refunds_by_group(payments, ["channel"]), expected)


def test_fraud_rates(payments):
    expected = [
        ("channel", "web", 4, 2, 0.5, 1.25),
        ("channel", "shop", 1, 0, 0.0, 0.0),
    ]
    assert_same_rows(fraud_by_category(payments, ["channel"]), expected)


def test_class_balance(payments):
    assert_same_rows(
        class_balance(payments, "fraud_result"), [(0, 3, 0.6), (1, 2, 0.4)]
    )


def test_gains_table(scores):
    expected = [(1, 4, 0.6, 0.75, 0.75, 1.5, 0.75), (2, 4, 0.1, 0.275, 0.25, 0.5, 1.0)]
    assert_same_rows(compute_gains_table(scores, [], bands=2), expected)


def test_best_thresholds(scores):
    assert_same_rows(find_best_thresholds(scores, []), [(0.5, 0.8, 0.75, 0.6)])


def test_rare_flag_and_its_complement_have_equal_information_value(spark):
    df = spark.range(100).selectExpr(
        "double(id < 4) AS flag",
        "double(id >= 4) AS complement",
        "1D AS flat",
        f"int(id < 4) AS {LABEL_COLUMN}",
    )
    unflagged_woe = math.log((96.5 / 97) / (0.5 / 5))
    flagged_woe = math.log((0.5 / 97) / (4.5 / 5))
    information_value = (96.5 / 97 - 0.5 / 5) * (unflagged_woe - flagged_woe)
    expected = [
        ("flag", 1, 0.0, 0.0, 96, 0, unflagged_woe, information_value),
        ("flag", 2, 1.0, 1.0, 4, 4, flagged_woe, information_value),
        ("complement", 1, 0.0, 0.0, 4, 4, flagged_woe, information_value),
        ("complement", 2, 1.0, 1.0, 96, 0, unflagged_woe, information_value),
        ("flat", 1, 1.0, 1.0, 100, 4, 0.0, 0.0),
    ]
    assert_same_rows(compute_weight_of_evidence(Examples.from_table(df)), expected)


def test_population_stability_index_is_high_only_for_drifted_batch(spark, small_tables):
    history_df = load_table(spark, small_tables, "customer_txns")
    model = load_model(
        load_table(spark, small_tables, "saved_models"), stage=PRODUCTION
    )
    # Hash the rows into batches of about 1/25, 3/25, ..., 9/25 of the history. Only batch 1 has its income scaled.
    batches_df = history_df.withColumn(
        "batch_id", floor(sqrt(pmod(xxhash64(*history_df.columns), lit(25))))
    )
    deliveries_df = batches_df.withColumn(
        "income", when(col("batch_id") == 1, 3).otherwise(1) * col("income")
    )
    psi_by_batch = dict(
        compute_population_stability(history_df, deliveries_df, model)
        .select("batch_id", "stability_index")
        .collect()
    )
    assert (
        psi_by_batch.pop(1) > 0.25
        and len(psi_by_batch) == 4
        and max(psi_by_batch.values()) < 0.1
    )
