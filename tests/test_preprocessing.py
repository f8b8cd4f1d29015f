"""Tests for imputation, scaling, encoding and dataset splitting."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier

from tests.comparison import assert_same_rows
from tests.samples import (
    INF,
    NAN,
    WORKED_EXAMPLE,
    collect_by_key,
    make_single_column_df,
    transactions,
)
from txnscore.models.stages import Preprocessing, TransactionFeatures, fit_and_evaluate
from txnscore.operators import preprocessor as preprocessor_module
from txnscore.operators.imputation import fill_with_medians, fill_with_modes
from txnscore.operators.preprocessor import Preprocessor
from txnscore.operators.splits import assign_folds, stratified_split, with_row_id
from txnscore.queries.customers import transaction_features
from txnscore.queries.preprocessing import fit_preprocessor_approx
from txnscore.runtime import create_small_dataframe
from txnscore.schemas import LABEL_COLUMN, NUMERIC_FEATURES


def collect_column(df, column="x"):
    return [row[column] for row in df.collect()]


def test_median_imputation_averages_middle_values_for_even_count(spark):
    imputed_df = fill_with_medians(
        make_single_column_df(spark, [1.0, 2.0, 3.0, 10.0, None, NAN, -INF]), ["x"]
    )
    assert collect_column(imputed_df) == [1, 2, 3, 10, 2.5, 2.5, 2.5]


def test_mode_imputation_breaks_ties_by_sort_order(spark):
    imputed_df = fill_with_modes(
        make_single_column_df(
            spark, ["b", "a", "b", "a", "", None, None, None], "string"
        ),
        ["x"],
    )
    assert collect_column(imputed_df) == ["b", "a", "b", "a", "", "a", "a", "a"]


def test_saved_preprocessor_encodes_new_rows_without_refitting(spark, tmp_path):
    ddl = "`a.b` double, empty double, kind string, blank string"
    training_df = create_small_dataframe(
        spark,
        [(1.0, None, "x", None), (3.0, NAN, "y", None), (None, None, "y", None)],
        ddl,
    )
    fitted = Preprocessor.fit(training_df, ["a.b", "empty"], ["kind", "blank"])
    fitted.save(spark, str(tmp_path / "saved"))
    loaded = Preprocessor.load(spark, str(tmp_path / "saved"))
    assert loaded == fitted and loaded.feature_names == [
        "num__a.b",
        "cat__kind_x",
        "cat__kind_y",
    ]

    new_df = create_small_dataframe(
        spark, [("unseen", 4.0), (None, None)], "kind string, `a.b` double"
    )
    assert_same_rows(
        loaded.transform(new_df).select("features"),
        [([math.sqrt(6), 0.0, 0.0],), ([0.0, 0.0, 1.0],)],
    )
    with pytest.raises(ValueError, match="kind"):
        loaded.transform(new_df.drop("kind"))


def test_similar_categories_get_unique_valid_column_names(spark):
    categories = ["Male", "a.b", "a_b", "a`b", "male", "\uffff", "\U0001f600"]
    df = make_single_column_df(spark, categories, "string")
    encoder = Preprocessor.fit(df, categorical=["x"])
    assert encoder.feature_names == [f"cat__x_{category}" for category in categories]
    encoded_df = encoder.transform(df).select(*encoder.as_columns())
    assert np.array_equal(
        encoded_df.select(*encoder.column_names).collect(), np.eye(len(categories))
    )


def test_high_cardinality_categorical_column_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(preprocessor_module, "MAX_CATEGORIES", 2)
    with pytest.raises(ValueError, match="too many"):
        Preprocessor.fit(
            make_single_column_df(spark, ["a", "b", "c"], "string"), categorical=["x"]
        )


def test_approximate_fit_has_bounded_median_error_and_exact_moments(
    spark, small_tables
):
    features_pdf = transaction_features(spark, small_tables).toPandas()
    stats_by_column = collect_by_key(
        fit_preprocessor_approx(spark, small_tables), "source_column"
    )
    assert set(stats_by_column) == set(NUMERIC_FEATURES)
    for name, row in stats_by_column.items():
        values = features_pdf[name].astype(float)
        assert (row["value_count"], row["missing"]) == (
            values.count(),
            values.isna().sum(),
        )
        assert (
            max((values < row["median"]).sum(), (values > row["median"]).sum())
            <= 0.501 * values.count() + 1
        )
        imputed = values.fillna(row["median"])
        assert (row["mean"], row["scale"]) == pytest.approx(
            (imputed.mean(), imputed.std(ddof=0)), rel=1e-10
        )


def test_stages_work_in_pipeline_with_mllib_classifier(spark, tmp_path):
    df = transactions(spark, WORKED_EXAMPLE)
    tree = DecisionTreeClassifier(labelCol="target")
    pipeline = Pipeline(stages=[TransactionFeatures(), Preprocessing(), tree])
    model, metrics_df = fit_and_evaluate(
        pipeline, df, df, {tree.maxDepth: 2}, label="target"
    )
    assert metrics_df.select("accuracy", "roc_auc").first() == (1.0, 1.0)
    model.save(str(tmp_path / "pipeline"))
    outputs = [
        fitted.transform(df).collect()
        for fitted in (model, PipelineModel.load(str(tmp_path / "pipeline")))
    ]
    assert outputs[0] == outputs[1]


def make_labelled_df(spark, labels):
    rows = [(3 * i - 5, label) for i, label in enumerate(labels)]
    return create_small_dataframe(spark, rows, f"row_id long, {LABEL_COLUMN} int")


@pytest.mark.parametrize(
    ("zeros", "ones", "held_out"),
    [
        (0, 0, {}),
        (1, 0, {0: 1}),
        (14, 1, {0: 3}),
        (12, 3, {0: 2, 1: 1}),
        (79, 22, {0: 16, 1: 5}),
    ],
)
def test_stratified_split_allocates_test_rows_by_largest_remainder(
    spark, zeros, ones, held_out
):
    rows = stratified_split(
        make_labelled_df(spark, [0] * zeros + [1] * ones + [None, 2])
    ).collect()
    assert len(rows) == zeros + ones
    assert (
        Counter(row[LABEL_COLUMN] for row in rows if row["subset"] == "test")
        == held_out
    )


def test_folds_are_contiguous_per_class_and_balanced_overall(spark):
    folds_df = assign_folds(make_labelled_df(spark, [1, 0, 0, 1, 0, None, 1, 1, 0, 0]))
    assert collect_column(folds_df.orderBy("row_id"), "fold") == [
        0,
        0,
        1,
        0,
        1,
        1,
        2,
        2,
        2,
    ]


def test_generated_row_ids_are_unique_for_duplicates_and_independent_of_partitioning(
    spark,
):
    df = make_single_column_df(spark, [1.0, 2.0, 2.0, 2.0, None, 5.0])
    assert len(set(collect_column(with_row_id(df), "row_id"))) == 6
    assert_same_rows(with_row_id(df).drop("row_id"), df)
    assert_same_rows(with_row_id(df), with_row_id(df.repartition(3)))
