"""Tests that fits optimized to reduce scans of large tables match baseline fits. All rows are synthetic."""

from __future__ import annotations

from dataclasses import astuple

import pytest
from pyspark.sql.functions import col

from tests.samples import INF, NAN
from txnscore.models import newton
from txnscore.models.examples import Examples
from txnscore.models.logistic import LogisticSettings
from txnscore.operators.preprocessor import Preprocessor
from txnscore.runtime import create_small_dataframe
from txnscore.schemas import LABEL_COLUMN


def test_fit_each_matches_fitting_each_subset_separately(spark):
    rows = [
        (0, 1.0, "a"),
        (0, 1.0, None),
        (0, 7.0, "b"),
        (0, NAN, "b"),
        (1, 1.0, "c"),
        (1, 90.0, "c"),
        (1, INF, "a"),
    ]
    df = create_small_dataframe(
        spark, [*rows, (None, None, "d")], "fold int, x double, g string"
    )
    fold_filters = [col("fold") == fold for fold in (0, 1)]
    for fold_filter, actual in zip(
        fold_filters, Preprocessor.fit_each(df, fold_filters, ["x"], ["g"]), strict=True
    ):
        expected = Preprocessor.fit(df.where(fold_filter), ["x"], ["g"])
        assert actual.category_features == expected.category_features
        assert astuple(actual.numeric_features[0]) == pytest.approx(
            astuple(expected.numeric_features[0]), abs=1e-12
        )
        unrolled_df, looped_df = (
            actual.transform(df, unrolled=unrolled).select("features")
            for unrolled in (True, False)
        )
        assert unrolled_df.collect() == looped_df.collect()


def test_warm_start_reduces_full_scans_and_converges_to_same_optimum(
    spark, monkeypatch
):
    label_expr = f"int(sin(id) + cos(7 * id) / 4 > 0.3) AS {LABEL_COLUMN}"
    df = spark.range(0, 8000, 1, 2).selectExpr("sin(id) AS x", label_expr)
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = df.mapInArrow(
        lambda batches: (rows_read.add(len(b)) or b for b in batches), df.schema
    )
    baseline_model = LogisticSettings().fit(Examples.from_table(instrumented_df))
    baseline_rows_read = rows_read.value
    monkeypatch.setattr(newton, "_LARGE_TABLE", 5000)
    monkeypatch.setattr(newton, "_HEAD_START_ROWS", 4000)
    warm_start_model = LogisticSettings().fit(Examples.from_table(instrumented_df))
    assert rows_read.value - baseline_rows_read < baseline_rows_read
    assert (warm_start_model.intercept, *warm_start_model.weights) == pytest.approx(
        (baseline_model.intercept, *baseline_model.weights), abs=1e-4
    )
