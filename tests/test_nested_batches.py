"""Tests for customer features over nested batches of several sizes. All transactions are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import explode, lit

from tests.comparison import assert_same_rows
from tests.samples import NAN, ts, transactions
from txnscore.operators.features import with_features, with_nested_batch_features
from txnscore.operators.joins import SLICE_SETTING


@pytest.fixture
def history(spark):
    customer_ids = [1] * 40 + [2, 3, 4, None] * 8
    rows = [
        (
            customer_id,
            txn_id,
            txn_id * 1.5 if txn_id % 7 else NAN,
            ts("2024-03-01 10:00"),
        )
        for txn_id, customer_id in enumerate(customer_ids)
    ]
    return transactions(spark, rows + rows[-5:])


@pytest.mark.parametrize(
    "rows_per_slice", [20, 100], ids=["a busy customer", "no busy customer"]
)
def test_nested_batch_features_match_per_batch_features(
    history, configure, rows_per_slice
):
    configure({SLICE_SETTING: rows_per_slice})
    exploded_df = history.withColumn("series", explode(lit([0, 1, 3])))
    expected_df = with_features(
        exploded_df.selectExpr("*", "transaction_id % shiftleft(1, series) AS b"),
        ["series", "b"],
    )
    actual_df = with_nested_batch_features(history, "transaction_id", [3, 0, 1])
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def test_all_batch_sizes_share_one_shuffle_and_sort(history, capsys):
    with_nested_batch_features(history, "transaction_id", [3, 0, 1]).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1
    assert plan.index("Generate") < plan.index("Exchange")
