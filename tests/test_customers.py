"""Test customer features, RFM values, segmentation and the proxy label."""

from __future__ import annotations

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import INF, NAN, WORKED_EXAMPLE, ts, collect_by_key, transactions
from txnscore.operators.customers import (
    RFM,
    normalize_ledger_columns,
    merge_summaries,
    rfm_table,
    summarize_customers,
)
from txnscore.operators.features import with_features
from txnscore.queries import labels
from txnscore.queries.customers import CUSTOMER_RFM_SQL
from txnscore.schemas import (
    CALENDAR_FEATURES,
    CATEGORICAL_FEATURES,
    CUSTOMER_FEATURES,
    LABEL_COLUMN,
)
from txnscore.sources.tables import load_table

EDGE_CASE_ROWS = [
    (1, 7, NAN, ts("2024-03-01 12:00")),
    (1, 7, None, None),
    (1, None, INF, None),
    (2, 8, -5.0, None),
    (None, 9, 40.0, ts("2024-03-11 11:30")),
    (None, 10, 60.0, None),
]


def test_features_match_worked_example(spark):
    features_by_txn = collect_by_key(
        with_features(transactions(spark, WORKED_EXAMPLE)), "transaction_id"
    )
    assert [features_by_txn[101][name] for name in CALENDAR_FEATURES] == [
        10,
        15,
        1,
        2023,
    ]
    assert [features_by_txn[101][name] for name in CUSTOMER_FEATURES] == pytest.approx(
        [300, 150, 2, 70.710678]
    )
    assert [features_by_txn[107][name] for name in CUSTOMER_FEATURES] == [
        300,
        300,
        1,
        0,
    ]


def test_features_handle_missing_amounts_and_null_customer_ids(spark):
    features_df = with_features(transactions(spark, EDGE_CASE_ROWS)).select(
        "customer_id", *CUSTOMER_FEATURES
    )
    expected = (
        [(1, 0.0, None, 0, 0.0)] * 3
        + [(2, -5.0, -5.0, 1, 0.0)]
        + [(None, None, None, None, 0.0)] * 2
    )
    assert_same_rows(features_df, expected)


def test_equal_amounts_have_exactly_zero_stddev(spark):
    txns_df = transactions(
        spark, [(1, txn_id, 0.1) for txn_id in range(77)]
    ).repartition(7)
    assert {
        (row[CUSTOMER_FEATURES[1]], row[-1]) for row in with_features(txns_df).collect()
    } == {(0.1, 0.0)}


def test_rfm_with_midnight_timestamps(spark):
    purchases = [
        (1, 1, 100),
        (1, 5, 200),
        (2, 2, 50),
        (3, 10, 300),
        (3, 12, 150),
        (3, 15, 50),
    ]
    rows = [
        (customer_id, day, float(amount), ts(f"2023-01-{day:02}"))
        for customer_id, day, amount in purchases
    ]
    assert_same_rows(
        rfm_table(transactions(spark, rows)),
        [(1, 11, 2, 300.0), (2, 14, 1, 50.0), (3, 1, 3, 500.0)],
    )


def test_recency_counts_full_days_relative_to_global_max_timestamp(spark):
    assert_same_rows(
        rfm_table(transactions(spark, EDGE_CASE_ROWS)),
        [(1, 10, 2, 0.0), (2, None, 1, -5.0)],
    )


def test_merging_summaries_is_numerically_stable_for_large_amounts(spark):
    txns_df = transactions(
        spark,
        [(1, txn_id, 1e9 + txn_id % 3) for txn_id in range(30)] + EDGE_CASE_ROWS[3:],
    )
    early_df, late_df = (
        summarize_customers(txns_df.where(predicate))
        for predicate in ("transaction_id < 10", "transaction_id >= 10")
    )
    merged = collect_by_key(merge_summaries(early_df.union(late_df)), "customer_id")
    expected_df = summarize_customers(txns_df)
    for row in expected_df.collect():
        assert merged[row["customer_id"]][2:] == pytest.approx(row[2:], rel=1e-6)


def test_ledger_normalization_rejects_missing_columns(spark):
    with pytest.raises(ValueError, match="buyer, placed"):
        normalize_ledger_columns(
            transactions(spark, []), "buyer", "transaction_id", "placed", "income"
        )


@pytest.mark.parametrize(
    "query", [labels.proxy_risk_label, labels.label_order_customers]
)
@pytest.mark.parametrize("folder", ["tiny_tables", "small_tables"])
def test_labels_match_lowest_cost_kmeans_segmentation(spark, request, folder, query):
    customers_pdf = query(spark, request.getfixturevalue(folder)).toPandas()
    assert (customers_pdf["recency"].isna() == customers_pdf[LABEL_COLUMN].isna()).all()
    customers_pdf = customers_pdf.dropna()
    values = customers_pdf[list(RFM)].to_numpy(float)
    points = (values - values.mean(axis=0)) / values.std(axis=0)
    lowest_cost, segments = brute_force.kmeans(points)
    clusters = [points[customers_pdf["segment"] == segment] for segment in range(3)]
    assert (
        sum(np.square(cluster - cluster.mean(axis=0)).sum() for cluster in clusters)
        <= 1.001 * lowest_cost
    )
    assert np.mean(customers_pdf[LABEL_COLUMN] == (segments == 0)) >= 0.99


def test_label_reports_match_labelled_transaction_counts(
    spark, tiny_tables, as_if_large
):
    rfm_df = labels.proxy_risk_label(spark, tiny_tables).drop("segment", LABEL_COLUMN)
    assert_matches_sql(rfm_df, CUSTOMER_RFM_SQL, tiny_tables)
    txns_pdf = labels.label_transactions(spark, tiny_tables).toPandas()
    assert len(txns_pdf) == load_table(spark, tiny_tables, "customer_txns").count()
    txns_pdf = txns_pdf.dropna(subset=[LABEL_COLUMN])

    expected = []
    for name in CATEGORICAL_FEATURES:
        for category, group in txns_pdf.groupby(name):
            high_risk_pdf = group[group[LABEL_COLUMN] == 1]
            num_customers = group["customer_id"].nunique()
            num_flagged = high_risk_pdf["customer_id"].nunique()
            expected.append(
                (
                    name,
                    category,
                    len(group),
                    num_customers,
                    len(high_risk_pdf),
                    num_flagged,
                    num_flagged / num_customers,
                )
            )
    assert_same_rows(labels.risk_share_by_group(spark, tiny_tables), expected)

    labels_by_target = (
        txns_pdf.groupby("customer_id")[["target", LABEL_COLUMN]]
        .max()
        .groupby("target")[LABEL_COLUMN]
    )
    expected = [
        (int(target), len(group), int(group.sum()), float(group.mean()))
        for target, group in labels_by_target
    ]
    assert_same_rows(labels.proxy_label_vs_target(spark, tiny_tables), expected)
