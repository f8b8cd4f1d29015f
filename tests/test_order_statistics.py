"""Tests comparing exact quantiles with NumPy on edge-case distributions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.samples import make_single_column_df
from txnscore.operators import order_statistics
from txnscore.operators.order_statistics import RankIndex, as_series

PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]


def make_edge_case_columns(num_rows: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    return {
        "heavy tails": rng.standard_cauchy(num_rows) ** 3,
        "one value in a third of the rows": np.where(
            rng.random(num_rows) < 1 / 3, 0.1, rng.normal(size=num_rows)
        ),
        "crowded.far from zero": 1e12 + rng.random(num_rows),
        "neighbouring doubles": 1 + rng.integers(0, 5, num_rows) * 2.0**-52,
        "signed zeros and subnormals": rng.choice(
            [-0.0, 0.0, 5e-324, -5e-324, 1e-320], num_rows
        ),
    }


@pytest.mark.parametrize("split_ways", [16_384, 8], ids=["two scans", "many scans"])
def test_quantiles_are_exact(spark, monkeypatch, split_ways):
    monkeypatch.setattr(order_statistics, "_SPLIT_WAYS", split_ways)
    columns = make_edge_case_columns(5000)
    df = spark.createDataFrame(pa.table(columns)).repartition(5)
    actual = RankIndex(as_series(df, list(columns))).quantiles(PROBABILITIES)
    for series, values in enumerate(columns.values()):
        np.testing.assert_allclose(
            actual[series], np.quantile(values, PROBABILITIES), rtol=1e-15, atol=0
        )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.one_of(st.none(), st.floats()), max_size=30))
def test_select_returns_every_rank_for_arbitrary_doubles(spark, values):
    expected = sorted(
        value for value in values if value is not None and np.isfinite(value)
    )
    actual = RankIndex(as_series(make_single_column_df(spark, values), ["x"])).select(
        {0: range(len(expected))}
    )
    assert [actual[0, rank] for rank in range(len(expected))] == expected


def test_weighted_quantiles_match_repeated_rows(spark):
    values = [4.0, 1.0, 9.0, 2.5]
    weights = [3, 2, 4, 1]
    df = spark.createDataFrame(pa.table({"x": values, "times": weights}))
    actual = RankIndex(as_series(df, ["x"], weight="times")).quantiles(PROBABILITIES)
    assert actual[0] == pytest.approx(
        np.quantile(np.repeat(values, weights), PROBABILITIES)
    )


def test_integers_preserve_64_bit_precision(spark):
    values = [-(2**63), 2**62, 2**62 + 1, 2**62 + 2, 2**63 - 1]
    df = make_single_column_df(spark, values, "bigint").selectExpr(
        "0 AS series", "x AS value", "1 AS weight"
    )
    assert list(RankIndex(df).select({0: range(5)}).values()) == values


def test_approximate_median_is_within_rank_error(spark):
    values = np.random.default_rng(4).lognormal(size=20_000)
    ((median,),) = (
        RankIndex(as_series(make_single_column_df(spark, values.tolist()), ["x"]))
        .quantiles([0.5], 0.01)
        .values()
    )
    assert abs(np.mean(values < median) - 0.5) <= 0.01
