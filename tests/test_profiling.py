"""Tests for exact and approximate profiling, including constant, empty and unusually named columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.samples import INF, NAN, collect_by_key, make_single_column_df
from txnscore.plans.report import profile
from txnscore.profiling.completeness import (
    missing_indicators,
    missing_patterns,
    overview,
    preview,
)
from txnscore.profiling.correlation import correlation_matrix
from txnscore.profiling.density import kernel_density
from txnscore.profiling.distributions import NumericProfile, approximate_summary
from txnscore.profiling.frequencies import frequent_values
from txnscore.queries import profiling
from txnscore.runtime import create_small_dataframe
from txnscore.sources.commits import resolve_published_path
from txnscore.sources.tables import load_table


@pytest.fixture
def table(spark):
    rows = [
        (1.0, 7, None, "a"),
        (2.0, 7, None, ""),
        (3.0, 7, NAN, "a"),
        (10.0, 7, INF, None),
        (None, 7, None, "NA"),
    ]
    return create_small_dataframe(
        spark, rows, "`a.b` double, series int, value double, `column name` string"
    )


def test_quartiles_whiskers_and_outliers(table):
    numeric_profile = NumericProfile(table)
    assert_same_rows(
        numeric_profile.summary(),
        [
            (
                "a.b",
                4,
                4.0,
                float(np.std([1, 2, 3, 10], ddof=1)),
                1.0,
                1.75,
                2.5,
                4.75,
                10.0,
            ),
            ("series", 5, 7.0, 0.0, *[7.0] * 5),
            ("value", 0, *[None] * 7),
        ],
    )
    expected_box_stats = [
        ("a.b", 1.75, 2.5, 4.75, 1.0, 4.75, 0, 1),
        ("series", *[7.0] * 5, 0, 0),
    ]
    assert_same_rows(numeric_profile.box_statistics(), expected_box_stats)
    assert_same_rows(
        numeric_profile.outliers("column name"), [("a.b", None, 10.0, "high")]
    )


def test_quartiles_are_exact_for_wide_table(spark):
    values = np.random.default_rng(13).normal(100.0, 1.0, size=(200, 300))
    wide_df = spark.createDataFrame(
        pa.table({f"x{i:03}": column_values for i, column_values in enumerate(values)})
    )
    summary_pdf = NumericProfile(wide_df).summary().orderBy("column_name").toPandas()
    np.testing.assert_allclose(
        summary_pdf[["q1", "median", "q3"]].T,
        np.quantile(values, [0.25, 0.5, 0.75], axis=1),
        1e-14,
    )


def test_histogram_includes_upper_edge_and_keeps_empty_bins(table):
    expected = [
        ("a.b", 0, 1.0, 4.0, 3),
        ("a.b", 1, 4.0, 7.0, 0),
        ("a.b", 2, 7.0, 10.0, 1),
        ("series", 0, 6.5, 7.5, 5),
    ]
    assert_same_rows(NumericProfile(table).histogram(), expected)


def test_density_and_correlation_require_nonzero_variance(table):
    assert_same_rows(
        kernel_density(table).groupBy("column_name").count(), [("a.b", 200)]
    )
    correlation_df = correlation_matrix(table)
    assert correlation_df.count() == 9
    assert_same_rows(correlation_df.dropna(), [("a.b", "a.b", 4, 1.0)])


def test_nan_is_missing_but_infinity_and_empty_string_are_not(table):
    assert [row["present"] for row in overview(table).collect()] == [4, 5, 1, 4]
    expected_patterns = [("value", 1, 3), ("column name", 1, 1), ("a.b,value", 2, 1)]
    assert_same_rows(missing_patterns(missing_indicators(table)), expected_patterns)


def test_preview_sorts_nan_after_numbers_and_nulls_last(spark):
    assert repr(
        [
            row[0]
            for row in preview(
                make_single_column_df(spark, [None, NAN, 2.0, INF, 2.0])
            ).collect()
        ]
    ) == repr([2.0, 2.0, INF, NAN, None])


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("kind,size,label\nx,1.5,0\nNA,NA,1\n", ["text", "numeric", "numeric"]),
        ("size,label\n1,0\n2,1\n", ["numeric", "numeric"]),
        ("kind,label\n", ["text", "text"]),
    ],
    ids=["mixed", "numbers only", "no rows"],
)
def test_profile_handles_arbitrary_csv_schemas(spark, tmp_path, text, kinds):
    (tmp_path / "table.csv").write_text(text)
    summary = collect_by_key(
        profile(spark, str(tmp_path / "table.csv"), "label", str(tmp_path / "report")),
        "column_name",
    )
    assert [summary[name]["kind"] for name in text.split("\n")[0].split(",")] == kinds
    report_dir = tmp_path / resolve_published_path(spark, str(tmp_path / "report"))
    assert len(list(report_dir.glob("*/_SUCCESS"))) == 12


def test_nested_and_temporal_columns_are_reported_as_other(spark, tmp_path):
    spark.sql(
        "SELECT map('a', 1) AS tags, DATE'2024-01-01' AS day, 1.50 AS price, true AS label"
    ).write.parquet(str(tmp_path / "table"))
    summary_df = profile(
        spark, str(tmp_path / "table"), "label", str(tmp_path / "report")
    )
    expected = [
        ("tags", "other", None),
        ("day", "other", None),
        ("price", "numeric", 1.5),
        ("label", "other", None),
    ]
    assert_same_rows(summary_df.select("column_name", "kind", "median"), expected)


def test_approximate_summary_is_within_error_bounds(spark, small_tables):
    payments_pdf = load_table(spark, small_tables, "wallet_payments").toPandas()
    exact = collect_by_key(
        profiling.profile_describe(spark, small_tables), "column_name"
    )
    for name, row in collect_by_key(
        profiling.profile_describe_approx(spark, small_tables), "column_name"
    ).items():
        values = payments_pdf[name].astype(float)
        values = values[np.isfinite(values)]
        for statistic in ("value_count", "mean", "std_dev", "min_value", "max_value"):
            assert row[statistic] == pytest.approx(exact[name][statistic])
        assert row["distinct_values"] == pytest.approx(values.nunique(), rel=0.03)
        for probability, quartile in (
            ((0.25, "q1"), (0.5, "median"), (0.75, "q3")) if len(values) else ()
        ):
            assert (values < row[quartile]).sum() <= (probability + 0.001) * len(
                values
            ) + 1
            assert (values > row[quartile]).sum() <= (1.001 - probability) * len(
                values
            ) + 1


def test_approximate_summary_ignores_non_finite_values(table):
    summary_df = approximate_summary(table).select(
        "column_name", "value_count", "q1", "q3", "distinct_values"
    )
    assert_same_rows(
        summary_df,
        [
            ("a.b", 4, 1.0, 3.0, 4),
            ("series", 5, 7.0, 7.0, 1),
            ("value", 0, None, None, 0),
        ],
    )


def test_approximate_summary_lists_numeric_columns_of_empty_table(table):
    assert_same_rows(
        approximate_summary(table.limit(0)),
        [(name, 0, *[None] * 7, 0) for name in table.columns[:3]],
    )


def test_binned_density_matches_exact_density_within_tolerance(spark, small_tables):
    exact_pdf, binned_pdf = (
        query(spark, small_tables)
        .toPandas()
        .set_index(["column_name", "point_no"])
        .sort_index()
        for query in (profiling.profile_density, profiling.profile_density_approx)
    )
    assert binned_pdf["grid_value"].equals(exact_pdf["grid_value"])
    peak_density = exact_pdf["density"].groupby("column_name").transform("max")
    assert (
        (binned_pdf["density"] - exact_pdf["density"]).abs() <= 0.002 * peak_density
    ).all()


def test_exact_and_binned_densities_match_numpy_with_extreme_outliers(spark):
    values = np.append(
        np.random.default_rng(12).normal(size=2000), [0.25] * 1000 + [-300.0, 4000.0]
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    distances = (np.linspace(-300, 4000, 200)[:, None] - values) / bandwidth
    expected = np.exp(-np.square(distances) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    df = make_single_column_df(spark, [*values.tolist(), None, NAN, INF])
    exact_pdf, binned_pdf = (
        kernel_density(df, binned=binned).orderBy("point_no").toPandas()
        for binned in (False, True)
    )
    np.testing.assert_allclose(
        exact_pdf["density"], np.where(expected < 1e-30, 0, expected), rtol=1e-9
    )
    np.testing.assert_allclose(
        binned_pdf["density"], expected, atol=0.002 * expected.max()
    )


def test_frequent_values_match_exact_value_counts(spark, small_tables):
    counts_df = profiling.profile_value_counts(spark, small_tables).selectExpr(
        "column_name",
        "column_value",
        "row_count",
        "sum(row_count) OVER (PARTITION BY column_name) AS total",
    )
    assert_same_rows(
        profiling.frequent_values_approx(spark, small_tables),
        counts_df.where("100 * row_count >= total"),
    )


def test_frequent_value_is_detected_in_mostly_null_column(spark):
    memo_expr = "CASE WHEN id % 20 > 0 THEN NULL WHEN id % 2000 = 0 THEN 'rent' ELSE string(id) END AS memo"
    actual_df = frequent_values(spark.range(0, 200_000, 1, 6).selectExpr(memo_expr))
    assert_same_rows(actual_df, [("memo", "rent", 100, 10_000)])
