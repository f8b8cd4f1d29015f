"""Data profiling job that computes all profiles of a raw table and a summary with one row per column."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from txnscore.profiling import completeness, frequencies
from txnscore.profiling.correlation import correlation_matrix
from txnscore.profiling.density import kernel_density
from txnscore.profiling.distributions import NumericProfile
from txnscore.runtime import run_concurrently
from txnscore.schemas import get_numeric_columns, require_columns, get_string_columns
from txnscore.sources.commits import publish_output
from txnscore.sources.tables import read_table

_NUMERIC_SUMMARY = ("mean", "std_dev", "min_value", "q1", "median", "q3", "max_value")


def profile(
    spark: SparkSession, input_path: str, label: str, output_path: str
) -> DataFrame:
    """Profile any CSV or Parquet table, publish one Parquet table per profile, and return the summary."""
    table = read_table(spark, input_path)
    require_columns(table, [label], input_path)
    numeric_profile = NumericProfile(table)
    profiles = {
        "value_counts": partial(frequencies.value_counts, table),
        "densities": partial(kernel_density, table),
        "correlation": partial(correlation_matrix, table),
        "preview": partial(completeness.preview, table),
        "overview": partial(completeness.overview, table),
        "missing_patterns": partial(
            completeness.missing_patterns, completeness.missing_indicators(table)
        ),
        "class_balance": partial(frequencies.class_balance, table, label),
        "statistics": numeric_profile.summary,
        "histograms": numeric_profile.histogram,
        "box_statistics": numeric_profile.box_statistics,
    }

    def write(folder: str) -> None:
        stored = _write_tables(spark, folder, profiles)
        derived_profiles = {
            "missing_counts": partial(completeness.missing_counts, stored["overview"]),
            "summary": partial(_summarize, table, stored),
        }
        _write_tables(spark, folder, derived_profiles)

    return spark.read.parquet(f"{publish_output(spark, output_path, write)}/summary")


def _write_tables(
    spark: SparkSession, folder: str, builders: dict[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    def write(name: str) -> DataFrame:
        result = builders[name]()
        result.write.parquet(f"{folder}/{name}")
        return spark.read.schema(result.schema).parquet(f"{folder}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(spark, [partial(write, name) for name in builders]),
            strict=True,
        )
    )


def _summarize(table: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Build the per-column summary from the stored profiles, without rescanning the table."""
    name = col("column_name")
    is_numeric = name.isin(get_numeric_columns(table))
    is_string = name.isin(get_string_columns(table))
    type_category = (
        when(is_numeric, "numeric").when(is_string, "text").otherwise("other")
    )
    top_values = stored["value_counts"].where(col("frequency_rank") == 1)
    outlier_count = col("low_outliers") + col("high_outliers")
    column_stats = [
        stored["statistics"].select(name, *_NUMERIC_SUMMARY),
        stored["box_statistics"].select(name, outlier_count.alias("outliers")),
        stored["value_counts"].groupBy(name).agg(count("*").alias("distinct_values")),
        top_values.select(
            name,
            col("column_value").alias("top_value"),
            col("row_count").alias("top_count"),
        ),
    ]
    missing_count = col("row_count") - col("present")
    summary = stored["overview"].select(
        name, type_category.alias("kind"), "row_count", missing_count.alias("missing")
    )
    for stats in column_stats:
        summary = summary.join(stats, "column_name", "left")
    conditions = {
        "outliers": is_numeric,
        "distinct_values": is_string,
        "top_count": is_string,
    }
    return summary.withColumns(
        {stat: when(cond, coalesce(stat, lit(0))) for stat, cond in conditions.items()}
    )
