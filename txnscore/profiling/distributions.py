"""Distribution profiling for numeric columns: summary statistics, histograms, box plot statistics and outliers.

All columns share the same scans. Non-finite values are excluded from the statistics.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    sequence,
    stddev_samp,
    when,
    xxhash64,
)

from txnscore.functions.columns import nested_literal, name_at, named
from txnscore.functions.numbers import finite, zero_if_constant
from txnscore.operators.order_statistics import RankIndex, as_series, unpivot_series
from txnscore.runtime import cap_partitions
from txnscore.schemas import get_numeric_columns

_QUARTILES = (0.25, 0.5, 0.75)
_SUMMARY_COLUMNS = (
    "value_count",
    "mean",
    "std_dev",
    "min_value",
    "q1",
    "median",
    "q3",
    "max_value",
)
_IQR_MULTIPLIER = 1.5
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


class Quartiles(NamedTuple):
    q1: float
    median: float
    q3: float

    def fences(self) -> dict[str, float]:
        margin = _IQR_MULTIPLIER * (self.q3 - self.q1)
        return {"low_fence": self.q1 - margin, "high_fence": self.q3 + margin}


def lookup_series_stats(
    stats: Mapping[int, Mapping[str, float]], *names: str
) -> dict[str, Column]:
    """Build expressions that look up each named statistic by the row's ``series``, or null if it is missing."""
    count = max(stats, default=-1) + 1
    return {
        name: get(
            nested_literal(
                [stats.get(series, {}).get(name) for series in range(count)],
                "array<double>",
            ),
            "series",
        )
        for name in names
    }


def moments(value: Column) -> list[Column]:
    """Return aggregates for the count, mean, sample standard deviation, min and max of the non-null values."""
    return [
        F.count(value).alias("value_count"),
        avg(value).alias("mean"),
        zero_if_constant(stddev_samp(value), value).alias("std_dev"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def running_summary(table: DataFrame) -> DataFrame:
    """Compute counts and moments for each numeric column in a single streaming-compatible aggregation."""
    columns = get_numeric_columns(table)
    value = finite(col("value"))
    value_count, *other_aggs = moments(value)
    summary = (
        table.select(unpivot_series(columns))
        .groupBy("series")
        .agg(
            F.count("*").alias("row_count"),
            count_if(isnull("value") | isnan("value")).alias("missing"),
            value_count,
            count_if(value < 0).alias("negatives"),
            *other_aggs,
        )
    )
    return summary.select(
        name_at(columns, col("series")).alias("column_name"), *summary.columns[1:]
    )


def approximate_summary(table: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate :meth:`NumericProfile.summary` in a single scan, using sketches for quartiles and distinct counts."""
    columns = get_numeric_columns(table)
    value = col("value")
    hll_sketch = hll_sketch_agg(
        when(isnotnull(value), xxhash64(value)), _DISTINCT_SKETCH_BITS
    )
    summary = (
        _pad_series_with_nulls(cap_partitions(table), columns)
        .groupBy("series")
        .agg(
            *moments(value),
            percentile_approx(value, _QUARTILES, math.ceil(2 / rank_error)).alias(
                "quartiles"
            ),
            hll_sketch_estimate(hll_sketch).alias("distinct_values"),
        )
    )
    quartiles = {
        name: get("quartiles", index) for index, name in enumerate(Quartiles._fields)
    }
    column_name = name_at(columns, col("series")).alias("column_name")
    return summary.withColumns(quartiles).select(
        column_name, *_SUMMARY_COLUMNS, "distinct_values"
    )


def _pad_series_with_nulls(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the columns and append one null row per series so that empty columns still form a group."""
    placeholders = table.sparkSession.range(0, len(columns), 1, 1).select(
        col("id").cast("int").alias("series")
    )
    return as_series(table, columns).unionByName(placeholders, allowMissingColumns=True)


class NumericProfile:
    """Profiles based on exact quartiles, which are computed once. Each profile takes one additional scan."""

    def __init__(self, table: DataFrame, columns: Sequence[str] | None = None):
        self._table = table
        self._columns = get_numeric_columns(table) if columns is None else list(columns)
        self._values = as_series(table, self._columns)
        self._index = RankIndex(partial(as_series, table, self._columns))
        self._quartiles = {
            series: Quartiles(*values)
            for series, values in self._index.quantiles(_QUARTILES).items()
        }
        self._column_name = name_at(self._columns, col("series")).alias("column_name")

    def summary(self) -> DataFrame:
        """Return the count, mean, sample standard deviation, min, max and linearly interpolated quartiles."""
        summary = (
            _pad_series_with_nulls(self._table, self._columns)
            .groupBy("series")
            .agg(*moments(col("value")))
        )
        return summary.withColumns(self._box(*Quartiles._fields)).select(
            self._column_name, *_SUMMARY_COLUMNS
        )

    def histogram(self) -> DataFrame:
        """Count values in equal-width bins from min to max, including empty bins. The last bin is right-inclusive."""
        bin_specs = {
            series: self._histogram_layout(series) for series in self._quartiles
        }
        start, extent, num_bins = lookup_series_stats(
            bin_specs, "start", "extent", "bins"
        ).values()
        bin_index = least(
            floor((col("value") - start) * num_bins / extent), num_bins - 1
        )
        binned = self._values.select(
            "series", bin_index.cast("int").alias("bin_no"), "weight"
        )
        series_ids = self._table.sparkSession.range(0, len(self._columns), 1, 1).select(
            col("id").cast("int").alias("series")
        )
        empty_bins = series_ids.select(
            "series", explode(sequence(lit(0), num_bins.cast("int") - 1)), lit(0)
        )
        counts = (
            binned.union(empty_bins)
            .groupBy("series", "bin_no")
            .agg(F.sum("weight").alias("value_count"))
        )
        bin_no = col("bin_no")
        return counts.select(
            self._column_name,
            bin_no,
            (start + bin_no * extent / num_bins).alias("lower_edge"),
            (start + (bin_no + 1) * extent / num_bins).alias("upper_edge"),
            "value_count",
        )

    def box_statistics(self) -> DataFrame:
        """Return quartiles, whiskers and counts of outliers beyond the 1.5 * IQR fences."""
        value = col("value")
        low_fence, high_fence = self._box("low_fence", "high_fence").values()
        tail_stats = self._values.groupBy("series").agg(
            F.min(when(value >= low_fence, value)).alias("least_inside"),
            F.max(when(value <= high_fence, value)).alias("greatest_inside"),
            count_if(value < low_fence).alias("low_outliers"),
            count_if(value > high_fence).alias("high_outliers"),
        )
        return tail_stats.withColumns(self._box(*Quartiles._fields)).select(
            self._column_name,
            *Quartiles._fields,
            least("least_inside", "q1").alias("lower_whisker"),
            greatest("greatest_inside", "q3").alias("upper_whisker"),
            "low_outliers",
            "high_outliers",
        )

    def outliers(self, key: str) -> DataFrame:
        """Return each value outside its column's IQR fences, with its row ``key`` and side (low or high)."""
        value = finite(col("value"))
        low_fence, high_fence = self._box("low_fence", "high_fence").values()
        side = when(value < low_fence, "low").when(value > high_fence, "high")
        unpivoted = self._table.select(
            named(key).alias("key"), unpivot_series(self._columns)
        )
        return unpivoted.where(isnotnull(side)).select(
            self._column_name,
            col("key").alias(key),
            value.alias("outlier_value"),
            side.alias("side"),
        )

    def _box(self, *names: str) -> dict[str, Column]:
        return lookup_series_stats(
            {series: q._asdict() | q.fences() for series, q in self._quartiles.items()},
            *names,
        )

    def _histogram_layout(self, series: int) -> dict[str, float]:
        """Choose bins by the Freedman-Diaconis rule, capped at ``2 * sqrt(n)``, with Sturges' rule as the minimum."""
        min_value = self._index.minimum(series)
        max_value = self._index.maximum(series)
        if min_value == max_value:
            return {"start": min_value - 0.5, "extent": 1.0, "bins": 1}
        count = self._index.counts[series]
        extent = max_value - min_value
        iqr = self._quartiles[series].q3 - self._quartiles[series].q1
        freedman_diaconis = extent * count ** (1 / 3) / (2 * iqr) if iqr else math.inf
        num_bins = max(
            math.log2(count) + 1, min(2 * math.sqrt(count), freedman_diaconis)
        )
        return {"start": min_value, "extent": extent, "bins": math.ceil(num_bins)}
