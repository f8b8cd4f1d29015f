"""Exact medians, quantiles and k-th values without sorting or shuffling the rows.

Spark's ``percentile`` holds every distinct value of a column in one task. Here the first scan builds
a histogram with logarithmic bins. Each further scan splits only the bins that contain a target rank,
until those bins contain a single distinct value. That takes two scans for amounts in cents or for small
tables, and about four for a trillion distinct values. Only bin counts are shuffled and collected,
and their number is bounded by the constants below, not by the row count.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    get,
    inline,
    lit,
    log2,
    posexplode,
    signum,
    when,
)

from txnscore.functions.columns import nested_literal, to_double_array
from txnscore.runtime import materialize_columnar

_BINS_PER_OCTAVE = 64
_SPLIT_WAYS = 16_384
# Limit on bins collected per scan. With many columns or ranks, the fan-out is reduced at the cost of more scans.
_BINS_PER_SCAN = 1_000_000

# Reads a table's columns as series, like :func:`as_series` with every argument bound except ``only``.
Series = Callable[..., DataFrame]


class _Bin(NamedTuple):
    low: float
    high: float
    weight: int


def unpivot_series(columns: Sequence[str]) -> Column:
    """Unpivot numeric columns into ``(series, value)`` rows, where ``series`` is the column's index."""
    return posexplode(to_double_array(columns)).alias("series", "value")


def as_series(
    table: DataFrame,
    columns: Sequence[str],
    first_series: int = 0,
    weight: str | None = None,
    only: Collection[int] | None = None,
) -> DataFrame:
    """Return the finite values of numeric columns as ``(series, value, weight)``, one series per column.

    Series are numbered from ``first_series``, and ``only`` selects a subset of them. ``weight`` names an
    optional column of frequency weights.
    """
    selected = {
        series: name
        for series, name in enumerate(columns, first_series)
        if only is None or series in only
    }
    weight_col = (col(weight) if weight else lit(1)).cast("bigint")
    values_df = table.where(lit(bool(selected))).select(
        unpivot_series(list(selected.values())), weight_col.alias("weight")
    )
    series_id = nested_literal(list(selected), "array<int>")[col("series")]
    return values_df.where(F.abs("value") < math.inf).withColumn("series", series_id)


def materialize_weighted_series(
    table: DataFrame, columns: Sequence[str], subsets: Sequence[Column]
) -> list[Series]:
    """Return a ``Series`` for each row subset, backed by distinct value counts materialized in one scan.

    This shuffles the distinct values, and pays off when many ranks or subsets are needed.
    """
    flag_names = [f"_subset{index}" for index in range(len(subsets))]
    flags = [
        when(subset, 1).otherwise(0).alias(name)
        for name, subset in zip(flag_names, subsets, strict=True)
    ]
    flagged_df = table.select(*flags, to_double_array(columns).alias("values"))
    values_df = flagged_df.select(
        *flag_names, posexplode("values").alias("series", "value")
    ).where(F.abs("value") < math.inf)
    counts_df = materialize_columnar(
        values_df.groupBy("series", "value").agg(
            *(F.sum(name).alias(name) for name in flag_names)
        )
    )

    def read_subset(name: str, only: Collection[int] | None = None) -> DataFrame:
        subset_df = counts_df.where(col(name) > 0).select(
            "series", "value", col(name).alias("weight")
        )
        return subset_df if only is None else subset_df.where(col("series").isin(*only))

    return [partial(read_subset, name) for name in flag_names]


class RankIndex:
    """Finds the value at any rank of several series at once.

    The input has the schema of :func:`as_series`. Values are all doubles or all 64-bit integers,
    are never null, and must be the same on every scan. If the input is a ``Series``, later scans read
    only the columns that they still need.
    """

    def __init__(self, values: DataFrame | Series):
        self._read = values if callable(values) else lambda only: values
        magnitude = floor(log2(F.abs(col("value").cast("double"))) * _BINS_PER_OCTAVE)
        self._bins = _count_bins(
            self._read(only=None), "series", signum("value"), magnitude
        )
        self.counts = {
            series: sum(b.weight for b in bins)
            for series, bins in sorted(self._bins.items())
        }

    def minimum(self, series: int) -> float:
        return self._bins[series][0].low

    def maximum(self, series: int) -> float:
        return self._bins[series][-1].high

    def select(
        self, ranks: Mapping[int, Iterable[int]], rank_error: float = 0.0
    ) -> dict[tuple[int, int], float]:
        """Return the values at the given 0-based ranks, keyed by ``(series, rank)``.

        ``rank_error`` is the allowed rank error as a fraction of the series size. Raising it saves scans.
        """
        locations = {
            (series, rank): _locate(self._bins[series], rank)
            for series, target_ranks in ranks.items()
            for rank in target_ranks
        }
        while True:
            unresolved = {
                (series, rank_bin)
                for (series, _), (rank_bin, _) in locations.items()
                if rank_bin.low < rank_bin.high
                and rank_bin.weight > rank_error * self.counts[series]
            }
            if not unresolved:
                return {key: rank_bin.low for key, (rank_bin, _) in locations.items()}
            child_bins = self._split(sorted(unresolved))
            for (series, rank), (rank_bin, offset) in list(locations.items()):
                if (series, rank_bin) in child_bins:
                    locations[series, rank] = _locate(
                        child_bins[series, rank_bin], offset
                    )

    def quantiles(
        self, probabilities: Sequence[float], rank_error: float = 0.0
    ) -> dict[int, list[float]]:
        """Return the quantiles of every non-empty series, interpolating linearly at position p * (n - 1)."""
        positions = {
            series: [p * (n - 1) for p in probabilities]
            for series, n in self.counts.items()
        }
        adjacent_ranks = {
            series: {
                round_fn(position)
                for position in targets
                for round_fn in (math.floor, math.ceil)
            }
            for series, targets in positions.items()
        }
        values = self.select(adjacent_ranks, rank_error)

        def interpolate(series: int, position: float) -> float:
            lower = values[series, math.floor(position)]
            upper = values[series, math.ceil(position)]
            return lower + (upper - lower) * (position % 1)

        return {
            series: [interpolate(series, position) for position in targets]
            for series, targets in positions.items()
        }

    def band_edges(self, bands: int) -> dict[int, list[float]]:
        """Return the upper edges of each series' equal-frequency bands, except the last. Ties merge bands."""
        ranks = {
            series: [(n * band - 1) // bands for band in range(1, bands)]
            for series, n in self.counts.items()
        }
        values = self.select(ranks)
        return self.as_edges(
            {
                series: [values[series, rank] for rank in target_ranks]
                for series, target_ranks in ranks.items()
            }
        )

    def as_edges(self, cuts: Mapping[int, Collection[float]]) -> dict[int, list[float]]:
        """Deduplicate and sort each series' cut points into inclusive upper edges.

        A cut point at the maximum would split nothing, so it is replaced by the next lower value, if any.
        """
        edges = {
            series: {cut for cut in series_cuts if cut < self.maximum(series)}
            for series, series_cuts in cuts.items()
        }
        series_cut_at_max = {
            series
            for series, series_cuts in cuts.items()
            if any(cut >= self.maximum(series) for cut in series_cuts)
        }
        if series_cut_at_max:
            maxima = [
                self.maximum(series) if series in series_cut_at_max else None
                for series in range(max(series_cut_at_max) + 1)
            ]
            below_max_df = self._read(only=series_cut_at_max).where(
                col("value") < get(nested_literal(maxima, "array<double>"), "series")
            )
            for series, value in (
                below_max_df.groupBy("series").agg(F.max("value")).collect()
            ):
                edges[series].add(value)
        return {series: sorted(series_edges) for series, series_edges in edges.items()}

    def _split(
        self, parents: Sequence[tuple[int, _Bin]]
    ) -> dict[tuple[int, _Bin], list[_Bin]]:
        """In one scan, split each parent into equal-width bins, or into its distinct values if its count is small."""
        by_series = [[] for _ in range(max(self.counts) + 1)]
        for parent_id, (series, parent_bin) in enumerate(parents):
            by_series[series].append(
                {
                    "parent": parent_id,
                    "low": parent_bin.low,
                    "high": parent_bin.high,
                    "size": parent_bin.weight,
                }
            )
        values_df = self._read(only={series for series, _ in parents})
        value_type = values_df.schema["value"].dataType.simpleString()
        ranges = nested_literal(
            by_series,
            f"array<array<struct<parent int, low {value_type}, high {value_type}, size bigint>>>",
        )
        candidates_df = values_df.select(
            "value", "weight", inline(get(ranges, "series"))
        )
        fan_out = max(2, min(_SPLIT_WAYS, _BINS_PER_SCAN // len(parents)))
        child_bins = _count_bins(
            candidates_df.where("value BETWEEN low AND high"),
            "parent",
            expr(f"floor((value - low) / (high - low) * {fan_out})"),
            expr(f"CASE WHEN size <= {fan_out} THEN value END"),
        )
        return {
            key: child_bins.get(parent_id, []) for parent_id, key in enumerate(parents)
        }


def assign_band(
    edges: Mapping[int, Sequence[float]], series: Column, value: Column
) -> Column:
    """Return a value's 1-based band number, given the :meth:`RankIndex.band_edges` of its series."""
    edge_lists = [
        edges.get(series_id, []) for series_id in range(max(edges, default=0) + 1)
    ]
    series_edges = get(nested_literal(edge_lists, "array<array<double>>"), series)
    band_cases = [
        when(value > get(series_edges, index), index + 2)
        for index in reversed(range(max(map(len, edge_lists))))
    ]
    return coalesce(*band_cases, lit(1))


def _count_bins(
    values_df: DataFrame, group_col: str, *bin_key: Column
) -> dict[int, list[_Bin]]:
    """Collect each group's histogram bins in ascending order. ``bin_key`` must produce non-overlapping bins."""
    histogram_df = values_df.groupBy(group_col, *bin_key).agg(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.sum("weight").alias("total"),
    )
    columns = (
        histogram_df.select(group_col, "least", "greatest", "total")
        .toArrow()
        .to_pydict()
        .values()
    )
    bins = defaultdict(list)
    for key, *bin_stats in sorted(zip(*columns, strict=True)):
        bins[key].append(_Bin(*bin_stats))
    return dict(bins)


def _locate(bins: Sequence[_Bin], rank: int) -> tuple[_Bin, int]:
    """Return the bin that contains a rank, and the rank's offset within that bin."""
    for candidate in bins:
        if 0 <= rank < candidate.weight:
            return candidate, rank
        rank -= candidate.weight
    raise ValueError(
        "a rank lies outside its series; the input may have changed between two scans"
    )
