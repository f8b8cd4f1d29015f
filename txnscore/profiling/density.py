"""Gaussian kernel density estimation for numeric columns, on an evenly spaced grid from min to max."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from txnscore.functions.columns import name_at
from txnscore.operators.order_statistics import as_series
from txnscore.profiling.distributions import moments, lookup_series_stats
from txnscore.runtime import create_small_dataframe
from txnscore.schemas import get_numeric_columns

GRID_POINTS = 200

# Densities below this threshold are reported as 0.
_SMALLEST_DENSITY = 1e-30
# At this resolution, replacing values with their bin mean changes a curve by less than 0.2% of its peak.
_CELLS_PER_BANDWIDTH = 64


class _Kernel(NamedTuple):
    start: float
    extent: float
    bandwidth: float
    reach: float
    mass: float


def kernel_density(
    table: DataFrame, columns: Sequence[str] | None = None, binned: bool = False
) -> DataFrame:
    """Estimate the density at each grid point, using Scott's rule for the bandwidth.

    Constant and empty columns produce no rows. Duplicate values are aggregated into one weighted
    value, which is evaluated only at the grid points it can affect in double precision. With
    ``binned``, values are aggregated into bins much narrower than the bandwidth, so the cost after
    the scan is nearly independent of cardinality.
    """
    columns = get_numeric_columns(table) if columns is None else list(columns)
    values = as_series(table, columns)
    non_constant_stats = (
        values.groupBy("series").agg(*moments(col("value"))).where(col("std_dev") > 0)
    )
    kernels = {
        row["series"]: _build_kernel(row)._asdict()
        for row in non_constant_stats.collect()
    }
    start, extent, bandwidth, radius, normalizer = lookup_series_stats(
        kernels, *_Kernel._fields
    ).values()

    value = col("value")
    last_index = GRID_POINTS - 1
    values = values.where(isnotnull(bandwidth))
    weight = F.sum("weight").alias("weight")
    if binned:
        bin_index = floor((value - start) / bandwidth * _CELLS_PER_BANDWIDTH)
        weighted = values.groupBy("series", bin_index).agg(
            avg(value).alias("value"), weight
        )
    else:
        weighted = values.groupBy("series", "value").agg(weight)

    lower_index = greatest(
        floor((value - radius - start) / extent * last_index), lit(0)
    )
    upper_index = least(
        ceil((value + radius - start) / extent * last_index), lit(last_index)
    )
    exploded = weighted.withColumn(
        "point_no", explode(sequence(lower_index.cast("int"), upper_index.cast("int")))
    )
    grid_value = start + col("point_no") * extent / last_index
    distance = (grid_value - value) / bandwidth
    terms = exploded.select(
        "series",
        "point_no",
        (col("weight") * exp(-distance * distance / 2)).alias("term"),
    )

    zero_grid = create_small_dataframe(
        table.sparkSession, [(series,) for series in kernels], "series int"
    ).select("series", explode(sequence(lit(0), lit(last_index))), lit(0.0))
    density = col("total") / normalizer
    sums = (
        terms.union(zero_grid)
        .groupBy("series", "point_no")
        .agg(F.sum("term").alias("total"))
    )
    return sums.select(
        name_at(columns, col("series")).alias("column_name"),
        "point_no",
        grid_value.alias("grid_value"),
        when(density < _SMALLEST_DENSITY, 0.0).otherwise(density).alias("density"),
    )


def _build_kernel(stats: Row) -> _Kernel:
    bandwidth = stats["std_dev"] * stats["value_count"] ** -0.2
    # The total contribution of values beyond the cutoff radius (``reach``) is at most 1e-17 * _SMALLEST_DENSITY.
    exponent = -math.log(_SMALLEST_DENSITY * 1e-17) - math.log(min(bandwidth, 1.0))
    return _Kernel(
        start=stats["min_value"],
        extent=stats["max_value"] - stats["min_value"],
        bandwidth=bandwidth,
        reach=bandwidth * math.sqrt(2 * exponent),
        mass=stats["value_count"] * bandwidth * math.sqrt(2 * math.pi),
    )
