"""Measure drift between new data and the data that a preprocessor was fitted on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnull,
    lit,
    posexplode_outer,
    stddev_pop,
)

from txnscore.functions.columns import name_at, to_double_array
from txnscore.functions.numbers import finite, zero_if_constant
from txnscore.operators.categories import unpivot_categories
from txnscore.operators.preprocessor import Preprocessor
from txnscore.schemas import CATEGORICAL_FEATURES


def find_unseen_categories(
    history: DataFrame, batch: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Return the categories in ``batch`` that are absent from ``history`` and would be encoded as all zeros."""
    keys = ["column_name", "category"]
    known_categories = unpivot_categories(history, columns).distinct()
    batch_counts = (
        unpivot_categories(batch, columns, keep=["customer_id"])
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
        )
    )
    # An anti join would be pushed below the aggregation, where a common category is a hot key.
    combined = batch_counts.unionByName(
        known_categories.withColumn("known", lit(True)), allowMissingColumns=True
    )
    merged = combined.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in ("row_count", "customers", "known"))
    )
    row_fraction = col("row_count") / batch.select(count("*")).scalar()
    return merged.where(isnull("known")).select(
        *keys, "row_count", "customers", row_fraction.alias("share")
    )


def numeric_shift(
    features: DataFrame, preprocessor: Preprocessor, groups: Sequence[str]
) -> DataFrame:
    """Return the mean, population standard deviation and imputed row count of each standardized feature, per group.

    Data that resembles the training data has a mean near 0 and a standard deviation near 1.
    """
    names = [feature.column_name for feature in preprocessor.numeric_features]
    vectors = features.select(
        *groups,
        to_double_array(names).alias("raw"),
        preprocessor.scaled_numbers().alias("scaled"),
    )
    exploded = vectors.select(
        *groups, "raw", posexplode_outer("scaled").alias("position", "scaled")
    )
    scaled = col("scaled")
    aggregates = {
        "row_count": count("*"),
        "filled_rows": count_if(isnull(finite(get("raw", "position")))),
        "scaled_mean": avg(scaled),
        "scaled_std_dev": zero_if_constant(stddev_pop(scaled), scaled),
    }
    stats = exploded.groupBy(*groups, "position").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return stats.select(
        *groups, name_at(names, col("position")).alias("column_name"), *aggregates
    )
