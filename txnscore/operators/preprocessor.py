"""Fitted preprocessing that converts table columns into a model's feature vector.

Numeric features are imputed with their median and standardized. Categorical features are imputed with
their most frequent value and one-hot encoded. Applying a fitted preprocessor is a single projection.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    sqrt,
    when,
    zip_with,
)

from txnscore.functions.columns import (
    nested_literal,
    deduplicate_column_names,
    named,
    to_double_array,
)
from txnscore.functions.numbers import finite
from txnscore.operators.categories import count_values
from txnscore.operators.customers import customer_features
from txnscore.operators.features import with_row_features
from txnscore.operators.order_statistics import (
    RankIndex,
    Series,
    as_series,
    materialize_weighted_series,
)
from txnscore.runtime import run_concurrently, create_small_dataframe
from txnscore.schemas import (
    CALENDAR_FEATURES,
    CATEGORICAL_FEATURES,
    CUSTOMER_FEATURES,
    NUMERIC_FEATURES,
    RAW_NUMERIC_FEATURES,
    require_columns,
)
from txnscore.sources import filesystem

PREPROCESSOR_DDL = (
    "numeric_features array<struct<column_name string, median double, mean double, scale double>>, "
    "category_features array<struct<column_name string, most_frequent string, categories array<string>>>"
)

# Each category adds a double to every row. Higher cardinality indicates an identifier or free-text column.
MAX_CATEGORIES = 100_000
# Maximum vector width at which a generated method with one expression per feature is still JIT-compiled.
_MAX_UNROLLED = 32


@dataclass(frozen=True)
class NumericFeature:
    """A numeric column's median, and its mean and population standard deviation (1 if constant) after imputation."""

    column_name: str
    median: float
    mean: float
    scale: float

    def scaled(self) -> Column:
        """Return the imputed and standardized value."""
        value = named(self.column_name).cast("double")
        return (
            when(F.abs(value) < math.inf, value).otherwise(self.median) - self.mean
        ) / self.scale


@dataclass(frozen=True)
class CategoryFeature:
    """A categorical column's imputation value and its categories, in one-hot encoding order."""

    column_name: str
    most_frequent: str
    categories: tuple[str, ...]

    def encode(self) -> Column:
        """One-hot encode the column as an array. Categories not seen during fitting encode to all zeros."""
        width = len(self.categories)
        imputed = coalesce(
            named(self.column_name).cast("string"), lit(self.most_frequent)
        )
        position = array_position(
            nested_literal(self.categories, "array<string>"), imputed
        ).cast("int")
        # Slice every encoding from one zero-padded array with a single 1, so the plan is the same size at any width.
        template = nested_literal(
            [0.0] * width + [1.0] + [0.0] * width, "array<double>"
        )
        return F.slice(template, width + 2 - position, width)

    def indicators(self) -> list[Column]:
        """Return the elements of :meth:`encode` as separate expressions."""
        imputed = coalesce(
            named(self.column_name).cast("string"), lit(self.most_frequent)
        )
        return [(imputed == category).cast("double") for category in self.categories]


@dataclass(frozen=True)
class Preprocessor:
    """Assembles a feature vector of all numeric features, followed by all one-hot encoded features."""

    numeric_features: tuple[NumericFeature, ...] = ()
    category_features: tuple[CategoryFeature, ...] = ()

    @staticmethod
    def fit(
        table: DataFrame, numeric: Sequence[str] = (), categorical: Sequence[str] = ()
    ) -> Preprocessor:
        """Fit on the given columns of any table. Columns with only missing values are omitted."""
        require_columns(table, [*numeric, *categorical])
        return _fit(partial(as_series, table, numeric), numeric, table, categorical)

    @staticmethod
    def fit_each(
        table: DataFrame,
        subsets: Sequence[Column],
        numeric: Sequence[str],
        categorical: Sequence[str] = (),
    ) -> list[Preprocessor]:
        """Like :meth:`fit` on each row subset of a materialized table, but scans the numeric columns only once."""
        require_columns(table, [*numeric, *categorical])
        subset_series = zip(
            materialize_weighted_series(table, numeric, subsets), subsets, strict=True
        )
        fit_tasks = [
            partial(_fit, values, numeric, table.where(subset), categorical)
            for values, subset in subset_series
        ]
        return run_concurrently(table.sparkSession, fit_tasks)

    @property
    def input_columns(self) -> list[str]:
        return [
            feature.column_name
            for feature in self.numeric_features + self.category_features
        ]

    @property
    def feature_names(self) -> list[str]:
        """The unsanitized ``num__<column>`` and ``cat__<column>_<category>`` names, in vector order."""
        return [f"num__{feature.column_name}" for feature in self.numeric_features] + [
            f"cat__{feature.column_name}_{category}"
            for feature in self.category_features
            for category in feature.categories
        ]

    @property
    def column_names(self) -> list[str]:
        """The sanitized feature names: punctuation and spaces become ``_``, and duplicates are numbered."""
        return deduplicate_column_names(
            re.sub(r"\W", "_", feature) for feature in self.feature_names
        )

    def transform(
        self, table: DataFrame, output_col: str = "features", unrolled: bool = False
    ) -> DataFrame:
        """Add the feature vector: an array of doubles, with ``feature_names`` in its metadata.

        Input columns are matched by name. ``unrolled`` builds a narrow vector with one expression per feature. It
        gives the same values several times faster, except directly after a join; see :meth:`scaled_numbers`.
        """
        require_columns(table, self.input_columns)
        if unrolled and 0 < len(self.feature_names) <= _MAX_UNROLLED:
            indicators = [
                indicator
                for feature in self.category_features
                for indicator in feature.indicators()
            ]
            vector = array(
                *(feature.scaled() for feature in self.numeric_features), *indicators
            )
        else:
            vector = concat(
                self.scaled_numbers(),
                *(feature.encode() for feature in self.category_features),
            )
        return table.withColumn(output_col, vector).withMetadata(
            output_col, {"feature_names": self.feature_names}
        )

    def scaled_numbers(self) -> Column:
        """Return the imputed and standardized numeric features as an array.

        This uses one loop rather than an expression per column. After a join, per-column expressions would
        produce a generated method that is too long for the JIT compiler, and ten times slower.
        """

        def standardize(value: Column, stats: Column) -> Column:
            return (coalesce(finite(value), stats["median"]) - stats["mean"]) / stats[
                "scale"
            ]

        values = to_double_array(
            [feature.column_name for feature in self.numeric_features]
        )
        stats_schema = "array<struct<median double, mean double, scale double>>"
        return zip_with(
            values,
            nested_literal(self.to_record()["numeric_features"], stats_schema),
            standardize,
        )

    def as_columns(self, vector_col: str = "features") -> list[Column]:
        """Return one named column per element of the feature vector."""
        return [
            get(vector_col, position).alias(name)
            for position, name in enumerate(self.column_names)
        ]

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per output feature, with its fitted statistics."""
        details = [
            (f.column_name, f.median, f.mean, f.scale, None, None)
            for f in self.numeric_features
        ] + [
            (feature.column_name, None, None, None, category, feature.most_frequent)
            for feature in self.category_features
            for category in feature.categories
        ]
        return create_small_dataframe(
            spark,
            [
                (index, name, *details[index])
                for index, name in enumerate(self.feature_names)
            ],
            "feature_no int, feature_name string, source_column string, "
            "median double, mean double, scale double, category string, most_frequent string",
        )

    def to_record(self) -> dict[str, Any]:
        """Serialize to a dict matching ``PREPROCESSOR_DDL``."""
        return asdict(self)

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Preprocessor:
        return cls(
            tuple(NumericFeature(**entry) for entry in record["numeric_features"]),
            tuple(
                CategoryFeature(
                    entry["column_name"],
                    entry["most_frequent"],
                    tuple(entry["categories"]),
                )
                for entry in record["category_features"]
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the preprocessor to a new directory as a single Parquet row."""
        create_small_dataframe(
            spark, [list(self.to_record().values())], PREPROCESSOR_DDL
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        if not filesystem.find(spark, path):
            raise FileNotFoundError(f"no saved preprocessor at {path}")
        return cls.from_record(
            spark.read.schema(PREPROCESSOR_DDL)
            .parquet(path)
            .first()
            .asDict(recursive=True)
        )


def fit_transaction_preprocessor(
    transactions: DataFrame, summaries: DataFrame
) -> Preprocessor:
    """Fit on the eleven numeric and three categorical transaction features, using materialized customer summaries."""
    require_columns(transactions, RAW_NUMERIC_FEATURES + CATEGORICAL_FEATURES)
    return _fit(
        partial(transaction_series, transactions, summaries),
        NUMERIC_FEATURES,
        transactions,
        CATEGORICAL_FEATURES,
    )


def transaction_series(
    transactions: DataFrame, summaries: DataFrame, only: Collection[int] | None = None
) -> DataFrame:
    """Return the numeric feature values over all transactions, one series per feature.

    A customer feature is constant across that customer's rows. It is therefore read from the
    summaries, weighted by their row counts, so fitting never joins or shuffles the transactions.
    """
    row_features = RAW_NUMERIC_FEATURES + CALENDAR_FEATURES
    customers_df = summaries.select("row_count", *customer_features())
    customer_series_df = as_series(
        customers_df,
        CUSTOMER_FEATURES,
        first_series=len(row_features),
        weight="row_count",
        only=only,
    )
    return as_series(
        with_row_features(transactions), row_features, only=only
    ).unionByName(customer_series_df)


def numeric_statistics(
    values: Series, columns: Sequence[str], table: DataFrame, rank_error: float = 0.0
) -> DataFrame:
    """Compute the median of each non-empty series of ``table``, and its mean and scale after imputation.

    Moments are centered on the median, so imputed values contribute zero. Because the mean lies within
    one standard deviation of the median, this also avoids catastrophic cancellation. ``rank_error``
    allows approximate medians.
    """
    quantiles = RankIndex(values).quantiles([0.5], rank_error)
    medians = [
        {
            "source_column": name,
            "median": quantiles[series][0] if series in quantiles else math.nan,
        }
        for series, name in enumerate(columns)
    ]
    series_stats = get(
        nested_literal(medians, "array<struct<source_column string, median double>>"),
        "series",
    )
    deviation = col("value") - series_stats["median"]
    weight = col("weight")
    moments_df = (
        values(only=None)
        .groupBy("series")
        .agg(
            F.sum(weight).alias("value_count"),
            F.sum(weight * deviation).alias("gaps"),
            F.sum(weight * deviation * deviation).alias("squares"),
        )
    )
    row_count = table.select(F.count("*")).scalar()
    mean_offset = col("gaps") / row_count
    variance = col("squares") / row_count - mean_offset * mean_offset
    return moments_df.select(
        series_stats["source_column"].alias("source_column"),
        "value_count",
        (row_count - col("value_count")).alias("missing"),
        series_stats["median"].alias("median"),
        (series_stats["median"] + mean_offset).alias("mean"),
        when(variance > 0, sqrt(variance)).otherwise(1.0).alias("scale"),
    )


def _fit(
    values: Series, numeric: Sequence[str], table: DataFrame, categorical: Sequence[str]
) -> Preprocessor:
    fit_tasks = [
        lambda: _fit_numeric_features(values, numeric, table),
        lambda: _fit_categorical_features(table, categorical),
    ]
    return Preprocessor(*run_concurrently(table.sparkSession, fit_tasks))


def _fit_numeric_features(
    values: Series, columns: Sequence[str], table: DataFrame
) -> tuple[NumericFeature, ...]:
    if not columns:
        return ()
    rows = numeric_statistics(values, columns, table).collect()
    features = (
        NumericFeature(row["source_column"], row["median"], row["mean"], row["scale"])
        for row in rows
    )
    return tuple(
        sorted(features, key=lambda feature: columns.index(feature.column_name))
    )


def _fit_categorical_features(
    table: DataFrame, columns: Sequence[str]
) -> tuple[CategoryFeature, ...]:
    if not columns:
        return ()
    rows = count_values(table, columns).limit(MAX_CATEGORIES + 1).collect()
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(
            f"{', '.join(columns)} hold over {MAX_CATEGORIES} categories: too many to one-hot encode"
        )
    counts_by_column: dict[str, dict[str, int]] = {name: {} for name in columns}
    for name, category, count in sorted(rows):
        counts_by_column[name][category] = count
    return tuple(
        CategoryFeature(name, max(counts, key=counts.get), tuple(counts))
        for name, counts in counts_by_column.items()
        if counts
    )
