"""A credit scorecard: every input is binned into bands, and every band adds a fixed amount to the log-odds.

A band's contribution is its weight of evidence (WoE) times its input's logistic regression coefficient. The whole
model is one short table that a credit officer can read, and scoring with it needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass, replace
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    exp,
    explode,
    get,
    isnull,
    lit,
    nullif,
    when,
)

from txnscore.functions.columns import nested_literal, evaluate_once, named
from txnscore.functions.numbers import finite
from txnscore.models.examples import Examples
from txnscore.models.logistic import LogisticSettings
from txnscore.operators.metrics import prediction
from txnscore.operators.order_statistics import RankIndex, materialize_weighted_series
from txnscore.operators.preprocessor import Preprocessor
from txnscore.operators.splits import CLASSES, filter_labelled
from txnscore.runtime import materialize_columnar, create_small_dataframe
from txnscore.schemas import LABEL_COLUMN, require_columns

MISSING = "missing"
RANGE = "range"
TEXT = "text"
INTERCEPT = "intercept"

# Added to both class counts of every band, so that a band with a single class has a finite WoE.
_SMOOTHING = 0.5
_TABLE_DDL = (
    "band_no int, column_name string, kind string, above double, up_to double, text string, "
    "class_0_rows bigint, class_1_rows bigint, evidence double, log_odds double"
)


@dataclass(frozen=True)
class Band:
    """One bin of an input column: missing values, the numeric range ``(above, up_to]``, or the category ``text``."""

    column_name: str | None
    kind: str
    above: float | None = None
    up_to: float | None = None
    text: str | None = None
    class_0_rows: int = 0
    class_1_rows: int = 0
    evidence: float = 0.0
    log_odds: float = 0.0


@dataclass(frozen=True)
class Scorecard:
    """A fitted scorecard. Bands are grouped by input column, with each column's missing-value band first."""

    intercept: float
    bands: tuple[Band, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        quantiles: int = 10,
        settings: LogisticSettings = LogisticSettings(),
    ) -> Scorecard:
        """Fit on the labelled rows of a materialized DataFrame. Numeric columns are binned at interpolated quantiles.

        WoE is the log of a band's share of class 0 over its share of class 1, and 0 for an empty band.
        """
        require_columns(df, [*numeric, *categorical])
        labelled_df = filter_labelled(df)
        bands = _fit_bands(labelled_df, numeric, categorical, quantiles)
        band_cols = {
            f"_band{position}": band_index
            for position, band_index in enumerate(_band_indices(bands))
        }
        banded_df = materialize_columnar(
            labelled_df.withColumns(band_cols).select(
                col(LABEL_COLUMN).cast("int"), *band_cols
            )
        )
        examples = Examples(banded_df, (*numeric, *categorical))
        examples.require_both_classes()
        bands = _with_weight_of_evidence(bands, banded_df, examples.class_sizes)

        features = _lookup_band_values(
            [band.evidence for band in bands], map(col, band_cols)
        )
        model = settings.fit(
            examples.with_rows(banded_df.withColumn("features", features))
        )
        weights = dict(zip(examples.feature_names, model.weights, strict=True))
        return cls(
            model.intercept,
            tuple(
                replace(b, log_odds=weights[b.column_name] * b.evidence) for b in bands
            ),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction``. Categories unseen in training contribute 0 to the log-odds."""
        require_columns(df, dict.fromkeys(band.column_name for band in self.bands))
        contributions = _lookup_band_values(
            [band.log_odds for band in self.bands], _band_indices(self.bands)
        )
        log_odds = aggregate(contributions, lit(self.intercept), lambda acc, x: acc + x)
        scored_df = df.withColumn(
            "probability", evaluate_once(1 / (1 + exp(-log_odds)))
        )
        return scored_df.withColumn("prediction", prediction(col("probability")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a Parquet table to a new directory, with one row per band and a final row for the intercept."""
        bands = [*self.bands, Band(None, INTERCEPT, log_odds=self.intercept)]
        rows = [(band_index, *astuple(band)) for band_index, band in enumerate(bands)]
        create_small_dataframe(spark, rows, _TABLE_DDL).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        *bands, intercept_band = (
            Band(*row[1:])
            for row in sorted(spark.read.schema(_TABLE_DDL).parquet(path).collect())
        )
        return cls(intercept_band.log_odds, tuple(bands))


def _fit_bands(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], quantiles: int
) -> list[Band]:
    index = RankIndex(materialize_weighted_series(df, numeric, [lit(True)])[0])
    edges = index.as_edges(
        index.quantiles([Fraction(i, quantiles) for i in range(1, quantiles)])
    )
    categories = {
        feature.column_name: feature.categories
        for feature in Preprocessor.fit(df, (), categorical).category_features
    }
    bands = []
    for series, name in enumerate(numeric):
        bounds = pairwise([None, *edges.get(series, ()), None])
        bands += [
            Band(name, MISSING),
            *(Band(name, RANGE, lower, upper) for lower, upper in bounds),
        ]
    for name in categorical:
        bands += [
            Band(name, MISSING),
            *(Band(name, TEXT, text=category) for category in categories.get(name, ())),
        ]
    return bands


def _band_indices(bands: Sequence[Band]) -> list[Column]:
    """Return one column per input with its band's index in ``bands``, or null for an unseen category."""
    indices, offset = [], 0
    for name, column_bands in groupby(bands, lambda band: band.column_name):
        _, *value_bands = column_bands
        if value_bands and value_bands[0].kind == RANGE:
            local_index = _bin_index(
                named(name).cast("double"),
                np.array([band.up_to for band in value_bands[:-1]]),
            )
        else:
            value = named(name).cast("string")
            position = array_position(
                nested_literal([band.text for band in value_bands], "array<string>"),
                value,
            )
            local_index = when(isnull(value), 0).otherwise(nullif(position, lit(0)))
        indices.append((local_index + offset).cast("int"))
        offset += 1 + len(value_bands)
    return indices


def _bin_index(column: Column, edges: np.ndarray) -> Column:
    """Return the 1-based bin index of each value, or 0 if it is null or non-finite.

    Uses a UDF because inlining comparisons for all inputs' edges generates a method too long for the JIT compiler.
    """

    @arrow_udf("int")
    def bucketize(batch: pa.Array) -> pa.Array:
        values = batch.to_numpy(zero_copy_only=False)
        return pa.array(
            (np.searchsorted(edges, values) + 1) * np.isfinite(values), pa.int32()
        )

    return bucketize(column)


def _lookup_band_values(
    band_values: Sequence[float], indices: Iterable[Column]
) -> Column:
    lookup = nested_literal(band_values, "array<double>")
    return array(*(coalesce(get(lookup, index), lit(0.0)) for index in indices))


def _with_weight_of_evidence(
    bands: Sequence[Band], banded_df: DataFrame, class_sizes: Sequence[int]
) -> list[Band]:
    indices = array(*banded_df.drop(LABEL_COLUMN).columns)
    counts_df = (
        banded_df.select(explode(indices).alias("band"), LABEL_COLUMN)
        .groupBy("band", LABEL_COLUMN)
        .count()
    )
    counts = {
        (band_index, label): count for band_index, label, count in counts_df.collect()
    }
    woe_bands = []
    for band_index, band in enumerate(bands):
        negatives, positives = (counts.get((band_index, label), 0) for label in CLASSES)
        odds = (
            (negatives + _SMOOTHING)
            / class_sizes[0]
            / ((positives + _SMOOTHING) / class_sizes[1])
            if negatives or positives
            else 1
        )
        woe_bands.append(
            replace(
                band,
                class_0_rows=negatives,
                class_1_rows=positives,
                evidence=math.log(odds),
            )
        )
    return woe_bands
