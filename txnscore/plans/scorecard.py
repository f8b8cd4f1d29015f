"""Scorecard job that fits an interpretable model on raw transactions and scores a new batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore.functions.columns import named
from txnscore.models.scorecard import Scorecard
from txnscore.operators.features import with_features
from txnscore.operators.kmeans import KMeansSettings
from txnscore.operators.splits import filter_labelled
from txnscore.operators.training_table import labelled_features
from txnscore.runtime import materialize_columnar
from txnscore.schemas import (
    CATEGORICAL_FEATURES,
    DEFAULT_SEED,
    HISTORY_SCHEMA,
    NUMERIC_FEATURES,
    SCORING_INPUT_SCHEMA,
)
from txnscore.sources.commits import publish_output
from txnscore.sources.tables import read_table

_SCORE_COLUMNS = ("probability", "prediction")


def scorecard(
    spark: SparkSession,
    history_path: str,
    data_path: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
    time_format: str | None = None,
) -> DataFrame:
    """Fit a scorecard on historical transactions with proxy labels, and score new transactions as one batch.

    The ``scorecard`` and ``scores`` tables are published together. Scores are computed from the saved scorecard.
    """
    new_data = read_table(spark, data_path, SCORING_INPUT_SCHEMA, time_format)
    history = labelled_features(
        read_table(spark, history_path, HISTORY_SCHEMA, time_format),
        KMeansSettings(seed=seed),
    )
    model = Scorecard.fit(
        materialize_columnar(filter_labelled(history)),
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
    )

    def write(folder: str) -> None:
        model.save(spark, f"{folder}/scorecard")
        scored = Scorecard.load(spark, f"{folder}/scorecard").score(
            with_features(new_data)
        )
        passthrough_cols = [
            named(name) for name in new_data.columns if name not in _SCORE_COLUMNS
        ]
        scored.select(*passthrough_cols, *_SCORE_COLUMNS).write.parquet(
            f"{folder}/scores"
        )

    return spark.read.parquet(f"{publish_output(spark, output_path, write)}/scores")
