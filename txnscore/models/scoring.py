"""Scoring of raw transactions, precomputed feature vectors and requests, and evaluation of saved models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from txnscore.functions.columns import nested_literal, name_at, named, to_double_array
from txnscore.functions.numbers import all_finite
from txnscore.models.examples import Examples, feature_columns
from txnscore.models.registry import (
    Classifier,
    SavedModel,
    load_model,
    list_model_versions,
)
from txnscore.operators.features import with_features
from txnscore.operators.metrics import METRICS, evaluate, prediction
from txnscore.operators.requests import decode
from txnscore.runtime import run_concurrently, materialize, create_small_dataframe

SCORE_COLUMNS = ("model_version", "probability", "prediction")

_MODELS_PER_SCAN = 8


def score_vectors(df: DataFrame, model: SavedModel) -> DataFrame:
    """Add the model's version, probability and prediction for the ``features`` of a batch or streaming DataFrame."""
    scores = {
        "model_version": lit(model.version).cast("bigint"),
        "probability": model.classifier.probability(),
    }
    return df.withColumns(scores).withColumn(
        "prediction", prediction(col("probability"))
    )


def score_feature_table(df: DataFrame, model: SavedModel) -> DataFrame:
    """Score a table with one column per feature. A row with a non-finite feature gets a null score."""
    names = feature_columns(df)
    require_feature_count(model.classifier, len(names), "the table")
    vector = to_double_array(names)
    return score_vectors(
        df.withColumn("features", when(all_finite(vector), vector)), model
    ).drop("features")


def with_feature_vector(
    features_df: DataFrame,
    model: SavedModel,
    output_col: str = "features",
    unrolled: bool = False,
) -> DataFrame:
    """Add the feature vector produced by the model's preprocessor, without refitting it."""
    require_preprocessor(model)
    return model.preprocessor.transform(features_df, output_col, unrolled)


def require_preprocessor(model: SavedModel) -> None:
    """Raise ``ValueError`` unless the model has a compatible preprocessor for scoring raw rows."""
    if not model.preprocessor.input_columns:
        raise ValueError(
            f"model version {model.version} has no preprocessor, so it can only score vectors"
        )
    require_feature_count(
        model.classifier, len(model.preprocessor.feature_names), "its preprocessor"
    )


def score_transactions(
    transactions: DataFrame, model: SavedModel, within: Sequence[str] = ()
) -> DataFrame:
    """Add the model's version, probability and prediction to raw transactions.

    Customer statistics are computed from these rows only, optionally grouped by the ``within``
    columns, so a score depends on the batch that its row arrived in.
    """
    require_preprocessor(model)
    scored_df = score_vectors(
        with_feature_vector(with_features(transactions, within), model), model
    )
    return scored_df.select(
        *(named(name) for name in transactions.columns if name not in SCORE_COLUMNS),
        *SCORE_COLUMNS,
    )


def score_requests(requests: DataFrame, model: SavedModel) -> DataFrame:
    """Add ``status`` and the score to a table or stream of requests. Only ``ok`` requests are scored."""
    return score_vectors(decode(requests, model.classifier.feature_count), model).drop(
        "features", "feature_count"
    )


def compare_decisions(
    transactions: DataFrame, production: SavedModel, staging: SavedModel
) -> DataFrame:
    """Return row counts, customer counts and mean probabilities, grouped by the two models' predictions."""
    features_df = with_features(transactions)
    vectors_df = with_feature_vector(
        with_feature_vector(features_df, production, "production"), staging, "staging"
    )
    scored_df = vectors_df.select(
        "customer_id",
        production.classifier.probability("production").alias("production"),
        staging.classifier.probability("staging").alias("staging"),
    )
    decisions = [
        prediction(col(stage)).alias(f"{stage}_prediction")
        for stage in ("production", "staging")
    ]
    return scored_df.groupBy(*decisions).agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("customers"),
        avg("production").alias("production_mean"),
        avg("staging").alias("staging_mean"),
        avg(F.abs(col("production") - col("staging"))).alias("mean_abs_difference"),
    )


def evaluate_classifiers(
    examples: Examples, classifiers: Sequence[Classifier]
) -> DataFrame:
    """Compute all metrics for several classifiers in one scan of the examples, keyed by 0-based ``model_no``."""
    for classifier in classifiers:
        require_feature_count(classifier, len(examples.feature_names), "the examples")
    return evaluate(
        examples.scored_by([array(model.probability()) for model in classifiers]),
        ["model_no"],
    )


def evaluate_versions(examples: Examples, models: DataFrame) -> DataFrame:
    """Compute the five metrics for every model version. Models are loaded in small batches to limit memory use."""
    spark = models.sparkSession
    versions = list_model_versions(models)
    if not versions:
        raise LookupError("there are no saved models to evaluate")
    reports = []
    for start in range(0, len(versions), _MODELS_PER_SCAN):
        loaders = [
            partial(load_model, models, version)
            for version in versions[start : start + _MODELS_PER_SCAN]
        ]
        batch = run_concurrently(spark, loaders)
        metadata = [
            (model_no, model.version, model.classifier.family)
            for model_no, model in enumerate(batch)
        ]
        metadata_df = create_small_dataframe(
            spark, metadata, "model_no int, model_version bigint, model_family string"
        )
        metrics_df = evaluate_classifiers(
            examples, [model.classifier for model in batch]
        )
        reports.append(materialize(metadata_df.join(metrics_df, "model_no", "left")))
    report = reduce(DataFrame.union, reports).fillna(0, ["row_count", *METRICS[:-1]])
    return report.select("model_version", "model_family", "row_count", *METRICS)


def evaluate_by_indicator(examples: Examples, classifier: Classifier) -> DataFrame:
    """Compute the five metrics per category, using the rows where its ``cat__`` indicator is 1."""
    names = examples.feature_names
    require_feature_count(classifier, len(names), "the examples")
    indicators = nested_literal(
        [i for i, name in enumerate(names) if name.startswith("cat__")], "array<int>"
    )
    scored_df = examples.rows.withColumn("probability", classifier.probability())
    category_df = scored_df.withColumn("position", explode(indicators)).where(
        "get(features, position) = 1"
    )
    indicator = name_at(names, col("position")).alias("indicator")
    return evaluate(category_df, ["position"]).select(indicator, "row_count", *METRICS)


def require_feature_count(
    classifier: Classifier, feature_count: int, source: str
) -> None:
    """Raise ``ValueError`` unless the classifier expects ``feature_count`` features."""
    if feature_count != classifier.feature_count:
        raise ValueError(
            f"the model takes {classifier.feature_count} features, but {feature_count} come from {source}"
        )
