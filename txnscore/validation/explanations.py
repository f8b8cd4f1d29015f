"""Model explainability: weight of evidence per feature and reason codes for individual predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    log,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
)

from txnscore.functions.columns import nested_literal, evaluate_once, name_at
from txnscore.models.examples import Examples
from txnscore.models.logistic import LogisticModel
from txnscore.models.registry import SavedModel
from txnscore.models.scoring import with_feature_vector
from txnscore.operators.features import with_features
from txnscore.operators.metrics import prediction
from txnscore.operators.order_statistics import RankIndex, assign_band
from txnscore.schemas import LABEL_COLUMN

# Added to both class counts in every bin, so the weight of evidence stays finite for single-class bins.
_SMOOTHING = 0.5


def compute_weight_of_evidence(examples: Examples, num_bins: int = 10) -> DataFrame:
    """Compute each feature's weight of evidence (WoE) per quantile bin and its information value.

    WoE is the log of a bin's share of class 0 divided by its share of class 1, so a negative value
    means above-average risk. One-hot features always have one bin for 0 and one for 1.
    """
    exploded_df = examples.rows.select(
        LABEL_COLUMN, posexplode_outer("features").alias("series", "value")
    )
    one_hot_indices = [
        index
        for index, name in enumerate(examples.feature_names)
        if name.startswith("cat__")
    ]
    numeric_df = exploded_df.where(~col("series").isin(one_hot_indices)).withColumn(
        "weight", lit(1)
    )
    edges = RankIndex(numeric_df).band_edges(num_bins) | dict.fromkeys(
        one_hot_indices, [0.0]
    )

    bin_stats_df = exploded_df.groupBy(
        "series", assign_band(edges, col("series"), col("value")).alias("band")
    ).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count("*").alias("row_count"),
        F.sum(LABEL_COLUMN).alias("high_risk_rows"),
    )
    feature_window = Window.partitionBy("series")
    neg_share, pos_share = (
        (count + _SMOOTHING) / F.sum(count + _SMOOTHING).over(feature_window)
        for count in (col("row_count") - col("high_risk_rows"), col("high_risk_rows"))
    )
    woe_df = bin_stats_df.withColumns(
        {"weight_of_evidence": log(neg_share / pos_share), "gap": neg_share - pos_share}
    )
    return woe_df.select(
        name_at(examples.feature_names, col("series")).alias("feature_name"),
        *bin_stats_df.columns[1:],
        "weight_of_evidence",
        F.sum(col("gap") * col("weight_of_evidence"))
        .over(feature_window)
        .alias("information_value"),
    )


def compute_reason_codes(
    transactions: DataFrame, model: SavedModel, key: str = "row_id", top_n: int = 3
) -> DataFrame:
    """Return the inputs that most increased the score of each transaction a logistic model predicts as high risk.

    ``log_odds`` is an input's contribution relative to a baseline row, with numeric features at their
    training means and categorical features at their most frequent training values.
    """
    if not isinstance(model.classifier, LogisticModel):
        raise ValueError(
            f"only a logistic score is a sum of reasons, and version {model.version} is not one"
        )
    features_df = with_feature_vector(with_features(transactions), model)
    scored_df = features_df.select(
        key,
        "features",
        evaluate_once(model.classifier.probability()).alias("probability"),
    )
    ranked_contributions = sort_array(
        transform(_compute_log_odds_contributions(model), _with_position), asc=False
    )
    reasons_df = scored_df.where(prediction(col("probability")) == 1).select(
        key,
        "probability",
        posexplode(F.slice(ranked_contributions, 1, top_n)).alias("place", "reason"),
    )
    return reasons_df.where(col("reason.log_odds") > 0).select(
        key,
        "probability",
        (col("place") + 1).alias("reason_no"),
        name_at(model.preprocessor.input_columns, col("reason.position")).alias(
            "column_name"
        ),
        "reason.log_odds",
    )


def _compute_log_odds_contributions(model: SavedModel) -> Column:
    """Return an array of each input column's log-odds contribution, summed over its encoded features."""
    weights = model.classifier.weights
    preprocessor = model.preprocessor
    offset = len(preprocessor.numeric_features)
    input_specs = [
        {"positions": [position], "typical": 0.0} for position in range(offset)
    ]
    for feature in preprocessor.category_features:
        positions = dict(
            zip(
                feature.categories,
                range(offset, offset + len(feature.categories)),
                strict=True,
            )
        )
        baseline_weight = (
            weights[positions[feature.most_frequent]]
            if feature.most_frequent in positions
            else 0.0
        )
        input_specs.append(
            {"positions": list(positions.values()), "typical": baseline_weight}
        )
        offset += len(positions)

    weights_col = nested_literal(weights, "array<double>")
    return transform(
        nested_literal(
            input_specs, "array<struct<positions array<int>, typical double>>"
        ),
        lambda spec: aggregate(
            spec["positions"],
            -spec["typical"],
            lambda acc, i: acc + get(weights_col, i) * get("features", i),
        ),
    )


def _with_position(log_odds: Column, position: Column) -> Column:
    return struct(log_odds.alias("log_odds"), position.alias("position"))
