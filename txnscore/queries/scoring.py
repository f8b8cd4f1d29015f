"""Queries for scoring transactions and feature rows with saved models, and for evaluating those models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore.models.examples import Examples
from txnscore.models.forest import ForestModel
from txnscore.models.registry import PRODUCTION, STAGING, load_model
from txnscore.models.scoring import (
    SCORE_COLUMNS,
    compare_decisions,
    evaluate_by_indicator,
    evaluate_versions,
    score_feature_table,
)
from txnscore.operators.drift import numeric_shift
from txnscore.operators.features import with_features
from txnscore.plans.incremental import upsert_scores
from txnscore.plans.score import score
from txnscore.queries.customers import FEATURES_SQL_TEMPLATE
from txnscore.queries.evaluation import METRICS_SQL_TEMPLATE
from txnscore.queries.preprocessing import VECTOR_SQL, build_unpivot_sql
from txnscore.runtime import new_scratch_path, ensure_parallelism
from txnscore.schemas import NUMERIC_FEATURES
from txnscore.sources.tables import load_table, get_table_path
from txnscore.streaming.arrivals import create_table_stream_source
from txnscore.streaming.transactions import read_delivery_scores, score_deliveries

PRODUCTION_VERSION_SQL = (
    "(SELECT max(model_version) FROM saved_models WHERE model_stage = 'Production')"
)
_STAGING_VERSION_SQL = (
    "(SELECT max(model_version) FROM saved_models WHERE model_stage = 'Staging')"
)

# CTEs that score the ``vectors`` table (id, model_version, features, ...) and expose the result as ``scored``.
SCORED_SQL = """
nodes AS (
    SELECT model_version, tree_no, generate_subscripts(tree, 1) - 1 AS node_no, unnest(tree, recursive := true)
    FROM (SELECT model_version, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM saved_models)),
entries AS MATERIALIZED (
    SELECT id, model_version, generate_subscripts(features, 1) - 1 AS feature, unnest(features) AS x FROM vectors),
walk AS (
    SELECT id, model_version, tree_no, node_no
    FROM vectors JOIN (SELECT * FROM nodes WHERE node_no = 0) USING (model_version) WHERE features IS NOT NULL
    UNION ALL
    SELECT id, model_version, tree_no, if(x <= threshold, low, high)
    FROM walk JOIN nodes USING (model_version, tree_no, node_no) LEFT JOIN entries USING (id, model_version, feature)
    WHERE feature IS NOT NULL),
probabilities AS (
    SELECT id, model_version, list_reduce(list(share ORDER BY tree_no), lambda a, b: a + b) / count(*) AS probability
    FROM walk JOIN nodes USING (model_version, tree_no, node_no) WHERE feature IS NULL GROUP BY id, model_version
    UNION ALL
    SELECT id, model_version, 1 / (1 + exp(-(intercept + list_dot_product(weights, features))))
    FROM vectors JOIN saved_models USING (model_version) WHERE model_family = 'logistic'),
scored AS (
    SELECT *, (probability > 0.5)::INT AS prediction FROM vectors LEFT JOIN probabilities USING (id, model_version))
"""
TRANSACTION_VECTORS_SQL_TEMPLATE = f"""
vectors AS (
    SELECT row_id AS id, row_id, batch_id, customer_id, transaction_date, model_version, {VECTOR_SQL} AS features
    FROM ({FEATURES_SQL_TEMPLATE.format(table="new_txns", keys="{keys}")}),
         (SELECT * EXCLUDE (trees) FROM saved_models WHERE model_version IN ({{versions}})))
"""
_BATCH_VECTORS_SQL = TRANSACTION_VECTORS_SQL_TEMPLATE.format(
    keys="customer_id", versions=PRODUCTION_VERSION_SQL
)
_DELIVERY_VECTORS_SQL = TRANSACTION_VECTORS_SQL_TEMPLATE.format(
    keys="batch_id, customer_id", versions=PRODUCTION_VERSION_SQL
)
_ROW_VECTORS_SQL = """
vectors AS (
    SELECT row_id AS id, is_high_risk, model_version,
           if(list_bool_and([isfinite(x) FOR x IN vector]), vector, NULL) AS features
    FROM (SELECT row_id, is_high_risk, list_value(*COLUMNS('^(num|cat)__')) AS vector FROM feature_rows),
         (SELECT model_version FROM saved_models WHERE {})
)
"""


def score_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new transactions in a single batch with the production model and return the stored scores."""
    input_path = get_table_path(data_dir, "new_txns")
    models_path = get_table_path(data_dir, "saved_models")
    return score(
        spark, input_path, models_path, new_scratch_path(spark, "scores")
    ).select("row_id", "customer_id", *SCORE_COLUMNS)


BATCH_SCORES_SQL = f"""
WITH RECURSIVE {_BATCH_VECTORS_SQL}, {SCORED_SQL}
SELECT row_id, customer_id, model_version, probability, prediction FROM scored
"""


def score_deliveries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new transactions, score each delivery (``batch_id``) independently, and return the stored scores."""
    work_dir = new_scratch_path(spark, "delivery-scores")
    source = create_table_stream_source(data_dir, "new_txns")
    models_path = get_table_path(data_dir, "saved_models")
    score_deliveries(
        spark, source, models_path, f"{work_dir}/scores", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return read_delivery_scores(spark, f"{work_dir}/scores")


DELIVERY_SCORES_SQL = f"""
WITH RECURSIVE {_DELIVERY_VECTORS_SQL}, {SCORED_SQL}
SELECT row_id, batch_id, customer_id, model_version, probability, prediction FROM scored
"""


def upsert_latest_customer_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scores from each delivery in order and return the latest stored score for each customer."""
    input_path = get_table_path(data_dir, "new_txns")
    models_path = get_table_path(data_dir, "saved_models")
    return upsert_scores(
        spark, input_path, models_path, new_scratch_path(spark, "latest-scores")
    )


LATEST_SCORES_SQL = f"""
WITH RECURSIVE {_DELIVERY_VECTORS_SQL}, {SCORED_SQL}
SELECT customer_id, row_id, batch_id, transaction_date, model_version, probability, prediction
FROM scored WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC NULLS LAST, row_id DESC) = 1
"""


def compare_staging_to_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staging and production model predictions on new transactions."""
    models = load_table(spark, data_dir, "saved_models")
    production_model = load_model(models, stage=PRODUCTION)
    staging_model = load_model(models, stage=STAGING)
    return compare_decisions(
        load_table(spark, data_dir, "new_txns"), production_model, staging_model
    )


_BOTH_VERSIONS_SQL = f"{PRODUCTION_VERSION_SQL}, {_STAGING_VERSION_SQL}"
DECISION_COMPARISON_SQL = f"""
WITH RECURSIVE {TRANSACTION_VECTORS_SQL_TEMPLATE.format(keys="customer_id", versions=_BOTH_VERSIONS_SQL)},
{SCORED_SQL}
SELECT p.prediction AS production_prediction, s.prediction AS staging_prediction, count(*) AS row_count,
       count(DISTINCT p.customer_id) AS customers, avg(p.probability) AS production_mean,
       avg(s.probability) AS staging_mean, avg(abs(p.probability - s.probability)) AS mean_abs_difference
FROM scored AS p JOIN scored AS s USING (id)
WHERE p.model_version = {PRODUCTION_VERSION_SQL} AND s.model_version = {_STAGING_VERSION_SQL}
GROUP BY ALL
"""


def feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure numeric feature drift for each delivery against the production model's training statistics."""
    model = load_model(load_table(spark, data_dir, "saved_models"), stage=PRODUCTION)
    features_df = with_features(
        load_table(spark, data_dir, "new_txns"), within=["batch_id"]
    )
    return numeric_shift(features_df, model.preprocessor, ["batch_id"])


FEATURE_SHIFT_SQL = f"""
WITH featured AS ({FEATURES_SQL_TEMPLATE.format(table="new_txns", keys="batch_id, customer_id")}),
trained AS (
    SELECT unnest(numeric_features, recursive := true) FROM saved_models WHERE model_version = {PRODUCTION_VERSION_SQL})
SELECT batch_id, column_name, count(*) AS row_count, count(*) - count(cell) AS filled_rows,
       avg((coalesce(cell, median) - mean) / scale) AS scaled_mean,
       stddev_pop((coalesce(cell, median) - mean) / scale) AS scaled_std_dev
FROM ({build_unpivot_sql("featured", NUMERIC_FEATURES)}) JOIN trained USING (column_name)
GROUP BY ALL
"""


def score_with_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all feature rows with the latest saved forest model."""
    model = load_model(
        load_table(spark, data_dir, "saved_models"), family=ForestModel.family
    )
    features_df = ensure_parallelism(load_table(spark, data_dir, "feature_rows"))
    return score_feature_table(features_df, model).select("row_id", *SCORE_COLUMNS)


_NEWEST_FOREST_SQL = "model_version = (SELECT max(model_version) FROM saved_models WHERE model_family = 'forest')"
FOREST_SCORES_SQL = f"""
WITH RECURSIVE {_ROW_VECTORS_SQL.format(_NEWEST_FOREST_SQL)}, {SCORED_SQL}
SELECT id AS row_id, model_version, probability, prediction FROM scored
"""


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and ROC AUC for each saved model version on labelled feature rows."""
    examples = Examples.from_table(
        ensure_parallelism(load_table(spark, data_dir, "feature_rows"))
    )
    return evaluate_versions(examples, load_table(spark, data_dir, "saved_models"))


SAVED_MODEL_METRICS_SQL = f"""
WITH RECURSIVE {_ROW_VECTORS_SQL.format("true")}, {SCORED_SQL},
cases AS (SELECT * FROM scored WHERE is_high_risk IN (0, 1) AND features IS NOT NULL)
SELECT model_version, model_family, row_count, accuracy, "precision", recall, f1_score, roc_auc
FROM ({METRICS_SQL_TEMPLATE.format(keys="model_version")}) JOIN saved_models USING (model_version)
"""


def metrics_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's classification metrics for each gender, education and marital status group."""
    model = load_model(load_table(spark, data_dir, "saved_models"), stage=PRODUCTION)
    return evaluate_by_indicator(
        Examples.from_table(load_table(spark, data_dir, "feature_rows")),
        model.classifier,
    )


GROUP_METRICS_SQL = f"""
WITH RECURSIVE {_ROW_VECTORS_SQL.format(f"model_version = {PRODUCTION_VERSION_SQL}")}, {SCORED_SQL},
members AS (
    SELECT row_id AS id, indicator
    FROM (UNPIVOT feature_rows ON COLUMNS('^cat__') INTO NAME indicator VALUE flag) WHERE flag = 1),
cases AS (SELECT * FROM scored JOIN members USING (id) WHERE is_high_risk IN (0, 1) AND features IS NOT NULL)
SELECT indicator, row_count, accuracy, "precision", recall, f1_score, roc_auc
FROM ({METRICS_SQL_TEMPLATE.format(keys="indicator")})
"""
