"""Model evaluation and champion selection from the logged holdout predictions of previous training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore.models.run_log import RECORD_KEY, RunLog, with_champion_records
from txnscore.operators.metrics import (
    METRICS,
    bounded_roc_auc,
    select_champions,
    evaluate,
    roc_points,
    threshold_metrics,
)
from txnscore.runtime import new_scratch_path
from txnscore.sources.tables import load_table

MODEL_KEY = ("run_id", "model_family")

# Computes all metrics over a table named ``cases``, grouped by ``{keys}``.
METRICS_SQL_TEMPLATE = """
SELECT {keys}, count(*) AS row_count,
       count(*) FILTER (is_high_risk = 1 AND probability > 0.5) AS tp,
       count(*) FILTER (is_high_risk = 0 AND probability > 0.5) AS fp,
       count(*) FILTER (is_high_risk = 1 AND probability <= 0.5) AS fn,
       count(*) FILTER (is_high_risk = 0 AND probability <= 0.5) AS tn,
       tp + fn AS positives, fp + tn AS negatives, (tp + tn) / row_count AS accuracy,
       if(tp = 0, 0, tp / (tp + fp)) AS "precision", if(tp = 0, 0, tp / (tp + fn)) AS recall,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score,
       (sum(is_high_risk * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM (SELECT *, (rank() OVER ranked + count(*) OVER ranked) / 2 AS mid_rank
      FROM cases WINDOW ranked AS (PARTITION BY {keys} ORDER BY probability))
GROUP BY {keys}
"""
RESULTS_SQL = f"""
cases AS (
    SELECT * FROM holdout_scores
    WHERE is_high_risk IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1),
results AS ({METRICS_SQL_TEMPLATE.format(keys="run_id, model_family")}),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY roc_auc DESC, model_family) AS place
    FROM results WHERE roc_auc IS NOT NULL)
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 for each model."""
    return threshold_metrics(_load_scores(spark, data_dir), MODEL_KEY)


CLASSIFICATION_METRICS_SQL = f"""
WITH {RESULTS_SQL}
SELECT run_id, model_family, row_count, tp, fp, fn, tn, accuracy, "precision", recall, f1_score FROM results
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC for each model."""
    return evaluate(_load_scores(spark, data_dir), MODEL_KEY).select(
        *MODEL_KEY, "positives", "negatives", "roc_auc"
    )


ROC_AUC_SQL = f"WITH {RESULTS_SQL} SELECT run_id, model_family, positives, negatives, roc_auc FROM results"


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC-AUC for each model, with guaranteed lower and upper bounds at most 0.002 apart."""
    return bounded_roc_auc(_load_scores(spark, data_dir), MODEL_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, including precision, for threshold selection."""
    return roc_points(_load_scores(spark, data_dir), MODEL_KEY)


ROC_CURVE_SQL = f"""
WITH {RESULTS_SQL},
points AS (
    SELECT DISTINCT run_id, model_family, probability AS threshold,
           (sum(is_high_risk) OVER flagged)::BIGINT AS tp, (sum(1 - is_high_risk) OVER flagged)::BIGINT AS fp
    FROM cases WINDOW flagged AS (PARTITION BY run_id, model_family ORDER BY probability DESC))
SELECT points.*, if(tp = 0, 0, tp / positives) AS recall, if(fp = 0, 0, fp / negatives) AS false_positive_rate,
       tp / (tp + fp) AS "precision"
FROM points JOIN (SELECT run_id, model_family, positives, negatives FROM results) USING (run_id, model_family)
"""


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the champion and runner-up models for each run by holdout ROC-AUC."""
    return select_champions(evaluate(_load_scores(spark, data_dir), MODEL_KEY))


CHAMPIONS_SQL = f"""
WITH {RESULTS_SQL}
SELECT best.run_id, best.model_family AS champion, best.roc_auc AS champion_auc,
       next.model_family AS runner_up, next.roc_auc AS runner_up_auc
FROM placed AS best LEFT JOIN placed AS next ON next.run_id = best.run_id AND next.place = 2
WHERE best.place = 1
"""


def log_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one record per candidate and an additional one per champion to the run log, then read it back."""
    run_log = RunLog(spark, new_scratch_path(spark, "runs"))
    run_log.append(
        with_champion_records(evaluate(_load_scores(spark, data_dir), MODEL_KEY))
    )
    return run_log.read().select(*RECORD_KEY, *METRICS)


RUN_RECORDS_SQL = f"""
WITH {RESULTS_SQL}
SELECT run_id, 'candidate' AS record_kind, model_family, accuracy, "precision", recall, f1_score, roc_auc FROM results
UNION ALL
SELECT run_id, 'champion', model_family, accuracy, "precision", recall, f1_score, roc_auc FROM placed WHERE place = 1
"""


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "holdout_scores")
