"""Gains tables and classification threshold selection for risk scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, try_divide

from txnscore.functions.numbers import safe_divide
from txnscore.operators.metrics import cumulative_counts
from txnscore.schemas import LABEL_COLUMN


def compute_gains_table(
    scores: DataFrame,
    group_cols: Sequence[str],
    label_col: str = LABEL_COLUMN,
    bands: int = 10,
) -> DataFrame:
    """Compare predicted and observed risk across score bands of roughly equal size. Band 1 has the highest scores.

    Tied scores are all assigned to the band of the first tied row, so some bands may be missing.
    ``captured_share`` is the cumulative share of positives in this band and all higher-risk bands.
    """
    row_count = col("positives") + col("negatives")
    band = expr(
        f"int((tp + fp - positives - negatives) * {bands:d} div (tp_total + fp_total) + 1)"
    )
    observed_rate = F.sum("positives") / F.sum(row_count)
    overall_rate = F.max("tp_total") / (F.max("tp_total") + F.max("fp_total"))
    return (
        cumulative_counts(scores, group_cols, label_col)
        .groupBy(*group_cols, band.alias("band"))
        .agg(
            F.sum(row_count).alias("row_count"),
            F.min("probability").alias("lowest_probability"),
            (F.sum(row_count * col("probability")) / F.sum(row_count)).alias(
                "mean_probability"
            ),
            observed_rate.alias("observed_rate"),
            try_divide(observed_rate, overall_rate).alias("lift"),
            try_divide(F.max("tp"), F.max("tp_total")).alias("captured_share"),
        )
    )


def find_best_thresholds(
    scores: DataFrame, group_cols: Sequence[str], label_col: str = LABEL_COLUMN
) -> DataFrame:
    """Return the Kolmogorov-Smirnov statistic, best F1 score and their thresholds for each group with both classes.

    Scores at or above a threshold are classified as positive. Ties are broken in favor of the highest threshold.
    """
    tp, fp, positives, negatives = map(col, ("tp", "fp", "tp_total", "fp_total"))
    metrics = {
        "ks": safe_divide(tp, positives) - safe_divide(fp, negatives),
        "f1": safe_divide(2 * tp, tp + fp + positives),
    }
    best_metrics = (
        cumulative_counts(scores, group_cols, label_col)
        .where((positives > 0) & (negatives > 0))
        .groupBy(*group_cols)
        .agg(
            *(
                F.max(struct(value.alias("value"), "probability")).alias(name)
                for name, value in metrics.items()
            )
        )
    )
    return best_metrics.select(
        *group_cols,
        col("ks.value").alias("ks_statistic"),
        col("ks.probability").alias("ks_threshold"),
        col("f1.value").alias("best_f1_score"),
        col("f1.probability").alias("f1_threshold"),
    )
