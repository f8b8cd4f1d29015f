"""Binary classification metrics, computed for any number of models at once.

Inputs are scored rows, with ``probability`` and a label, and the grouping columns that identify each
model. Rows without a 0/1 label or a probability in [0, 1] are ignored. Class 1 is the positive class.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    floor,
    isnotnull,
    lit,
    log,
    log1p,
    row_number,
    try_divide,
    when,
)

from txnscore.functions.columns import evaluate_once, named
from txnscore.functions.numbers import safe_divide
from txnscore.operators import score_blocks
from txnscore.operators.joins import lookup_join, slice_size
from txnscore.operators.ranking import (
    SLICE,
    assign_range_slices,
    running_totals,
    exclusive_running_sum,
)
from txnscore.operators.splits import filter_labelled
from txnscore.runtime import materialize
from txnscore.schemas import LABEL_COLUMN

cloudpickle.register_pickle_by_value(score_blocks)

THRESHOLD = 0.5
CONFUSION = ("tp", "fp", "fn", "tn")
METRICS = ("accuracy", "precision", "recall", "f1_score", "roc_auc")

# The log-odds of a double lie within [-745, 745], which bounds the number of bins per group.
_BINS_PER_LOG_ODDS = 512
# Packed scores take 12 bytes each, so a task can sort this many without spilling.
_SCORES_PER_TASK = 5_000_000
_SAMPLES_PER_SLICE = 50
_MAX_SLICES = 1024


def prediction(probability: Column) -> Column:
    """Return 1 if the probability exceeds the threshold, 0 if it does not, and null if it is null."""
    return (probability > THRESHOLD).cast("int")


def threshold_metrics(
    scores: DataFrame, groups: Sequence[str], label: str = LABEL_COLUMN
) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 in a single aggregation."""
    counts = _cases(scores, groups, label).groupBy(*groups).agg(*_confusion_counts())
    return _with_rates(counts).select(*groups, "row_count", *CONFUSION, *METRICS[:-1])


def evaluate(
    scores: DataFrame, groups: Sequence[str], label: str = LABEL_COLUMN
) -> DataFrame:
    """Compute :func:`threshold_metrics`, class counts and the exact ``roc_auc``, which is null if a class is absent.

    AUC is the fraction of (positive, negative) pairs that are ranked correctly, with ties counting half.
    Pairs are never materialized: they are counted within range slices of the distinct scores, and then
    across slices from the slice totals.
    """
    sliced = assign_range_slices(
        _count_by_score(_cases(scores, groups, label), groups), col("probability")
    )
    within_slices = sliced.withColumn(
        "credit",
        _concordance_score([*groups, SLICE], "probability", ties=col("negatives")),
    )
    slice_totals = within_slices.groupBy(*groups, SLICE).agg(
        *_sums("positives", "negatives", "credit"), *_confusion_counts()
    )
    across_slices = slice_totals.withColumn(
        "credit", col("credit") + _concordance_score(groups, SLICE, ties=lit(0))
    )
    totals = across_slices.groupBy(*groups).agg(
        *_sums("positives", "negatives", "credit", *CONFUSION)
    )
    return (
        _with_rates(totals)
        .withColumn("roc_auc", _auc_from_concordance(col("credit")))
        .drop("credit")
    )


def roc_auc_by_position(
    df: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    num_trials: int,
    positions: int,
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Compute the exact ``roc_auc`` of :func:`evaluate` per ``trial`` and ``position``, for rows with many scores each.

    ``score`` expands each row into ``num_trials`` rows with the label, a ``trial`` number and a ``scores`` array. It is
    applied first to a sample, to find boundaries for slices of similar size, and then to all rows, so ``df`` should be
    materialized. Scores are shuffled once, in packed blocks rather than one row per score.
    """

    def score_sample(sample: DataFrame) -> DataFrame:
        return score(sample).select("scores")

    def pack_scores(boundaries: np.ndarray) -> DataFrame:
        scored = filter_labelled(score(df), label).select(
            "trial", named(label).cast("int").alias("label"), "scores"
        )
        return scored.mapInArrow(
            partial(score_blocks.packed, boundaries), score_blocks.BLOCKS_DDL
        )

    return roc_auc_of_blocks(df, score_sample, pack_scores, num_trials, positions)


def roc_auc_of_blocks(
    df: DataFrame,
    score_sample: Callable[[DataFrame], DataFrame],
    pack_scores: Callable[[np.ndarray], DataFrame],
    num_trials: int,
    positions: int,
) -> DataFrame:
    """Compute :func:`roc_auc_by_position` from packed blocks, so that callers can score and pack in the same task.

    ``score_sample`` returns a single column of score arrays, ordered by position, for a sample of the materialized
    ``df``. ``pack_scores`` returns the score blocks for all rows, split at the given boundaries.
    """
    num_rows = df.count()
    num_slices = min(math.ceil(num_rows / slice_size(df)), _MAX_SLICES)
    boundaries = np.empty((positions, 0))
    if num_slices > 1:
        sample = score_sample(
            df.sample(min(1.0, _SAMPLES_PER_SLICE * num_slices / num_rows), seed=0)
        ).toArrow()
        sample_scores = (
            sample[0]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, positions)
        )
        stride = len(sample_scores) // num_slices + 1
        boundaries = np.sort(np.nan_to_num(sample_scores).clip(0, 1), axis=0)[
            stride::stride
        ].T.copy()

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    groups = ["trial", "position"]
    partitioned = pack_scores(boundaries).repartition(
        max(parallelism, num_rows * num_trials * positions // _SCORES_PER_TASK),
        *groups,
        "slice",
    )
    slice_totals = partitioned.groupBy(*groups, "slice").applyInArrow(
        score_blocks.count_pairs, score_blocks.SLICES_DDL
    )
    across_slices = slice_totals.withColumn(
        "credit", col("credit") + _concordance_score(groups, "slice", ties=lit(0))
    )
    totals = across_slices.groupBy(*groups).agg(
        *_sums("positives", "negatives", "credit")
    )
    return totals.select(*groups, _auc_from_concordance(col("credit")).alias("roc_auc"))


def cumulative_counts(
    scores: DataFrame, groups: Sequence[str], label: str = LABEL_COLUMN
) -> DataFrame:
    """Return one row per group and distinct ``probability``, with its ``positives`` and ``negatives`` counts.

    ``tp`` and ``fp`` are the cumulative counts at or above that score; ``tp_total`` and ``fp_total`` are group totals.
    """
    counts = _count_by_score(_cases(scores, groups, label), groups)
    sums = {"tp": "positives", "fp": "negatives"}
    return running_totals(counts, groups, col("probability"), sums, descending=True)


def roc_points(
    scores: DataFrame, groups: Sequence[str], label: str = LABEL_COLUMN
) -> DataFrame:
    """Compute recall, false positive rate and precision per ``threshold``, predicting positive at or above it."""
    tp, fp = col("tp"), col("fp")
    return cumulative_counts(scores, groups, label).select(
        *groups,
        col("probability").alias("threshold"),
        tp,
        fp,
        safe_divide(tp, col("tp_total")).alias("recall"),
        safe_divide(fp, col("fp_total")).alias("false_positive_rate"),
        safe_divide(tp, tp + fp).alias("precision"),
    )


def bounded_roc_auc(
    scores: DataFrame,
    groups: Sequence[str],
    label: str = LABEL_COLUMN,
    max_gap: float = 0.002,
) -> DataFrame:
    """Estimate ROC AUC with guaranteed lower and upper bounds at most ``max_gap`` apart.

    A single scan bins the scores by log-odds. Only pairs in the same bin have an unknown order: the
    lower bound counts them as discordant and the upper bound as concordant. Models whose bounds are
    too far apart fall back to the exact computation.
    """
    score = col("probability")
    log_odds_bin = floor((log(score) - log1p(-score)) * _BINS_PER_LOG_ODDS)
    bins = (
        _cases(scores, groups, label)
        .groupBy(*groups, log_odds_bin, score == 1)
        .agg(
            *_sums("positives", "negatives"),
            F.min(score).alias("least"),
            F.max(score).alias("greatest"),
        )
    )
    tied_negatives = when(col("least") == col("greatest"), col("negatives"))
    concordance = bins.withColumns(
        {
            "low": _concordance_score(
                groups, "least", ties=coalesce(tied_negatives, lit(0))
            ),
            "high": _concordance_score(
                groups, "least", ties=coalesce(tied_negatives, 2 * col("negatives"))
            ),
        }
    )
    low = _auc_from_concordance(col("low"))
    high = _auc_from_concordance(col("high"))
    base_columns = [*groups, "positives", "negatives"]
    bounds = materialize(
        concordance.groupBy(*groups)
        .agg(*_sums("positives", "negatives", "low", "high"))
        .select(
            *base_columns,
            ((low + high) / 2).alias("roc_auc"),
            low.alias("auc_low"),
            high.alias("auc_high"),
        )
    )

    exceeds_max_gap = coalesce(col("auc_high") - col("auc_low") > max_gap, lit(False))
    fallback_groups = bounds.where(exceeds_max_gap).select(
        *groups, lit(True).alias("crowded")
    )
    if fallback_groups.isEmpty():
        return bounds
    fallback_scores = (
        lookup_join(scores, fallback_groups, groups).where("crowded")
        if groups
        else scores
    )
    exact = evaluate(fallback_scores, groups, label).select(
        *base_columns, "roc_auc", "roc_auc", "roc_auc"
    )
    return bounds.where(~exceeds_max_gap).union(exact)


def rank_candidates(results: DataFrame) -> DataFrame:
    """Add ``place``, each candidate's rank by ``roc_auc`` within its run, or null if its AUC is null.

    Ties are broken by ``model_family`` in code point order, so logistic regression has to be strictly
    better than the random forest to rank above it.
    """
    window = Window.partitionBy("run_id").orderBy(
        desc_nulls_last("roc_auc"), "model_family"
    )
    return results.withColumn(
        "place", when(isnotnull("roc_auc"), row_number().over(window))
    )


def select_champions(results: DataFrame) -> DataFrame:
    """Return the best candidate and the runner-up for each run."""
    aggregates = [
        F.max(when(col("place") == rank, col(column))).alias(prefix + suffix)
        for rank, prefix in ((1, "champion"), (2, "runner_up"))
        for column, suffix in (("model_family", ""), ("roc_auc", "_auc"))
    ]
    return (
        rank_candidates(results)
        .where(col("place") <= 2)
        .groupBy("run_id")
        .agg(*aggregates)
    )


def _cases(scores: DataFrame, groups: Sequence[str], label: str) -> DataFrame:
    positive = named(label).cast("bigint")
    score = evaluate_once(col("probability")).alias("probability")
    labelled = filter_labelled(scores, label).select(
        *groups, score, positive.alias("positives")
    )
    return labelled.where("probability BETWEEN 0 AND 1").withColumn(
        "negatives", 1 - col("positives")
    )


def _count_by_score(labelled: DataFrame, groups: Sequence[str]) -> DataFrame:
    return labelled.groupBy(*groups, "probability").agg(
        *_sums("positives", "negatives")
    )


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _confusion_counts() -> list[Column]:
    predicted = prediction(col("probability"))
    positives = col("positives")
    negatives = col("negatives")
    cells = (
        predicted * positives,
        predicted * negatives,
        (1 - predicted) * positives,
        (1 - predicted) * negatives,
    )
    return [
        F.sum(cell).alias(name) for name, cell in zip(CONFUSION, cells, strict=True)
    ]


def _with_rates(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(col, CONFUSION)
    row_count = tp + fp + fn + tn
    return counts.withColumns(
        {
            "row_count": row_count,
            "accuracy": safe_divide(tp + tn, row_count),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1_score": safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def _concordance_score(groups: Sequence[str], order: str, ties: Column) -> Column:
    """Return a row's concordance score: for each positive, 2 per lower-ranked negative plus ``ties``.

    The number of pairs can overflow a 64-bit integer, so the result is an exact decimal.
    """
    return _to_decimal("positives") * _to_decimal(
        2 * exclusive_running_sum("negatives", groups, [order]) + ties
    )


def _auc_from_concordance(credit: Column) -> Column:
    num_pairs = _to_decimal("positives") * _to_decimal("negatives")
    return try_divide(credit.cast("double"), 2 * num_pairs.cast("double"))


def _to_decimal(count: Column | str) -> Column:
    return (col(count) if isinstance(count, str) else count).cast("decimal(18,0)")
