"""Document quality scoring using ordinal regression with a cumulative logit link.

Each text's score is a weighted sum of its hashed features. Ordered thresholds map the score to grades:
P(grade <= k) = sigmoid(threshold k - score). This gives each text an expected grade for ranking, and the
probability of meeting a minimum grade for filtering.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, octet_length, xxhash64

from txnscore.functions.columns import evaluate_once
from txnscore.llm.arrays import (
    to_binary_array,
    group_by_segment,
    offsets_to_segment_ids,
    to_struct_array,
    find_run_offsets,
    splitmix64_mix,
)
from txnscore.llm.corpus import (
    TEXT,
    nest_rows,
    unnest_rows,
    broadcast_by_value,
    make_text_udf,
    text_slices,
)
from txnscore.llm.lbfgs import minimize
from txnscore.llm.words import (
    NOT_ALPHANUMERIC,
    WHITESPACE,
    Words,
    concat_with_terminator,
)
from txnscore.schemas import DEFAULT_SEED, require_columns

MAX_GRADES = 100

_BUCKET_BITS = 20
_TRAINING_STEPS = 80
# Each text is tokenized twice (words and word shapes), so use smaller slices than other operators.
_SLICE_BYTES = 512 << 10
# Feature relevance is a z-score, smoothed by a pseudo-count of texts and capped at this many standard deviations.
_PRIOR_TEXTS = 8
_MAX_DEVIATIONS = 5
# A word shape keeps punctuation and collapses each run of capitals, digits or other letters to "A", "0" or "a".
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * 154,
)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A fitted model: ascending training ``grades``, the ``thresholds`` between them, and a weight per hash bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def fit_quality_model(
    labeled_df: DataFrame,
    max_training_rows: int = 20_000,
    max_training_bytes: int = 32 << 20,
    l2_penalty: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit a model on the ``text`` and numeric ``grade`` columns, skipping blank texts and missing grades.

    Whole texts are sampled by hash, up to ``max_training_rows`` rows or ``max_training_bytes`` of text.
    Rows are deduplicated on text and grade. ``l2_penalty`` is the L2 regularization strength.
    """
    sample = _sample_examples(labeled_df, max_training_rows, max_training_bytes, seed)
    grades, levels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) > MAX_GRADES:
        raise ValueError(f"there are more than {MAX_GRADES} different grades")
    weights = np.zeros(1 << _BUCKET_BITS, np.float32)
    thresholds = np.zeros(0)
    if len(grades) > 1:
        texts = sample["text"].combine_chunks()
        features = pa.concat_arrays(
            [
                _extract_feature_lists(texts[rows])
                for rows in text_slices(texts, _SLICE_BYTES)
            ]
        )
        buckets, values = (
            features.flatten().field(name).to_numpy() for name in ("bucket", "value")
        )
        is_active = np.bincount(buckets, minlength=len(weights)) > 0
        feature_ids = (np.cumsum(is_active) - 1)[buckets]
        row_sizes = features.value_lengths().to_numpy()
        scales = _relevance_scales(
            feature_ids, np.repeat((levels - levels.mean()) / levels.std(), row_sizes)
        )
        thresholds, scaled_weights = _train(
            row_sizes, feature_ids, values * scales[feature_ids], levels, l2_penalty
        )
        weights[is_active] = scaled_weights * scales
    return QualityModel(grades, thresholds, weights)


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (P(grade >= ``min_grade``)) and ``selected`` without a shuffle.

    A row is selected if its tail probability is at least ``min_probability``. Null or blank texts get a null
    expected grade and probability 0, and are never selected. The same applies to all texts if the model has no
    grades. All input rows are preserved, including duplicates and rows with null ids.
    """
    kernel = partial(
        _grade_batch,
        model=broadcast_by_value(docs.sparkSession, model),
        min_grade=min_grade,
    )
    grade_udf = make_text_udf(
        kernel, "struct<expected_grade: double, tail_probability: double>", _SLICE_BYTES
    )
    is_selected = isnotnull("graded.expected_grade") & (
        col("graded.tail_probability") >= min_probability
    )
    graded_df = nest_rows(docs).withColumn("graded", evaluate_once(grade_udf(TEXT)))
    return unnest_rows(graded_df, "graded.*", is_selected.alias("selected"))


def _sample_examples(
    labeled_df: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> pa.Table:
    """Collect the examples with the lowest hashes. A first scan finds the hash cutoff that satisfies both limits."""
    require_columns(labeled_df, ("text", "grade"), "the rated texts")
    typed_df = labeled_df.select(
        col("text").cast("string"), col("grade").cast("double")
    )
    is_valid = (octet_length("text") <= max_bytes) & col("text").rlike(r"\S")
    # Prevent predicate pushdown: below a join, the regex filter would also copy every unlabeled text.
    valid_df = (
        typed_df.where(F.abs("grade") < float("inf"))
        .withColumn("fits", evaluate_once(is_valid))
        .where("fits")
    )
    hashed_df = valid_df.withColumn("lot", xxhash64("text", "grade", lit(seed)))
    sizes_df = hashed_df.select("lot", octet_length("text").alias("size")).distinct()
    candidates = sizes_df.orderBy("lot").limit(max_rows).toArrow()
    hashes = candidates["lot"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy(), dtype=np.int64) <= max_bytes
    ]
    sample_df = hashed_df.where(
        col("lot") <= int(hashes[-1]) if len(hashes) else lit(False)
    ).distinct()
    return sample_df.toArrow().sort_by("lot")


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (text index, bucket, value) arrays, sorted by text. Blank texts have no features.

    The features are a text's words, its word shapes, and its binned length and type-token ratio (the fraction
    of distinct words).
    """
    words = Words.split(texts, NOT_ALPHANUMERIC, lower=True)
    shapes = _word_shapes(texts)
    word_text_idx, word_buckets, _ = _bucket_counts(words, 0)
    shape_text_idx, shape_buckets, shape_counts = _bucket_counts(shapes, 1)
    n_distinct = np.bincount(word_text_idx, minlength=len(texts))
    nonblank_idx = np.flatnonzero(shapes.counts)
    length_bin = np.log2(shapes.counts[nonblank_idx]).astype(np.int64)
    diversity_bin = (
        10 * n_distinct[nonblank_idx] // np.maximum(words.counts[nonblank_idx], 1)
    )
    bins = np.concatenate(
        [length_bin, 100 + diversity_bin, 1000 + 100 * diversity_bin + length_bin]
    ).astype(np.uint64)

    text_idx = np.concatenate([word_text_idx, shape_text_idx, np.tile(nonblank_idx, 3)])
    buckets = np.concatenate([word_buckets, shape_buckets, _hash_to_buckets(bins, 2)])
    values = [
        n_distinct[word_text_idx] ** -0.25,
        np.sqrt(shape_counts / shapes.counts[shape_text_idx]),
        np.ones(len(bins)),
    ]
    order = np.argsort(text_idx, kind="stable")
    return (
        text_idx[order],
        buckets[order],
        np.concatenate(values)[order].astype(np.float32),
    )


def _word_shapes(texts: pa.Array) -> Words:
    data, text_starts = concat_with_terminator(texts, b" ")
    symbols = np.frombuffer(data.translate(_WORD_SHAPE_TABLE), np.uint8)
    run_starts = find_run_offsets(symbols)[:-1]
    return Words.split(
        to_binary_array(symbols[run_starts], np.searchsorted(run_starts, text_starts)),
        WHITESPACE,
    )


def _hash_to_buckets(hashes: np.ndarray, namespace: int) -> np.ndarray:
    return (splitmix64_mix(hashes + namespace) >> (64 - _BUCKET_BITS)).view(np.int64)


def _bucket_counts(
    words: Words, namespace: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = np.sort(
        offsets_to_segment_ids(words.bounds) << _BUCKET_BITS
        | _hash_to_buckets(words.hashes(), namespace)
    )
    run_offsets = find_run_offsets(keys)
    return *np.divmod(keys[run_offsets[:-1]], 1 << _BUCKET_BITS), np.diff(run_offsets)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    text_idx, buckets, values = _extract_features(texts)
    return group_by_segment(
        to_struct_array(bucket=buckets, value=values), text_idx, len(texts)
    )


def _relevance_scales(
    feature_ids: np.ndarray, standardized_grades: np.ndarray
) -> np.ndarray:
    """Compute a scale factor per feature that increases with its association with the grade.

    Training on scaled features regularizes the relevant ones less, so a single predictive word can determine a
    grade. With a uniform penalty, the many rare words would overfit the sample.
    """
    z_scores = np.abs(np.bincount(feature_ids, standardized_grades)) / np.sqrt(
        np.bincount(feature_ids) + _PRIOR_TEXTS
    )
    return np.minimum(z_scores, _MAX_DEVIATIONS) ** 2


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def ordinal_loss(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of zero-based grade levels and its gradients w.r.t. scores and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = edges[levels] - scores
    upper = edges[levels + 1] - scores
    widths = np.diff(edges)[levels]
    # Compute sigmoid(upper) - sigmoid(lower) as a product to avoid catastrophic cancellation.
    loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(-np.expm1(-widths))
    width_term = np.exp(-widths) / -np.expm1(-widths)
    grad_upper = -_sigmoid(-upper) - width_term
    grad_lower = _sigmoid(lower) + width_term
    grad_edges = np.bincount(levels + 1, grad_upper, len(edges)) + np.bincount(
        levels, grad_lower, len(edges)
    )
    return loss.sum(), -grad_upper - grad_lower, grad_edges[1:-1]


def _train(
    row_sizes: np.ndarray,
    feature_ids: np.ndarray,
    values: np.ndarray,
    levels: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by penalized maximum likelihood. Softplus increments keep the thresholds ordered."""
    n_thresholds = levels.max()
    row_starts = np.cumsum(row_sizes) - row_sizes

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.cumsum(np.append(params[0], np.logaddexp(0, params[1:n_thresholds]))),
            params[n_thresholds:],
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack_params(params)
        scores = np.add.reduceat(weights[feature_ids] * values, row_starts)
        loss, grad_scores, grad_thresholds = ordinal_loss(scores, thresholds, levels)
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, _sigmoid(params[1:n_thresholds])
        )
        grad_weights = (
            np.bincount(feature_ids, np.repeat(grad_scores, row_sizes) * values)
            + l2_penalty * weights
        )
        return loss + l2_penalty / 2 * (weights @ weights), np.append(
            grad_increments, grad_weights
        )

    return unpack_params(
        minimize(
            objective, np.zeros(n_thresholds + feature_ids.max() + 1), _TRAINING_STEPS
        )
    )


def _grade_batch(texts: pa.Array, model: Broadcast, min_grade: float) -> pa.Array:
    fitted_model: QualityModel = model.value
    text_idx, buckets, values = _extract_features(texts)
    scores = np.bincount(text_idx, fitted_model.weights[buckets] * values, len(texts))
    ungraded = (np.bincount(text_idx, minlength=len(texts)) == 0) | (
        len(fitted_model.grades) == 0
    )
    survival_probs = _sigmoid(
        scores[:, None] - np.concatenate([[-np.inf], fitted_model.thresholds, [np.inf]])
    )
    expected = (
        -np.diff(survival_probs)[:, : len(fitted_model.grades)] @ fitted_model.grades
    )
    tail_prob = survival_probs[:, np.searchsorted(fitted_model.grades, min_grade)]
    return to_struct_array(
        expected_grade=pa.array(expected, mask=ungraded),
        tail_probability=np.where(ungraded, 0.0, tail_prob),
    )
