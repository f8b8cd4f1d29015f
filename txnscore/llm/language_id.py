"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are character n-grams, prefixes, suffixes and lexicon membership. Learned transition scores link
adjacent words, so code-switched text is labelled span by span. Training needs only document-level labels: runs
of words from different documents are concatenated into synthetic code-switched sequences.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    sequence,
    substring,
    try_element_at,
    xxhash64,
)

from txnscore.functions.columns import nested_literal, evaluate_once
from txnscore.llm.arrays import (
    lengths_to_offsets,
    group_by_segment,
    offsets_to_segment_ids,
    concat_ranges,
    to_struct_array,
    find_run_offsets,
    splitmix64_mix,
)
from txnscore.llm.corpus import (
    SLICE_BYTES,
    TEXT,
    nest_rows,
    unnest_rows,
    broadcast_by_value,
    make_text_udf,
)
from txnscore.llm.crf import forward_backward
from txnscore.llm.lbfgs import minimize
from txnscore.llm.words import NOT_LETTERS, Words, concat_with_terminator
from txnscore.schemas import DEFAULT_SEED, require_columns

UNDETERMINED = "und"
MAX_LANGUAGES = 200

_BUCKETS = 1 << 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_PASSAGE_BYTES = 500
_LEXICON_MIN_COUNT = 3
_MEAN_RUN_WORDS = 16
_CHAIN_WORDS = 64
_TRAINING_STEPS = 40
_RESULT_DDL = "struct<lang_pred: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>"


@dataclass(frozen=True, eq=False)
class LanguageTagger:
    """A fitted CRF. ``weights`` has one row per language and one column per hash bucket, then one per lexicon."""

    languages: tuple[str, ...]
    lexicons: tuple[pa.Array, ...]
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_tagger(
    labelled_docs: DataFrame,
    max_passages: int = 400,
    penalty: float = 5.0,
    seed: int = DEFAULT_SEED,
) -> LanguageTagger:
    """Fit a tagger on the ``text`` and ``lang`` columns, skipping rows where either is null.

    Training uses at most ``max_passages`` deduplicated 500-byte passages per language, sampled by hash from
    anywhere in its texts. Memory use scales with the number of sampled words times the number of languages,
    so lower the limit when there are dozens of languages. ``penalty`` is the L2 regularization strength.
    """
    sample = _sample_passages(labelled_docs, max_passages, seed).sort_by(
        [("lang", "ascending"), ("text", "ascending")]
    )
    encoded_langs = sample["lang"].combine_chunks().dictionary_encode()
    n_langs = len(encoded_langs.dictionary)
    words, positions, vocabulary, word_ids = _extract_alphabetic_words(
        sample["text"].combine_chunks()
    )
    labels = encoded_langs.indices.to_numpy()[words.text_of(positions)]
    counts = np.bincount(
        labels * len(vocabulary) + word_ids, minlength=n_langs * len(vocabulary)
    )
    lexicons = tuple(
        vocabulary.filter(row >= _LEXICON_MIN_COUNT)
        for row in counts.reshape(n_langs, len(vocabulary))
    )

    weights = np.zeros((n_langs, _BUCKETS + n_langs), np.float32)
    transitions = np.zeros((n_langs, n_langs))
    if len(word_ids):
        feature_rows, feature_cols = _extract_features(vocabulary, lexicons)
        used_cols, feature_cols = np.unique(feature_cols, return_inverse=True)
        order = _code_switched_order(len(word_ids), np.random.default_rng(seed))
        weights[:, used_cols], transitions = _train(
            feature_rows, feature_cols, word_ids[order], labels[order], n_langs, penalty
        )
    return LanguageTagger(
        tuple(encoded_langs.dictionary.to_pylist()), lexicons, weights, transitions
    )


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, computed from each row's full ``text`` without a shuffle.

    ``lang_pred`` is the language with the highest expected fraction of words, with ties broken alphabetically, and
    ``score`` is that fraction. ``spans`` lists single-language spans as half-open code point ranges. The result is
    ``und`` with score 0 if the text is null or has no letters, or if the tagger has no languages.
    """
    batch_fn = partial(
        _identify_batch, tagger=broadcast_by_value(docs.sparkSession, tagger)
    )
    # Inference memory scales with words times languages, so use smaller slices when there are many languages.
    identify_udf = make_text_udf(
        batch_fn, _RESULT_DDL, 8 * SLICE_BYTES // max(len(tagger.languages), 8)
    )
    predictions = nest_rows(docs).withColumn(
        "found", evaluate_once(identify_udf(make_valid_utf8(TEXT)))
    )
    return unnest_rows(predictions, "found.*")


def _sample_passages(
    labelled_docs: DataFrame, max_passages: int, seed: int
) -> pa.Table:
    require_columns(labelled_docs, ("text", "lang"), "the labelled texts")
    docs = labelled_docs.select(
        col("lang").cast("string"), col("text").cast("string").cast("binary")
    ).dropna()
    n_bytes = octet_length("text")
    counts = (
        docs.groupBy("lang")
        .agg(F.sum(ceil(n_bytes / _PASSAGE_BYTES)).alias("passages"))
        .where("passages > 0")
    )
    totals = dict(counts.limit(MAX_LANGUAGES + 1).collect())
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")

    # Sample twice the target fraction map-side, so the window that enforces the exact limit sees few rows.
    fractions = nested_literal(
        {lang: 2 * max_passages / total for lang, total in totals.items()},
        "map<string, double>",
    )
    starts = sequence(lit(1), greatest(n_bytes, lit(1)), lit(_PASSAGE_BYTES))
    sample_key = xxhash64("text_hash", "start", lit(seed)) / 2.0**64 + 0.5
    hashed = docs.where(n_bytes > 0).withColumn(
        "text_hash", evaluate_once(xxhash64("text"))
    )
    sampled = hashed.withColumn("start", explode(starts)).where(
        sample_key <= try_element_at(fractions, col("lang"))
    )
    passage = make_valid_utf8(
        substring("text", col("start"), _PASSAGE_BYTES).cast("string")
    )
    passages = sampled.select(
        "lang", sample_key.alias("lot"), passage.alias("text")
    ).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot", "text"))
    return (
        passages.withColumn("place", rank)
        .where(col("place") <= max_passages)
        .select("lang", "text")
        .toArrow()
    )


def _extract_alphabetic_words(
    texts: pa.Array,
) -> tuple[Words, np.ndarray, pa.Array, np.ndarray]:
    """Return all words, plus the positions, lowercase vocabulary and vocabulary IDs of those containing a letter."""
    words = Words.split(texts, NOT_LETTERS, lower=True)
    raw_vocab, raw_ids = words.vocabulary()
    raw_vocab = raw_vocab.cast(pa.large_string())
    positions = np.flatnonzero(
        pc.match_substring_regex(raw_vocab, r"\pL").to_numpy(zero_copy_only=False)[
            raw_ids
        ]
    )
    lowercased = pc.utf8_lower(raw_vocab).dictionary_encode()
    return (
        words,
        positions,
        lowercased.dictionary,
        lowercased.indices.to_numpy().astype(np.int64)[raw_ids[positions]],
    )


def _extract_features(
    vocabulary: pa.Array, lexicons: tuple[pa.Array, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row (vocabulary ID) and column indices of the sparse word-feature matrix."""
    # Pad each word with spaces so that n-grams at its boundaries represent prefixes and suffixes.
    padded_text = " " + concat_with_terminator(vocabulary, b"  ")[0].decode()
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")[:-1].astype(
        np.uint64
    )
    word_ids = offsets_to_segment_ids(
        lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy() + 2)
    )
    is_space = code_points == ord(" ")
    feature_rows = []
    feature_cols = []
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for offset in range(_MAX_AFFIX_LENGTH + 1):
        hashes = splitmix64_mix(hashes[:-1] + code_points[offset:])
        is_feature = (
            word_ids[: len(hashes)] == word_ids[offset:] if offset else ~is_space
        )
        if offset >= _MAX_NGRAM_LENGTH:
            is_feature &= is_space[: len(hashes)] | is_space[offset:]
        starts = np.flatnonzero(is_feature)
        feature_rows.append(word_ids[starts])
        feature_cols.append((hashes[starts] & (_BUCKETS - 1)).view(np.int64))
    for lang_id, lexicon in enumerate(lexicons):
        feature_rows.append(
            np.flatnonzero(pc.is_in(vocabulary, lexicon).to_numpy(zero_copy_only=False))
        )
        feature_cols.append(np.full(len(feature_rows[-1]), _BUCKETS + lang_id))
    return np.concatenate(feature_rows), np.concatenate(feature_cols)


def _emission_scores(
    weights: np.ndarray, feature_rows: np.ndarray, feature_cols: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(feature_rows, w[feature_cols]) for w in weights]
    ).astype(weights.dtype)


def _code_switched_order(n_words: int, rng: np.random.Generator) -> np.ndarray:
    """Simulate code-switching by splitting word indices into random-length runs and shuffling the runs."""
    run_offsets = find_run_offsets(np.cumsum(rng.random(n_words) < 1 / _MEAN_RUN_WORDS))
    run_order = rng.permutation(len(run_offsets) - 1)
    return concat_ranges(run_offsets[run_order], np.diff(run_offsets)[run_order])


def _train(
    feature_rows: np.ndarray,
    feature_cols: np.ndarray,
    word_ids: np.ndarray,
    labels: np.ndarray,
    n_langs: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transition scores by maximizing the L2-regularized conditional log-likelihood."""
    chain_offsets = np.append(np.arange(0, len(word_ids), _CHAIN_WORDS), len(word_ids))
    non_initial = np.flatnonzero(np.arange(len(word_ids)) % _CHAIN_WORDS)
    transition_counts = np.bincount(
        labels[non_initial - 1] * n_langs + labels[non_initial], minlength=n_langs**2
    ).reshape(n_langs, n_langs)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[n_langs**2 :].reshape(n_langs, -1), params[
            : n_langs**2
        ].reshape(n_langs, n_langs)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack(params)
        scores = _emission_scores(weights, feature_rows, feature_cols)
        posterior = forward_backward(scores, word_ids, chain_offsets, transitions)
        loss = (
            posterior.log_normalizer
            - scores[word_ids, labels].sum()
            - (transitions * transition_counts).sum()
        )
        score_grads = [
            np.bincount(word_ids, posterior.labels[:, label] - (labels == label))
            for label in range(n_langs)
        ]
        weight_grads = [
            np.bincount(feature_cols, grad[feature_rows]) for grad in score_grads
        ]
        gradient = np.concatenate(
            [(posterior.transitions - transition_counts).ravel(), *weight_grads]
        )
        return loss + penalty / 2 * (params @ params), gradient + penalty * params

    return unpack(
        minimize(
            objective,
            np.zeros(n_langs * (n_langs + feature_cols.max() + 1)),
            _TRAINING_STEPS,
        )
    )


def _identify_batch(texts: pa.Array, tagger: Broadcast) -> pa.Array:
    model = tagger.value
    words, positions, vocabulary, word_ids = _extract_alphabetic_words(texts)
    if model.languages and len(positions):
        scores = _emission_scores(
            model.weights, *_extract_features(vocabulary, model.lexicons)
        )
        marginals = forward_backward(
            scores,
            word_ids,
            np.searchsorted(positions, words.bounds),
            model.transitions,
        ).labels
    else:
        positions, marginals = positions[:0], np.zeros((0, 1))
    lang_names = pa.array([*model.languages, UNDETERMINED])
    text_offsets = np.searchsorted(positions, words.bounds)
    text_ids = offsets_to_segment_ids(text_offsets)
    word_counts = np.diff(text_offsets)
    labels = marginals.argmax(axis=1)
    lang_fractions = np.stack(
        [np.bincount(text_ids, column, len(texts)) for column in marginals.T]
    ) / np.maximum(word_counts, 1)

    run_offsets = find_run_offsets(text_ids, labels)
    starts, ends = words.character_spans(
        positions[run_offsets[:-1]], positions[run_offsets[1:] - 1] + 1
    )
    spans = to_struct_array(
        start=starts, end=ends, lang=lang_names.take(labels[run_offsets[:-1]])
    )
    return to_struct_array(
        lang_pred=lang_names.take(
            np.where(
                word_counts > 0, lang_fractions.argmax(axis=0), len(model.languages)
            )
        ),
        score=lang_fractions.max(axis=0).clip(0, 1).round(6),
        spans=group_by_segment(spans, text_ids[run_offsets[:-1]], len(texts)),
    )
