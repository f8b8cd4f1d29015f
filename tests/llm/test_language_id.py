"""Test the conditional random field against path enumeration, and the tagger on unseen and code-switched text."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.samples import collect_by_key
from txnscore.llm.crf import forward_backward
from txnscore.llm.language_id import (
    UNDETERMINED,
    fit_language_tagger,
    identify_languages,
)
from txnscore.llm.queries import document_languages
from txnscore.runtime import create_small_dataframe
from txnscore.sources.tables import load_table

# Three synthetic languages. All of them share the word "la".
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru", "se"],
    "bb": ["sch", "ung", "ei", "pf", "ör"],
    "cc": ["да", "но", "жи", "ст"],
}


def random_sentence(rng: random.Random, lang: str, n_words: int) -> str:
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return " ".join("la" if i % 5 == 2 else word for i, word in enumerate(words))


def make_labelled_df(spark, rows):
    return create_small_dataframe(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(9)
    rows = [
        (random_sentence(rng, lang, 300), lang) for lang in SYLLABLES for _ in range(12)
    ]
    return [*rows, *[rows[0]] * 20, (None, "dd"), ("", "dd"), ("unlabelled", None)]


@pytest.fixture(scope="module")
def tagger(spark, training_rows):
    return fit_language_tagger(make_labelled_df(spark, training_rows), max_passages=20)


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(10)
    scores = 3 * rng.normal(size=(5, 3))
    transitions = rng.normal(size=(3, 3))
    symbols = rng.integers(5, size=11)
    offsets = np.array([0, 3, 3, 4, 8, 11])
    label_marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    log_normalizer = 0.0
    for start, stop in zip(offsets, offsets[1:]):
        paths = [np.array(path, int) for path in product(range(3), repeat=stop - start)]
        weights = np.exp(
            [
                scores[symbols[start:stop], p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        log_normalizer += np.log(weights.sum())
        for path, prob in zip(paths, weights / weights.sum()):
            label_marginals[np.arange(start, stop), path] += prob
            np.add.at(transition_counts, (path[:-1], path[1:]), prob)

    posterior = forward_backward(scores, symbols, offsets, transitions)
    np.testing.assert_allclose(posterior.labels, label_marginals)
    np.testing.assert_allclose(posterior.transitions, transition_counts)
    assert posterior.log_normalizer == pytest.approx(log_normalizer)


def test_detects_code_switching_and_tags_shared_words_by_context(spark, tagger):
    rng = random.Random(11)
    segments = [
        (lang, random_sentence(rng, lang, n_words))
        for lang, n_words in (("cc", 10), ("aa", 30), ("bb", 10))
    ]
    text = "12, " + ". ".join(segment for _, segment in segments).upper()
    (row,) = identify_languages(make_corpus(spark, [(1, text)]), tagger).collect()
    assert [
        (span["lang"], text[span["start"] : span["end"]].lower())
        for span in row["spans"]
    ] == segments
    assert (row["lang_pred"], row["score"]) == ("aa", pytest.approx(0.6, abs=0.01))
    assert (tagger.transitions.argmax(axis=1) == [0, 1, 2]).all()


def test_long_text_is_scored_without_truncation(spark, tagger):
    rng = random.Random(12)
    (row,) = identify_languages(
        make_corpus(
            spark,
            [
                (
                    1,
                    f"{random_sentence(rng, 'aa', 15_000)} {random_sentence(rng, 'bb', 25_000)}",
                )
            ],
        ),
        tagger,
    ).collect()
    assert (row["lang_pred"], row["score"]) == ("bb", pytest.approx(0.625, abs=0.005))


def test_returns_one_result_per_edge_case_row(spark, tagger):
    rows = [*EDGE_CASE_ROWS, (1, "12 34 … — \U0001f600 \u00a0 _")]
    tagged_df = identify_languages(make_corpus(spark, rows), tagger)
    assert_same_rows(tagged_df.select("doc_id", "text"), rows)
    for row in tagged_df.collect():
        assert row["found"] == "found"
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0.33 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["spans"]) == (
                UNDETERMINED,
                0,
                [],
            )
    assert identify_languages(make_corpus(spark, []), tagger).isEmpty()


def test_fit_is_independent_of_row_order_and_partitioning(spark, tagger, training_rows):
    refit_tagger = fit_language_tagger(
        make_labelled_df(spark, training_rows[::-1]).repartition(5), max_passages=20
    )
    assert refit_tagger.languages == ("aa", "bb", "cc") and np.array_equal(
        refit_tagger.weights, tagger.weights
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], (UNDETERMINED, 0)),
        ([("kato", "aa")], ("aa", 1)),
        ([("1", "bb"), ("2", "aa")], ("aa", 0.5)),
    ],
)
def test_handles_empty_or_minimal_training_data(spark, rows, expected):
    tagged_df = identify_languages(
        make_corpus(spark, [(1, "some words")]),
        fit_language_tagger(make_labelled_df(spark, rows)),
    )
    assert tuple(tagged_df.select("lang_pred", "score").first()) == expected


def test_accuracy_on_held_out_documents(spark, small_tables):
    ground_truth = collect_by_key(
        load_table(spark, small_tables, "documents").select("doc_id", "lang"), "doc_id"
    )
    predictions = document_languages(spark, small_tables).collect()
    is_correct = [
        row["lang_pred"] == ground_truth[row["doc_id"]]["lang"]
        for row in predictions
        if row["held_out"]
    ]
    assert (
        len(predictions) == len(ground_truth)
        and 0.15 < len(is_correct) / len(predictions) < 0.25
        and np.mean(is_correct) > 0.98
    )
