"""Test ordinal regression against its definition and on held-out texts. The rated texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.brute_force import sigmoid
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, random_words
from tests.samples import NAN
from txnscore.llm.lbfgs import minimize
from txnscore.llm.quality import fit_quality_model, grade_documents, ordinal_loss
from txnscore.llm.queries import held_out, quality_grades
from txnscore.runtime import create_small_dataframe
from txnscore.sources.tables import load_table

GRADE_KEYWORDS = {1: "spam", 2: "meh", 4: "sound", 5: "superb"}


def random_rated_texts(seed: int, count: int):
    rng = random.Random(seed)
    grades = rng.choices(list(GRADE_KEYWORDS), k=count)
    return [
        (" ".join([*random_words(rng, 40, 300), GRADE_KEYWORDS[grade]]), float(grade))
        for grade in grades
    ]


def make_rated_df(spark, rows):
    return create_small_dataframe(spark, rows, "text string, grade double")


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        make_rated_df(
            spark,
            [
                *random_rated_texts(16, 400),
                (None, 9.0),
                (" ", 9.0),
                ("a", None),
                ("a", NAN),
            ],
        )
    )


def test_ordinal_loss_and_gradients_match_cumulative_link_likelihood():
    rng = np.random.default_rng(17)
    params = np.append(rng.normal(size=9), [-1.0, 0.2, 2.0])
    levels = rng.integers(4, size=9)

    def reference_loss(values):
        cumulative_probs = np.pad(
            sigmoid(values[9:] - values[:9, None]),
            ((0, 0), (1, 1)),
            constant_values=((0, 0), (0, 1)),
        )
        return -np.log(np.diff(cumulative_probs)[np.arange(9), levels]).sum()

    loss, *gradients = ordinal_loss(params[:9], params[9:], levels)
    numerical_gradient = [
        (reference_loss(params + step) - reference_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(12)
    ]
    assert loss == pytest.approx(reference_loss(params)) and np.concatenate(
        gradients
    ) == pytest.approx(numerical_gradient, abs=1e-6)


def test_optimizer_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30.0, 900.0])
    solution = minimize(
        lambda x: (1 + curvature @ (x - 2) ** 2, 2 * curvature * (x - 2)),
        np.zeros(3),
        50,
        1e-12,
    )
    assert solution == pytest.approx([2, 2, 2], abs=1e-4)


def test_predicts_grades_of_unseen_texts(spark, model):
    texts, grades = zip(*random_rated_texts(18, 200))
    graded_rows = (
        grade_documents(make_corpus(spark, enumerate(texts)), model, min_grade=3)
        .orderBy("doc_id")
        .collect()
    )
    assert list(model.grades) == [1, 2, 4, 5] and (np.diff(model.thresholds) > 0).all()
    assert (
        np.abs([row["expected_grade"] for row in graded_rows] - np.array(grades)).mean()
        < 0.1
    )
    assert [row["selected"] for row in graded_rows] == [grade >= 3 for grade in grades]


def test_grading_handles_edge_case_rows(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "?!"),
        (2, "w1 " * 300_000 + "spam"),
        (3, "w1 " * 300_000 + "superb"),
    ]
    graded_rows = grade_documents(
        make_corpus(spark, rows), model, min_grade=1
    ).collect()
    assert_same_rows(
        [(row["doc_id"], row["text"], row["found"]) for row in graded_rows],
        [(*row, "found") for row in rows],
    )
    for row in graded_rows:
        has_text = bool((row["text"] or "").strip())
        assert (
            row["expected_grade"] is not None,
            row["tail_probability"],
            row["selected"],
        ) == (has_text, has_text, has_text)
    grade_by_doc_id = {row["doc_id"]: row["expected_grade"] for row in graded_rows}
    assert grade_by_doc_id[2] < 2 and grade_by_doc_id[3] > 4
    assert grade_documents(make_corpus(spark, []), model, 1).collect() == []


def test_training_sample_is_bounded_and_order_independent(spark):
    rows = [(f"text {i:03}", float(i)) for i in range(200)]
    row_limited_model = fit_quality_model(
        make_rated_df(spark, rows), max_training_rows=10
    )
    byte_limited_model = fit_quality_model(
        make_rated_df(spark, rows[::-1] * 2).repartition(4), max_training_bytes=87
    )
    assert len(row_limited_model.grades) == 10 and np.array_equal(
        row_limited_model.weights, byte_limited_model.weights
    )
    with pytest.raises(ValueError, match="different grades"):
        fit_quality_model(make_rated_df(spark, rows))


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], (None, 0.0, False)), ([("a", 3.0), ("b", 3.0)], (3.0, 1.0, True))],
)
def test_handles_empty_or_single_grade_training_data(spark, rows, expected):
    graded_df = grade_documents(
        make_corpus(spark, [(1, "some words")]),
        fit_quality_model(make_rated_df(spark, rows)),
        min_grade=2,
    )
    assert graded_df.first()[-3:] == expected


def test_keeps_clean_held_out_documents_and_drops_most_others(spark, small_tables):
    graded_df = quality_grades(spark, small_tables).join(
        load_table(spark, small_tables, "labels"), "doc_id"
    )
    held_out_pdf = graded_df.where(held_out()).toPandas()
    is_clean = (held_out_pdf["quality"] == 1) & (held_out_pdf["toxic"] == 0)
    assert (
        held_out_pdf["kept"][is_clean].mean() > 0.95
        and held_out_pdf["kept"][~is_clean].mean() < 0.35
    )
