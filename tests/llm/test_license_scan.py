"""Test patience alignment and the detection of license notices injected into synthetic texts."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.samples import collect_by_key
from txnscore.llm.license_scan import scan_licenses
from txnscore.llm.license_templates import (
    BSD_THIRD_CLAUSE,
    BSD_TWO_CLAUSES,
    MIT_TEXT,
    TEMPLATES,
    Template,
)
from txnscore.llm.patience import align, longest_increasing_subsequence
from txnscore.llm.queries import license_notices
from txnscore.sources.tables import load_table

STATEMENTS = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def filler_text(n_words: int, seed: int = 0) -> str:
    return " ".join(
        random.Random(seed).choices(
            "the of and to in this is a cat tree software copy".split(), k=n_words
        )
    )


def scan_texts(spark, texts):
    rows_by_id = collect_by_key(
        scan_licenses(make_corpus(spark, enumerate(texts))), "doc_id"
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


@settings(deadline=None, database=None)
@given(st.permutations(range(7)))
def test_patience_sorting_finds_longest_increasing_subsequence(values):
    pairs = list(enumerate(values))
    increasing_subsequences = [
        subseq
        for size in range(8)
        for subseq in combinations(pairs, size)
        if all(a[1] < b[1] for a, b in pairwise(subseq))
    ]
    actual = tuple(longest_increasing_subsequence(pairs))
    assert actual in increasing_subsequences and len(actual) == len(
        increasing_subsequences[-1]
    )


@settings(deadline=None, database=None)
@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs) and all(
        a < c and b < d for (a, b), (c, d) in pairwise(pairs)
    )
    assert bool(pairs) == bool(set(text) & set(template)) and len(
        align(text, text)
    ) == len(text)


def test_repeated_words_become_anchors_within_gaps():
    pairs = align("A x the y B z the w C".split(), "A the B the C".split())
    assert pairs == [(0, 0), (2, 1), (4, 2), (6, 3), (8, 4)]


def test_distinguishes_each_template_from_similar_licenses(spark):
    rows = scan_texts(
        spark,
        [
            f"{filler_text(80)} cat. {template.text.upper()}. Cat {filler_text(80, 1)}"
            for template in TEMPLATES
        ],
    )
    for row, template in zip(rows, TEMPLATES):
        (notice,) = row["notices"]
        assert (row["license"], row["terms"], row["coverage"]) == (
            template.license,
            template.terms,
            1.0,
        )
        assert row["text"][
            notice["start"] : notice["end"]
        ] == template.text.upper().rstrip(".")


def test_detects_edited_notices_and_ignores_fragments_and_mentions(spark):
    edited_bsd_text = f"{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE}".replace(
        "the copyright holder", "Société Exemple and its friends"
    )
    words = MIT_TEXT.split()
    texts = [
        edited_bsd_text,
        " ".join(words[:20] + words[30:]),
        " ".join(words[:40]),
        " ".join(reversed(words)),
        " cat tree ".join(words),
        "She studied under a professor at MIT and got her license in version 2.0 of all her rights.",
    ]
    rows = scan_texts(spark, texts)
    assert [row["license"] for row in rows] == [
        "BSD-3-Clause",
        "MIT",
        None,
        None,
        None,
        None,
    ]
    assert [row["coverage"] for row in rows[:2]] == pytest.approx(
        [0.97, 0.89], abs=0.01
    )


def test_lists_all_notices_in_long_text(spark):
    (row,) = scan_texts(
        spark,
        [
            f"{'All rights reserved. ' * 2000} {filler_text(200_000)} Released under the MIT License."
        ],
    )
    assert [notice["license"] for notice in row["notices"]] == [
        "All-Rights-Reserved"
    ] * 2000 + ["MIT"]
    assert row["license"] == "All-Rights-Reserved"


def test_edge_case_rows_have_no_license_and_notices_do_not_span_rows(spark):
    rows = [*EDGE_CASE_ROWS, *[(1, "reserved and all rights")] * 9]
    result_df = scan_licenses(make_corpus(spark, rows)).select(
        "doc_id", "text", "found", "license", "coverage", "notices"
    )
    assert_same_rows(result_df, [(*row, "found", None, 0.0, []) for row in rows])
    assert scan_licenses(make_corpus(spark, [])).collect() == []


def test_custom_templates(spark):
    custom_template = Template(
        "House", "proprietary", "for use within the company only", "company"
    )
    docs = make_corpus(
        spark,
        [(1, "For use within our company only"), (2, "For use within the family only")],
    )
    assert_same_rows(
        scan_licenses(docs, [custom_template]).select("doc_id", "coverage"),
        [(1, 5 / 6), (2, 0.0)],
    )
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(docs, [Template("Blank", "none", "...")])


def test_query_matches_license_statements_in_documents(spark, small_tables):
    texts_by_id = dict(
        collect_rows(
            load_table(spark, small_tables, "documents").select("doc_id", "text")
        )
    )
    result_rows = license_notices(spark, small_tables).collect()
    assert len(result_rows) == len(texts_by_id) and {
        row["license"] for row in result_rows
    } == {None, *STATEMENTS.values()}
    for row in result_rows:
        expected_licenses = {
            license
            for statement, license in STATEMENTS.items()
            if statement.lower() in texts_by_id[row["doc_id"]].lower()
        }
        assert (
            row["license"] in expected_licenses
            or not expected_licenses
            and (row["license"] is None or row["coverage"] == 1)
        )
