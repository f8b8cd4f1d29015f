"""Test substring and line deduplication against brute-force and SQL references."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    split_on_whitespace,
    make_corpus,
    random_words,
)
from tests.samples import collect_by_key
from txnscore.llm import queries
from txnscore.llm.line_dedup import drop_frequent_lines
from txnscore.llm.substring_dedup import remove_repeated_passages


def reference_substring_dedup(rows, window: int):
    tokenized_docs = [(doc_id, split_on_whitespace(text)) for doc_id, text in rows]
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, words in tokenized_docs:
        for i in range(len(words) - window + 1):
            doc_ids_by_ngram[tuple(words[i : i + window])] |= {doc_id} - {None}
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = [
            i
            for i in starts
            if min(doc_ids_by_ngram[tuple(words[i : i + window])]) < doc_id
        ]
        removed = {
            position for i in duplicate_starts for position in range(i, i + window)
        }
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed
        ), len(words), len(removed)


def assert_dedup_matches_reference(spark, rows, window: int, shard_words: int) -> None:
    deduped_df = remove_repeated_passages(
        make_corpus(spark, rows), window, shard_words
    ).where("position = 'position'")
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_words", "n_removed"),
        reference_substring_dedup(rows, window),
    )


def test_removes_overlapping_passages_from_same_source(spark, either_plan):
    rng = random.Random(13)
    source = random_words(rng, 400)
    boilerplate = random_words(rng, 60)
    long_text = random_words(rng, 5000)
    texts = []
    for i in range(60):
        start = rng.randrange(330)
        excerpt = source[start : start + rng.choice([49, 50, 51, 70, 200])]
        texts.append(
            [
                *random_words(rng, rng.randrange(9)),
                *excerpt,
                *boilerplate * (i % 3 == 0),
                f"end{i}",
            ]
        )
    texts += [
        long_text,
        long_text[3:],
        [*long_text[:2500], "Edited", *long_text[2501:]],
        ["ha"] * 3000,
        ["ha"] * 55,
    ]
    rows = [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(words))
        for doc_id, words in zip(rng.sample(range(99), 65), texts)
    ]
    repeated_text = " ".join(random_words(rng, 55) * 2)
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        (None, " ".join(source)),
        (200, repeated_text),
        (200, f"so {repeated_text}"),
    ]
    assert_dedup_matches_reference(spark, rows, window=50, shard_words=2000)


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 900), (5, 4), (11, 2)])
def test_substring_dedup_matches_reference_on_small_vocabularies(
    spark, window, vocabulary
):
    rng = random.Random(window)
    rows = [
        (rng.randrange(40), " ".join(random_words(rng, rng.randrange(60), vocabulary)))
        for _ in range(50)
    ]
    assert_dedup_matches_reference(
        spark, rows + EDGE_CASE_ROWS, window, shard_words=150
    )


def test_handles_sparse_shards_and_invalid_utf8(spark):
    # Synthetic invalid UTF-8: alternating single-byte words 0xff and 0xfe.
    docs_df = spark.range(2).selectExpr(
        "id AS doc_id", "string(unhex(repeat('ff20fe20', 20))) AS text"
    )
    deduped_df = remove_repeated_passages(docs_df, window=3, shard_words=1)
    assert_same_rows(
        deduped_df.selectExpr("doc_id", "n_removed", "octet_length(text)"),
        [(0, 0, 79), (1, 40, 0)],
    )


def test_substring_dedup_reports_removed_spans_and_is_case_sensitive(spark):
    rows_by_doc_id = collect_by_key(
        remove_repeated_passages(
            make_corpus(spark, [(1, "a b c d"), (2, "x a b y c d"), (3, "A b C d")]), 2
        ),
        "doc_id",
    )
    assert [
        (
            rows_by_doc_id[doc_id]["text"],
            list(map(tuple, rows_by_doc_id[doc_id]["removed"])),
        )
        for doc_id in (1, 2, 3)
    ] == [
        ("a b c d", []),
        ("x y", [(1, 3), (4, 6)]),
        ("A b C d", []),
    ]


def reference_line_dedup(rows, min_documents: int, min_length: int):
    def normalize_line(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)] |= {doc_id} - {None}
    max_doc_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_length and len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_line_dedup_matches_brute_force(spark, either_plan):
    rng = random.Random(14)
    lines = [
        "Cookie notice",
        " cookie NOTICE\r",
        "\x0bcookie notice\x0c",
        "\u00a0cookie notice",
        "Été à Paris",
    ]
    lines += [
        "été à PARIS",
        "ééééééé",
        "12345678",
        "",
        *(f"line number {i}" for i in range(90)),
    ]
    rows = [
        (rng.randrange(45), "\n".join(rng.choices(lines, k=rng.randrange(12))))
        for _ in range(60)
    ]
    rows += [(100 + i, "\n".join(lines[:9])) for i in range(30)]
    rows += [
        *EDGE_CASE_ROWS,
        (None, "Cookie notice"),
        (7, "only in one document\ncookie notice\n" * 30_000),
    ]
    deduped_df = drop_frequent_lines(
        make_corpus(spark, rows), min_documents=4, min_length=8
    ).where("position = 'position'")
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped"),
        reference_line_dedup(rows, 4, 8),
    )


def test_line_dedup_plan_has_no_python_udfs_or_hash_shuffle(spark, tiny_tables, capsys):
    queries.frequent_lines(spark, tiny_tables).explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan
        and "Arrow" not in plan
        and "Exchange hashpartitioning" not in plan
    )


@pytest.mark.parametrize("operator", [remove_repeated_passages, drop_frequent_lines])
def test_empty_corpus_returns_no_rows(spark, operator):
    assert operator(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, queries.SUBSTRING_DEDUP_SQL),
        (queries.frequent_lines, queries.LINE_DEDUP_SQL),
    ],
    ids=["passages", "lines"],
)
def test_query_matches_reference_sql(spark, small_tables, query, sql):
    assert_matches_sql(query(spark, small_tables), sql, small_tables)
