"""Test the FM-index against naive search, and decontamination against brute-force and SQL references."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, ascii_lower, make_corpus, random_words
from txnscore.llm import decontamination
from txnscore.llm.arrays import lengths_to_offsets
from txnscore.llm.decontamination import find_contamination, remove_spans
from txnscore.llm.fm_index import FMIndex, WaveletTree, suffix_array
from txnscore.llm.queries import BENCHMARK_HITS_SQL, benchmark_contamination
from txnscore.runtime import materialize_columnar, create_small_dataframe


def make_benchmark(spark, items):
    return create_small_dataframe(
        spark,
        [(*item, "x") for item in items],
        "item_id long, text string, found string",
    )


def reference_contamination(rows, items, window: int):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hit_positions, matched_item_ids = set(), set()
        for width in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - width + 1):
                if words[start : start + width] in ngram_index:
                    hit_positions.update(range(start, start + width))
                    matched_item_ids |= ngram_index[words[start : start + width]]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.lists(st.integers(-1, 4), min_size=1, max_size=4), max_size=9),
)
def test_fm_index_matches_naive_search(text, phrases):
    terminated = [*text, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    symbols, ranks = WaveletTree(np.array(terminated)).symbols_and_ranks(
        np.arange(len(terminated))
    )
    assert symbols.tolist() == terminated and ranks.tolist() == [
        terminated[:i].count(value) for i, value in enumerate(terminated)
    ]

    flat_phrases = np.array(sum(phrases, []), int)
    offsets = lengths_to_offsets(np.array([len(phrase) for phrase in phrases], int))
    occurrences = FMIndex(np.array(text, int), sample_rate=5).occurrences(
        flat_phrases, offsets
    )
    expected = [
        (i, pos)
        for i, phrase in enumerate(phrases)
        for pos in range(len(text))
        if text[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(zip(*occurrences)) == expected


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 900, "block_bytes": 700}],
    ids=["one block", "many shards and blocks"],
)
def test_hits_match_brute_force(spark, sizes):
    rng = random.Random(15)
    items = [
        (item_id, " ".join(random_words(rng, rng.randrange(3, 25), 7)))
        for item_id in range(30)
    ]
    items += [
        (30, None),
        (31, "?!"),
        (32, "école\u00a0école"),
        (33, "SAME, row"),
        (None, "an id"),
        items[0],
        (1, "one"),
    ]
    rows = [
        (
            doc_id,
            rng.choice([" ", ", ", "-\n"])
            .join(random_words(rng, rng.randrange(80), 7))
            .upper(),
        )
        for doc_id in range(80)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (500, " ".join(random_words(rng, 50_000, 7))),
        (501, "same"),
        (502, "row"),
    ]
    result_df = find_contamination(
        make_corpus(spark, rows), make_benchmark(spark, items), 4, **sizes
    ).where("found = 'found'")
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        reference_contamination(rows, items, 4),
    )


def test_only_hits_are_materialized_between_benchmark_blocks(
    spark, monkeypatch, either_plan
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize_columnar(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize_columnar", materialize_spy)
    items = [(i, f"w{i} w{i + 1}") for i in range(9)]
    contaminated_text = " ".join(f"w{i}" for i in range(10))
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (None, contaminated_text),
        *((doc_id, "a clean text") for doc_id in range(50)),
    ]
    result_df = find_contamination(
        make_corpus(spark, rows), make_benchmark(spark, items), window=2, block_bytes=25
    )
    counts_df = result_df.select("n_hit", size("spans"), size("item_ids"))
    assert_same_rows(counts_df, [(10, 1, 9)] * 3 + [(0, 0, 0)] * 50)
    assert len(materialized_dfs) == 3 and all(
        "row" not in df.columns and df.count() <= 3 for df in materialized_dfs
    )


def test_removes_merged_spans(spark):
    rows = [(1, "Où? Red fox, blue fox; é red FOX!"), (2, "a clean text"), (3, None)]
    result_df = find_contamination(
        make_corpus(spark, rows), make_benchmark(spark, [(1, "red fox blue")]), window=2
    )
    cleaned_df = result_df.select("doc_id", remove_spans(col("text"), col("spans")))
    assert_same_rows(cleaned_df, [(1, "Où?  fox; é !"), *rows[1:]])


def test_empty_corpus_or_benchmark_has_no_hits(spark):
    assert (
        find_contamination(
            make_corpus(spark, []), make_benchmark(spark, [(1, "one")])
        ).collect()
        == []
    )
    assert [
        row["n_hit"]
        for row in find_contamination(
            make_corpus(spark, EDGE_CASE_ROWS), make_benchmark(spark, [])
        ).collect()
    ] == [0] * 10


def test_query_matches_reference_sql(spark, small_tables):
    result_df = benchmark_contamination(spark, small_tables)
    assert_matches_sql(result_df, BENCHMARK_HITS_SQL, small_tables)
    assert not result_df.where("contaminated").isEmpty()
