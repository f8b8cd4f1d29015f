"""Test the bin-packing configuration linear program (LP) and the resulting packed sequences."""

from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, random_words
from txnscore.llm.configuration_lp import (
    best_fit_decreasing,
    find_best_configurations,
    plan_bins,
)
from txnscore.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from txnscore.llm.queries import PACKING_TOKENIZER, packed_sequences
from txnscore.llm.tokens import resolve_tokenizer_path
from txnscore.runtime import create_small_dataframe
from txnscore.sources.tables import load_table


def histogram(capacity: int, counts: dict[int, int]) -> np.ndarray:
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def reference_pieces(rows, capacity: int):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            piece_token_ids = token_ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_token_ids), piece_token_ids.tobytes()


def assert_tightly_packed(packed_rows, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    assert len(sequence_lengths) <= math.ceil(
        1.02 * sum(sequence_lengths.values()) / capacity
    )


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 30) | st.integers(1, 10**11), max_size=15
    )
)
def test_plan_packs_each_item_exactly_once(counts):
    packed_counts = defaultdict(int)
    with np.errstate(over="raise", invalid="raise", divide="raise"):
        plan = plan_bins(histogram(40, counts))
    for configuration, n_bins in plan.items():
        assert (
            n_bins > 0
            and 0 < sum(length * count for length, count in configuration) <= 40
        )
        for length, count in configuration:
            packed_counts[length] += n_bins * count
    assert packed_counts == counts


def test_lp_solves_best_fit_worst_case():
    demand = histogram(100, {51: 6000, 27: 6000, 26: 6000, 23: 12_000})
    assert sum(best_fit_decreasing(demand, {}).values()) == 11_000
    assert sum(plan_bins(demand).values()) <= 9002


def test_lp_uses_fewer_bins_than_best_fit_for_medium_lengths():
    demand = np.bincount(
        np.random.default_rng(7).integers(400, 1000, 100_000), minlength=2049
    )
    assert sum(plan_bins(demand).values()) < 0.98 * sum(
        best_fit_decreasing(demand, {}).values()
    )


def test_pricing_finds_best_configuration_for_each_length():
    prices = np.array([0, 0, 0, 0.32, 0.45, 0, 0, 0.69, 0, 0.5, 0])
    assert find_best_configurations(prices) == [
        ((4, 1), (3, 2)),
        ((4, 1), (3, 2)),
        ((7, 1), (3, 1)),
    ]


def test_sequences_contain_each_token_exactly_once(spark, either_plan):
    rng = random.Random(8)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(30), 99)))
        for doc_id in range(200)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *[(500, "a common length")] * 100,
        (501, " ".join(random_words(rng, 5000))),
        (502, "a " * 63),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_corpus(spark, rows), resolve_tokenizer_path(PACKING_TOKENIZER), 64
        ),
        64,
    )
    packed_rows = packed_df.collect()
    assert_same_rows(
        [(*row[:4], bytes(row["ids"])) for row in packed_rows],
        reference_pieces(rows, 64),
    )
    assert_tightly_packed(packed_rows, 64)

    sequences = {
        row["sequence_id"]: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        sequence = sequences[row["sequence_id"]]
        assert sequence["ids"][4 * row["offset"] :].startswith(row["ids"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(row["offset"])]
            == row["doc_id"]
        )


def test_packing_preserves_columns_and_rejects_oversized_pieces(spark):
    rows = [(1, 0, 6, "r", "o"), (2, 0, 4, "s", "p")]
    pieces_df = create_small_dataframe(
        spark, rows, "doc_id int, piece int, length int, rank string, offset string"
    )
    assert_same_rows(
        pack_pieces(pieces_df, 10), [(1, 0, 6, "r", 0, 0), (2, 0, 4, "s", 0, 6)]
    )
    with pytest.raises(ValueError, match="1 pieces do not have a length from 1 to 5"):
        pack_pieces(pieces_df, 5)


def test_empty_corpus_produces_no_sequences(spark):
    assert pack_pieces(
        tokenize_into_pieces(
            make_corpus(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
        )
    ).isEmpty()


def test_query_packs_all_documents(spark, tiny_tables):
    rows = collect_rows(
        load_table(spark, tiny_tables, "documents").select("doc_id", "text")
    )
    packed_rows = packed_sequences(spark, tiny_tables).collect()
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*row[:4], zlib.crc32(row[4])) for row in reference_pieces(rows, 2048)],
    )
    assert_tightly_packed(packed_rows, 2048)
