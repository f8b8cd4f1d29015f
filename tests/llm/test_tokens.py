"""Test token encoding, Re-Pair compression and the token store with exact round trips."""

from __future__ import annotations

import json
import random
import tracemalloc
import zlib
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, random_words
from txnscore.llm import tokens
from txnscore.llm.grammar import Grammar
from txnscore.llm.queries import (
    PACKING_TOKENIZER,
    STORAGE_TOKENIZER,
    compressed_token_ids,
)
from txnscore.llm.token_store import read_tokens, write_tokens
from txnscore.llm.tokens import TOKEN_DTYPE, Encoder, resolve_tokenizer_path
from txnscore.sources.tables import load_table

# Edge cases for split boundaries: whitespace variants, contractions, punctuation, combining marks and special tokens.
FRAGMENTS = [
    *"  \n\n\t\r..,,!'aAsZ07éÉΣς未\u0085\u00a0\u2003\u3000\u0301\u0338\x1c\U0001f600",
    *(
        "'s",
        "'ll",
        "'RE",
        "word",
        " the",
        "İ",
        "<|endoftext|>",
        "<|startoftext|>",
        "...",
    ),
]


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def assert_encoder_matches_tokenizer(path: str, batches: int) -> None:
    rng = random.Random(4)
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(path)
    for _ in range(batches):
        texts = [
            None,
            "",
            *("".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(300)),
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
            reference_token_ids(tokenizer, text) for text in texts
        ]


@pytest.mark.parametrize("name", [STORAGE_TOKENIZER, PACKING_TOKENIZER])
def test_chunked_encoding_is_exact_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 80_000)
    assert_encoder_matches_tokenizer(resolve_tokenizer_path(name), batches=15)


def test_unrecognized_tokenizer_falls_back_to_whole_text_encoding(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(STORAGE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert_encoder_matches_tokenizer(str(tmp_path / "prefixed.json"), batches=1)


@pytest.mark.parametrize("name", [STORAGE_TOKENIZER, PACKING_TOKENIZER])
def test_uncached_words_are_batched_into_few_tokenizer_inputs(name):
    path = resolve_tokenizer_path(name)
    text = ",\n".join(f"word{i}" for i in range(3000))
    encoder = Encoder(path)
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(
        Tokenizer.from_file(path), text
    )
    assert (
        0
        < sum(
            len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
        )
        < 300
    )


def test_encoding_is_exact_with_non_contiguous_vocabulary_ids(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(STORAGE_TOKENIZER)).read_text())
    config["model"]["vocab"]["a"] = len(config["model"]["vocab"])
    (tmp_path / "gap.json").write_text(json.dumps(config))
    assert_encoder_matches_tokenizer(str(tmp_path / "gap.json"), batches=1)


def test_compression_peak_memory_is_under_50_bytes_per_token():
    rng = np.random.default_rng(7)
    ids = rng.integers(50_000, size=(3000, 4), dtype=TOKEN_DTYPE)[
        rng.integers(3000, size=100_000)
    ].ravel()
    tracemalloc.start()
    try:
        grammar = Grammar.compress(ids)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 50 * len(ids)
    assert np.array_equal(grammar.decode(0, len(ids)), ids)


def test_creates_one_rule_per_frequent_pair_with_large_vocabulary():
    rng = np.random.default_rng(8)
    pairs = rng.permutation(100_000).reshape(-1, 2)
    frequent, rare = pairs[:25_000], pairs[25_000:]
    ids = rng.permutation(np.concatenate([*[frequent] * 5, *[rare] * 4])).ravel()
    grammar = Grammar.compress(ids)
    assert sorted(np.column_stack([grammar.lefts, grammar.rights]).tolist()) == sorted(
        frequent.tolist()
    )
    assert np.array_equal(grammar.decode(0, len(ids)), ids)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 60)),
        max_size=12,
    ),
    st.data(),
)
def test_grammar_decodes_any_range_to_original_ids(repeats, data):
    ids = np.array(
        [value * 30_000 for phrase, count in repeats for value in phrase * count],
        TOKEN_DTYPE,
    )
    grammar = Grammar.compress(ids)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_repeats_compress_to_nested_rules_with_random_access():
    rng = np.random.default_rng(5)
    passage = rng.integers(50_000, size=700)
    noise = rng.integers(50_000, size=3000)
    ids = np.concatenate(
        [noise[:1500], np.tile(passage, 40), np.full(10_001, 9), noise[1500:]]
    )
    grammar = Grammar.compress(ids)
    assert (
        len(grammar.sequence) < 3100
        and len(grammar.lefts) < 750
        and grammar.lengths.max() >= 700
    )
    for start in rng.integers(len(ids) - 600, size=60).tolist():
        assert np.array_equal(
            grammar.decode(start, start + 600), ids[start : start + 600]
        )


def test_token_store_round_trips_in_id_order_and_supports_range_reads(
    spark, tmp_path, either_plan
):
    rng = random.Random(6)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(STORAGE_TOKENIZER))
    rows = [
        (2 * i, " ".join(random_words(rng, rng.randrange(200), 20))) for i in range(80)
    ]
    rows += [(41, " ".join(random_words(rng, 60_000))), *EDGE_CASE_ROWS]
    write_tokens(
        make_corpus(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(STORAGE_TOKENIZER),
        shard_tokens=1500,
    )

    stored = sorted(
        collect_rows(read_tokens(spark, str(tmp_path))), key=lambda row: row[1]
    )
    actual = [
        (doc_id, np.frombuffer(ids, TOKEN_DTYPE).tolist())
        for doc_id, _, _, ids in stored
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in rows),
        key=repr,
    )
    assert [row[0] for row in stored] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row[1] for row in stored] == [0, *accumulate(row[2] for row in stored[:-1])]
    assert_same_rows(
        read_tokens(spark, str(tmp_path), (9, 31)),
        [row for row in stored[2:] if 9 <= row[0] <= 31],
    )
    assert read_tokens(spark, str(tmp_path), (3, 3)).isEmpty()


def test_empty_corpus_overwrites_existing_store(spark, tmp_path):
    for rows in ([(1, "gone")], []):
        write_tokens(
            make_corpus(spark, rows),
            str(tmp_path),
            resolve_tokenizer_path(STORAGE_TOKENIZER),
        )
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_query_returns_token_offsets_counts_and_checksums(spark, tiny_tables):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(STORAGE_TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in sorted(
        collect_rows(
            load_table(spark, tiny_tables, "documents").select("doc_id", "text")
        )
    ):
        ids = reference_token_ids(tokenizer, text)
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert_same_rows(compressed_token_ids(spark, tiny_tables), expected)
