"""Test SimHash fingerprints, the anchor-point join and connected components against brute-force references."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql.functions import lit, unhex, xxhash64

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    split_on_whitespace,
    make_corpus,
    random_words,
    reference_component_ids,
)
from tests.samples import make_single_column_df
from txnscore.llm.components import find_connected_components
from txnscore.llm.queries import simhash_near_duplicates
from txnscore.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    hamming_links,
    simhash_components,
)
from txnscore.runtime import create_small_dataframe
from txnscore.sources.tables import load_table


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        1 << (63 - position)
        for position, bits in enumerate(zip(*hash_bits))
        if 2 * bits.count("1") > len(bits)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def expected_components(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    component_ids = reference_component_ids(
        [doc_id for doc_id, _ in rows],
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3,
    )
    return [
        (doc_id, value, component_id)
        for (doc_id, _), value, component_id in zip(rows, fingerprints, component_ids)
    ]


@pytest.fixture(scope="module")
def rows():
    """Return rows with a chain of small edits, many exact duplicates, a very long text and unrelated texts."""
    rng = random.Random(1)
    words, texts = random_words(rng, 600), []
    for _ in range(40):
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    texts += ["The SAME\tcopy  over and over"] * 20 + [
        "the same copy over\nand over "
    ] * 20
    texts += [" ".join(random_words(rng, count)) for count in (2, 3, 4, 30, 30, 40_000)]
    return [*zip(rng.sample(range(500), len(texts)), texts), *EDGE_CASE_ROWS]


def test_components_match_brute_force(spark, rows, either_plan):
    expected = [
        (doc_id, signed(value), component_id)
        for doc_id, value, component_id in expected_components(rows)
    ]
    assert (
        len({value for _, value, _ in expected})
        > len({component_id for _, _, component_id in expected}) + 5
    )
    assert_same_rows(simhash_components(make_corpus(spark, rows)), expected)


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark, rows):
    docs_df = make_corpus(spark, rows)
    expected = expected_components(rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert (
        deduped_df.columns == docs_df.columns and deduped_df.first()["root"] == "root"
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        {
            row
            for row, (doc_id, _, component_id) in zip(rows, expected)
            if doc_id == component_id
        },
    )


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(3, 4096), (3, 7), (0, 7), (5, 50)]
)
def test_anchor_join_connects_all_matches_regardless_of_bit_positions(
    spark, distance, tile_rows
):
    rng = random.Random(distance)
    fingerprints = set()
    for _ in range(150):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([distance, distance + 1]))
            ),
        }
    fingerprints |= {0xABCD << 32 | rng.getrandbits(16) for _ in range(120)}
    fingerprints = sorted(fingerprints)
    component_ids = reference_component_ids(
        list(map(signed, fingerprints)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance,
    )

    edges_df = hamming_links(
        make_single_column_df(
            spark, map(signed, fingerprints), "bigint", "fingerprint"
        ),
        distance,
        tile_rows,
    )
    assert_same_rows(
        find_connected_components(edges_df),
        [
            pair
            for pair in zip(map(signed, fingerprints), component_ids)
            if pair[0] != pair[1]
        ],
    )


def test_hamming_links_are_materialized_for_deterministic_retries(spark, capsys):
    hamming_links(
        make_single_column_df(spark, [0, 1, 3], "bigint", "fingerprint"), 3, 4096
    ).explain()
    assert "MapInArrow" not in capsys.readouterr().out


def test_long_paths_and_star_graphs_resolve_to_minimum_node_id(spark):
    shuffled = random.Random(2).sample(range(1000, 1060), 60)
    edges = [
        *zip(range(99), range(1, 100)),
        *zip(shuffled, shuffled[1:]),
        *((5000, leaf) for leaf in range(2000, 2200)),
    ]
    roots_df = find_connected_components(
        create_small_dataframe(
            spark, [*edges, (7, 7), (1, 0)], "node bigint, other bigint"
        )
    )
    expected = [
        (node, root)
        for root, stop in ((0, 100), (1000, 1060), (2000, 2200))
        for node in range(root + 1, stop)
    ]
    assert_same_rows(roots_df, [*expected, (5000, 2000)])


def test_single_shingle_fingerprint_equals_xxhash64_for_invalid_utf8(spark):
    texts_df = spark.range(1).select(
        unhex(lit("61ff2062")).cast("string").alias("text")
    )
    assert texts_df.where(fingerprint("text") == xxhash64("text")).count() == 1


def test_empty_corpus_has_no_components(spark):
    assert (
        simhash_components(make_corpus(spark, [])).count()
        == drop_near_duplicates(make_corpus(spark, [])).count()
        == 0
    )


def test_query_returns_hexadecimal_fingerprints(spark, tiny_tables):
    expected = expected_components(
        collect_rows(
            load_table(spark, tiny_tables, "documents").select("doc_id", "text")
        )
    )
    assert_same_rows(
        simhash_near_duplicates(spark, tiny_tables),
        [
            (doc_id, f"{value:016x}", component_id)
            for doc_id, value, component_id in expected
        ],
    )
