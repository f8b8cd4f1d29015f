"""Test the epsilon grid order join against a brute-force all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import reference_component_ids
from tests.samples import INF, NAN
from txnscore.llm import embedding_dedup
from txnscore.llm.embedding_dedup import find_close_interval_pairs, embedding_components
from txnscore.llm.queries import COSINE_COMPONENTS_SQL, embedding_near_duplicates
from txnscore.runtime import create_small_dataframe

INVALID_EMBEDDINGS = [
    None,
    None,
    [],
    [0.0, -0.0],
    [0.0, -0.0],
    [1.0, None],
    [1.0, NAN],
    [1.0, NAN],
    [INF, 1.0],
    [1.0, -INF],
]


def make_embeddings_df(spark, rows, element_type="double"):
    return create_small_dataframe(
        spark,
        [(*row, "x", "y") for row in rows],
        f"vec_id long, embedding array<{element_type}>, node string, kept string",
    )


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "block_values"), [(3, 0.995, 30), (24, 0.9, 2400)]
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, dimensions, min_cosine, block_values
):
    monkeypatch.setattr(embedding_dedup, "_LEAF_ROWS", 7)
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(40, dimensions)).repeat(8, axis=0) + 0.33 * rng.normal(
        size=(320, dimensions)
    )
    vectors = np.vstack(
        [vectors * rng.uniform(0.1, 9, (320, 1)), vectors[:1].repeat(160, axis=0)]
    )
    ids = rng.permutation(len(vectors)).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    component_ids = reference_component_ids(ids, lambda a, b: adjacency[a, b])
    expected = [
        (vec_id, int(row.sum()) - 1, component_id, vec_id == component_id)
        for vec_id, row, component_id in zip(ids, adjacency, component_ids)
    ]

    embeddings_df = make_embeddings_df(spark, zip(ids, vectors.tolist())).repartition(3)
    assert_same_rows(
        embedding_components(
            embeddings_df, min_cosine, axes=4, block_values=block_values
        ),
        expected,
    )


def test_handles_edge_case_vectors_and_ids(spark, either_plan):
    component_rows = [
        (20, [3e200, 4e200]),
        (21, [3e-200, 4e-200]),
        (21, [3e-200, 4e-200]),
        (None, [3.0, 4.1]),
    ]
    other_rows = [(30, [3.0, 4.0, 0.0]), (31, [6.0, 8.0, 0.1]), (None, [-1.0, 0.0])]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(INVALID_EMBEDDINGS))),
        *((vec_id, 3, 20, vec_id == 20) for vec_id, _ in component_rows),
        *[(30, 1, 30, True), (31, 1, 30, False), (None, 0, None, True)],
    ]
    assert_same_rows(
        embedding_components(
            make_embeddings_df(
                spark, [*enumerate(INVALID_EMBEDDINGS), *component_rows, *other_rows]
            )
        ),
        expected,
    )


def test_cosine_threshold_uses_double_precision(spark):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(64, 64))).Q
    cosines = 0.9 + np.resize([1e-12, -1e-12], (32, 1))
    rotated_vectors = cosines * basis[:32] + np.sqrt(1 - cosines**2) * basis[32:]
    embeddings_df = make_embeddings_df(
        spark, enumerate(np.vstack([basis[:32], rotated_vectors]).tolist())
    )
    result_df = embedding_components(embeddings_df, block_values=64).select(
        "vec_id", "n_links"
    )
    assert_same_rows(result_df, [(vec_id, 1 - vec_id % 2) for vec_id in range(64)])


@pytest.mark.parametrize(("count", "longest"), [(3, 1), (30, 5), (5000, 16)])
def test_interval_size_scales_with_input_up_to_task_limit(spark, count, longest):
    sizes_df = (
        embedding_dedup._assign_intervals(spark.range(count).toDF("block"))
        .groupBy("interval")
        .count()
    )
    assert sizes_df.agg({"count": "max"}).first()[0] == longest


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no usable vector"])
def test_handles_input_without_valid_embeddings(spark, rows):
    assert_same_rows(
        embedding_components(make_embeddings_df(spark, rows)),
        [(1, 0, 1, True)] * len(rows),
    )


def test_distant_intervals_are_never_paired(spark):
    bounding_boxes = [(2, i, [float(i)], [i + 0.5]) for i in range(300)]
    pairs_df = find_close_interval_pairs(
        create_small_dataframe(
            spark,
            bounding_boxes,
            "length int, interval long, low array<double>, high array<double>",
        ),
        1,
        0.6,
    )
    assert_same_rows(
        pairs_df, [(2, i, j) for i in range(300) for j in (i, i + 1) if j < 300]
    )


def test_query_matches_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = (
        rng.normal(size=(20, 16)).repeat(6, axis=0) + 0.3 * rng.normal(size=(120, 16))
    ).tolist()
    make_embeddings_df(
        spark, enumerate([*vectors, *vectors[:5], *INVALID_EMBEDDINGS]), "float"
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_matches_sql(
        embedding_near_duplicates(spark, str(tmp_path)),
        COSINE_COMPONENTS_SQL,
        str(tmp_path),
    )
