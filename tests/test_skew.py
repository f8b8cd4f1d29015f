"""Joins, row numbers and running totals stay correct and evenly partitioned under key skew."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    equal_null,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from tests.comparison import assert_same_rows
from txnscore.operators import joins
from txnscore.operators.joins import SLICE_SETTING, lookup_join
from txnscore.operators.ranking import number_rows, running_totals
from txnscore.operators.splits import with_row_id

ROWS = 12_000


def largest_partition_share(df) -> float:
    partition_counts = df.groupBy(spark_partition_id()).count().collect()
    return max(row["count"] for row in partition_counts) / sum(
        row["count"] for row in partition_counts
    )


@pytest.fixture
def facts(spark):
    """Skewed fact table: half of the rows are duplicates of one key, and a quarter have a null key."""
    key = expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id END")
    return spark.range(0, ROWS, 1, 40).select(key.alias("key"))


@pytest.fixture
def lookup(facts):
    counts_df = facts.groupBy("key").agg(count("*").alias("rows"))
    return counts_df.where("key IS NULL OR key % 3 = 0").withColumn(
        "note", concat_ws("-", lit("note"), "key")
    )


def reference_join(facts, lookup):
    right_df = lookup.select(col("key").alias("other"), "note")
    return facts.join(right_df, equal_null("key", "other"), "left").drop("other")


def test_small_lookup_is_broadcast(facts, lookup, capsys):
    joined_df = lookup_join(facts, lookup, ["key"], rows_per_key="rows")
    assert_same_rows(joined_df, reference_join(facts, lookup))
    joined_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


@pytest.mark.parametrize("counted", [True, False])
def test_large_lookup_distributes_hot_keys_across_partitions(
    facts, lookup, as_if_large, counted
):
    joined_df = lookup_join(
        facts,
        lookup if counted else lookup.drop("rows"),
        ["key"],
        "rows" if counted else None,
    )
    assert_same_rows(joined_df, reference_join(facts, lookup))
    assert (
        largest_partition_share(joined_df)
        < 0.25
        < 0.5
        <= largest_partition_share(reference_join(facts, lookup))
    )


def test_estimated_key_counts_reduce_skew_without_dropping_rows(
    facts, lookup, as_if_large, configure
):
    configure({SLICE_SETTING: 200})
    assert dict(
        joins._estimate_large_keys(facts, ["key"], 200).collect()
    ) == pytest.approx({0: 6000, None: 3000}, rel=0.1)
    joined_df = lookup_join(facts, lookup.drop("rows"), ["key"])
    assert_same_rows(joined_df, reference_join(facts, lookup))
    assert largest_partition_share(joined_df) < 0.25


def test_row_numbers_match_window_function(spark, as_if_large):
    df = spark.range(0, ROWS, 1, 7).selectExpr(
        "IF(id % 10 = 0, NULL, id % 10 > 1) AS kind", "xxhash64(id) AS x"
    )
    numbered_df = number_rows(df, ["kind"], [desc("x")], "place")
    window = Window.partitionBy("kind").orderBy(desc("x"))
    assert_same_rows(numbered_df, df.withColumn("place", row_number().over(window)))


def test_tied_rows_are_numbered_across_multiple_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = number_rows(
        spark.range(0, ROWS, 1, 16).selectExpr("id * 0 AS x"), [], [col("x")], "place"
    )
    assert sorted(row["place"] for row in numbered_df.collect()) == list(
        range(1, ROWS + 1)
    )
    assert largest_partition_share(numbered_df) <= 0.25


def test_with_row_id_keeps_duplicate_rows_evenly_partitioned(facts):
    assert largest_partition_share(with_row_id(facts).where("key = 0")) < 0.05


def test_running_totals_match_window_function(spark, as_if_large):
    df = spark.range(0, ROWS, 1, 7).selectExpr(
        "id % 10 > 1 AS kind", "xxhash64(id) AS x", "id % 7 AS size"
    )
    window = Window.partitionBy("kind")
    expected_df = df.select(
        "*", F.sum("size").over(window.orderBy("x")), F.sum("size").over(window)
    )
    assert_same_rows(
        running_totals(df, ["kind"], col("x"), {"so_far": "size"}), expected_df
    )
