"""Deduplicate boilerplate lines across documents using only built-in DataFrame functions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    equal_null,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from txnscore.functions.columns import evaluate_once
from txnscore.llm.corpus import TEXT, TEXT_KEY, nest_rows, unnest_rows
from txnscore.operators.joins import lookup_join
from txnscore.runtime import materialize, materialize_columnar

# Two 64-bit hashes make collisions negligible, even with a trillion distinct lines.
_LINE_HASH_COLUMNS = ("hash_a", "hash_b")


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove lines shared by many documents from ``text``; add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing ASCII letters.
    A line of at least ``min_length`` code points that appears in at least ``min_documents`` distinct documents is
    kept only in the one with the largest ID. All other lines keep their content and order.

    A null or empty text counts as one empty line and is returned as an empty string. All rows are preserved. Rows
    with the same ID count as one document; rows with a null ID are not counted and have all frequent lines removed.

    Only line hashes and positions are shuffled, and counts are pre-aggregated map-side.
    """
    corpus = nest_rows(docs)
    occurrences = materialize_columnar(_hash_lines(corpus, min_length))
    counts_per_doc = occurrences.groupBy(*_LINE_HASH_COLUMNS, "doc_id").count()
    line_stats = counts_per_doc.groupBy(*_LINE_HASH_COLUMNS).agg(
        count("doc_id").alias("documents"),
        F.max("doc_id").alias("keeper"),
        F.sum("count").alias("rows"),
    )
    frequent_lines = materialize(
        line_stats.where(col("documents") >= min_documents).drop("documents")
    )

    joined = lookup_join(
        occurrences, frequent_lines, _LINE_HASH_COLUMNS, rows_per_key="rows"
    )
    duplicates = joined.where(isnotnull("keeper") & ~equal_null("doc_id", "keeper"))
    positions_to_drop = materialize(
        duplicates.groupBy(*TEXT_KEY).agg(collect_set("position").alias("dropped"))
    )

    lines, dropped = col("lines"), col("dropped")
    remaining = transform(
        array_except(sequence(lit(0), size(lines) - 1), dropped), lambda pos: lines[pos]
    )
    text = when(isnull(dropped), coalesce(TEXT, lit(""))).otherwise(
        array_join(remaining, "\n")
    )
    return unnest_rows(
        lookup_join(corpus, positions_to_drop, TEXT_KEY).withColumn(
            "lines", evaluate_once(_split_lines())
        ),
        text.alias("text"),
        size(lines).cast("bigint").alias("n_lines"),
        coalesce(array_size(dropped), lit(0)).cast("bigint").alias("n_dropped"),
    )


def _split_lines() -> Column:
    return split(coalesce(TEXT, lit("")), "\n")


def _hash_lines(corpus: DataFrame, min_length: int) -> DataFrame:
    """Return the position and hash of each normalized line with at least ``min_length`` code points."""
    lines = corpus.select(
        *TEXT_KEY, posexplode(_split_lines()).alias("position", "line")
    )
    stripped = lines.withColumn(
        "line", evaluate_once(btrim("line", lit(string.whitespace)))
    )
    line = col("line")
    # lower() is much faster than translate(), but would also lowercase non-ASCII letters.
    is_ascii = length(line) == octet_length(line)
    key = when(is_ascii, lower(line)).otherwise(
        translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    normalized = stripped.where(length(line) >= min_length).withColumn("key", key)
    hashes = xxhash64("key").alias("hash_a"), xxhash64(lit(1), "key").alias("hash_b")
    return normalized.select(*TEXT_KEY, "position", *hashes)
