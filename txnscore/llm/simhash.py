"""Near-duplicate document detection using SimHash and an anchor-point join on the fingerprints.

Fingerprints within Hamming distance ``d`` differ by at most ``d // 2`` bits in one of their halves. The anchors
(join keys) of a half are the 2**26 codewords of the Hamming code on 31 of its bits. This code has covering
radius 1, so every value has exactly one home anchor at most one bit away. Each fingerprint is replicated to all
anchors within that radius plus the threshold, so it probes the home anchor of every possible match. For ``d = 3``
that is 16 anchors per half, with no false negatives.

Fingerprints are deduplicated before the join. Skewed anchors are split into tiles, and tasks emit a spanning
forest of their matches instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from txnscore.functions.columns import nested_literal
from txnscore.llm.arrays import (
    lengths_to_offsets,
    balanced_slices,
    offsets_to_segment_ids,
    concat_ranges,
)
from txnscore.llm.components import (
    find_connected_components,
    replace_with_roots,
    union_components,
)
from txnscore.llm.corpus import TEXT, TEXT_KEY, nest_rows, unnest_rows, make_text_udf
from txnscore.llm.words import WHITESPACE, Words
from txnscore.operators.joins import lookup_join
from txnscore.runtime import materialize, materialize_columnar

# Beyond this distance, each fingerprint would be replicated to thousands of anchors.
MAX_DISTANCE = 5

_SHINGLE_SEED = 42
_CODE_BITS = 31
_COVERING_RADIUS = 1
_PAIRS_PER_BATCH = 1 << 20


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a ``bigint``.

    Words are split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the XXH64 of more
    than half of the shingles. A text shorter than a shingle counts as one shingle; a text with no words gives 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Null and blank texts have
    fingerprint 0 and are linked as usual. Duplicate rows are preserved. Rows with null ids are linked too, but
    ``component_id`` is null only if all ids in the component are. ``tile_rows`` affects only the execution plan.
    """
    assigned_df = _assign_components(docs, shingle_words, max_distance, tile_rows)
    return assigned_df.select(
        "doc_id",
        "fingerprint",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 4096,
) -> DataFrame:
    """Keep exactly one row per component of :func:`simhash_components`, choosing the smallest id (nulls last)."""
    duplicates_df = _assign_components(
        docs, shingle_words, max_distance, tile_rows
    ).where(isnotnull("first"))
    keep_flags_df = duplicates_df.groupBy(*TEXT_KEY).agg(
        bool_or(_dedup_sort_key() == col("first")).alias("stays"),
        count("*").alias("rows"),
    )
    dedup_keys_df = materialize(keep_flags_df.where(~col("stays") | (col("rows") > 1)))
    flagged_df = lookup_join(
        nest_rows(docs), dedup_keys_df, TEXT_KEY, rows_per_key="rows"
    )
    deduped_df = flagged_df.where(isnull("stays"))
    if not dedup_keys_df.where("stays").isEmpty():
        deduped_df = deduped_df.unionByName(
            flagged_df.where("stays").dropDuplicates(list(TEXT_KEY))
        )
    return unnest_rows(deduped_df)


def hamming_links(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges (``node``, ``other``) giving the same components as all matching pairs of distinct fingerprints."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    flip_masks = _flips_by_syndrome(_COVERING_RADIUS + max_distance // 2)
    mask = (1 << _CODE_BITS) - 1
    simhash = col("fingerprint")
    upper_half = shiftrightunsigned(simhash, 32).bitwiseAND(mask) + (1 << _CODE_BITS)
    halves_df = fingerprints_df.select(
        simhash, explode(array(simhash.bitwiseAND(mask), upper_half)).alias("half")
    )

    replicas_df = lookup_join(
        _replicate_to_anchors(halves_df, flip_masks),
        _find_skewed_anchors(halves_df, flip_masks, tile_rows),
        ["anchor"],
    )
    is_home = col("at_home")
    grid_rows = coalesce("home_slices", lit(1))
    grid_cols = coalesce("visitor_slices", lit(1))
    salt = pmod(xxhash64(simhash), when(is_home, grid_rows).otherwise(grid_cols))
    row_tiles = sequence(salt * grid_cols, salt * grid_cols + grid_cols - 1)
    col_tiles = sequence(salt, salt + (grid_rows - 1) * grid_cols, grid_cols)
    salted_df = replicas_df.select(
        "anchor",
        explode(when(is_home, row_tiles).otherwise(col_tiles)).alias("tile"),
        is_home,
        simhash,
    )
    tiles_df = (
        salted_df.repartition("anchor", "tile")
        .groupBy("anchor", "tile")
        .agg(
            collect_list(when(is_home, simhash)).alias("homes"),
            collect_list(when(~is_home, simhash)).alias("visitors"),
        )
    )
    candidates_df = tiles_df.where(array_min("homes") < array_max("visitors")).select(
        "homes", "visitors"
    )
    # The spanning forest depends on row order, so materialize it before the next shuffle. Otherwise, recomputation
    # after executor loss could mix edges from two different forests, which may not connect the same fingerprints.
    return materialize(
        candidates_df.mapInArrow(
            partial(_compare_tiles, max_distance=max_distance),
            "node bigint, other bigint",
        )
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its component's smallest key as ``first`` (null for singletons)."""
    simhash = fingerprint(TEXT, shingle_words).alias("fingerprint")
    fingerprints_df = materialize_columnar(nest_rows(docs).select(*TEXT_KEY, simhash))
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    roots_df = find_connected_components(
        hamming_links(distinct_df, max_distance, tile_rows)
    )
    members_df = replace_with_roots(
        fingerprints_df.withColumn("root", col("fingerprint")), "root", roots_df
    )
    components_df = members_df.groupBy("root").agg(
        F.min(_dedup_sort_key()).alias("first"), count("*").alias("rows")
    )
    return lookup_join(
        members_df,
        materialize(components_df.where(col("rows") > 1)),
        ["root"],
        rows_per_key="rows",
    )


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), *TEXT_KEY)


def _flips_by_syndrome(radius: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks within ``radius`` that map a value to a codeword, lowest weight first."""
    flip_masks = [[] for _ in range(_CODE_BITS + 1)]
    for weight in range(radius + 1):
        for positions in combinations(range(1, _CODE_BITS + 1), weight):
            flip_masks[reduce(xor, positions, 0)].append(
                sum(1 << (pos - 1) for pos in positions)
            )
    return flip_masks


def _syndrome(half: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of the set bits. It is 0 for a codeword."""
    parity_bits = range(_CODE_BITS.bit_length())
    masks = [
        sum(1 << (pos - 1) for pos in range(1, _CODE_BITS + 1) if pos >> bit & 1)
        for bit in parity_bits
    ]
    return sum(
        bit_count(half.bitwiseAND(mask)) % 2 * (1 << bit)
        for bit, mask in enumerate(masks)
    )


def _replicate_to_anchors(
    halves_df: DataFrame, flip_masks: list[list[int]]
) -> DataFrame:
    """Emit one ``at_home`` replica per row, plus a probe replica for each ``anchor`` in range, including its home."""
    mask_lookup = nested_literal(
        [[masks[0], *masks] for masks in flip_masks], "array<array<bigint>>"
    )
    replicas_df = halves_df.select(
        "*", posexplode(get(mask_lookup, _syndrome(col("half")))).alias("place", "flip")
    )
    anchored_df = replicas_df.withColumns(
        {"anchor": col("half").bitwiseXOR(col("flip")), "at_home": col("place") == 0}
    )
    return anchored_df.drop("half", "place", "flip")


def _find_skewed_anchors(
    halves_df: DataFrame, flip_masks: list[list[int]], tile_rows: int
) -> DataFrame:
    """Find anchors that need multiple tiles, ignoring halves too rare to overflow a tile even when combined."""
    frequent_df = (
        halves_df.groupBy("half")
        .count()
        .where(col("count") > tile_rows // sum(map(len, flip_masks)))
    )

    def count_slices(condition: Column) -> Column:
        return greatest(ceil(F.sum(when(condition, col("count"))) / tile_rows), lit(1))

    is_home = col("at_home")
    slice_counts_df = (
        _replicate_to_anchors(frequent_df, flip_masks)
        .groupBy("anchor")
        .agg(
            count_slices(is_home).alias("home_slices"),
            count_slices(~is_home).alias("visitor_slices"),
        )
    )
    return materialize(slice_counts_df.where(col("visitor_slices") > 1))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.split(texts, WHITESPACE, lower=True)
    buffer, byte_offsets = words.spaced()
    shingle_starts, shingle_sizes, text_idx = words.shingles(shingle_words)
    starts = byte_offsets[shingle_starts]
    ends = byte_offsets[shingle_starts + shingle_sizes] - 1
    hash_fn = xxhash.xxh64_intdigest
    hashes = (
        hash_fn(buffer[start:end], _SHINGLE_SEED)
        for start, end in zip(memoryview(starts), memoryview(ends))
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(shingle_starts)).view(np.uint8).reshape(-1, 8)
    )

    # Counting byte values per text and then expanding them to bits takes an eighth of the work of counting each bit.
    bin_offsets = text_idx * 256
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ bits
        for byte in hash_bytes.T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(text_idx, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _compare_tiles(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's home and probe fingerprints, and link each match to the minimum of its local component."""
    for batch in tiles:
        homes, probes = (side.flatten().to_numpy() for side in batch.columns)
        home_offsets, probe_offsets = (
            lengths_to_offsets(side.value_lengths().to_numpy())
            for side in batch.columns
        )
        tile_idx = offsets_to_segment_ids(home_offsets)
        starts = probe_offsets[tile_idx]
        counts = np.diff(probe_offsets)[tile_idx]
        for chunk in balanced_slices(counts, _PAIRS_PER_BATCH):
            left = np.repeat(homes[chunk], counts[chunk])
            right = probes[concat_ranges(starts[chunk], counts[chunk])]
            is_match = (left < right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            nodes, endpoints = np.unique(
                np.concatenate([left[is_match], right[is_match]]), return_inverse=True
            )
            roots = nodes[
                union_components(np.arange(len(nodes)), *np.split(endpoints, 2))
            ]
            yield pa.record_batch(
                {"node": nodes[roots < nodes], "other": roots[roots < nodes]}
            )
