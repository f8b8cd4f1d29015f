"""Near-duplicate detection for embeddings using an epsilon grid order (EGO) join.

Two unit vectors have cosine similarity at least ``c`` if and only if their distance is at most
``epsilon = sqrt(2 - 2c)``, and projection never increases distance. Vectors are therefore projected onto their
leading principal axes and sorted by cell in a grid of width epsilon. The sorted sequence is self-joined recursively:
pairs of intervals whose bounding boxes are more than epsilon apart are pruned, and the rest are subdivided. Spark
recurses down to intervals of a few blocks, then each task recurses on its pair down to matrix multiplications.

The join is exact, but pruning depends on the data: if vectors are spread uniformly over many dimensions, no
interval pair can be pruned and the cost is quadratic in the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    mode,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from txnscore.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from txnscore.llm.components import (
    find_connected_components,
    replace_with_roots,
    union_components,
)
from txnscore.operators.joins import lookup_join
from txnscore.operators.ranking import number_rows
from txnscore.runtime import materialize, materialize_columnar, cap_partitions
from txnscore.schemas import require_columns

_FAN_OUT = 16
# Each task holds two intervals in memory. Longer intervals replicate each vector to fewer tasks.
_MAX_BLOCKS_PER_INTERVAL = 16
_LEAF_ROWS = 512
_MAX_FITTED_DIMENSIONS = 2048
_ROUNDING_MARGIN = 1e-6


def embedding_components(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    axes: int = 8,
    block_values: int = 1 << 18,
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows into connected components of near-duplicates.

    Two rows share an edge if their cosine similarity, in double precision, is at least ``min_cosine``. For each input
    row, returns ``vec_id``; ``n_links``, its degree; ``component_id``, the smallest id in its component; and ``kept``,
    whether ``vec_id`` equals ``component_id``. Vectors that are null, empty, all zeros or contain a null or non-finite
    value have no edges, and vectors of different dimensions never match. Duplicate rows count as separate vectors.
    Rows with a null id still match, but are ignored when choosing the component id. Other columns are ignored.

    ``axes`` (the number of principal axes) and ``block_values`` (embedding values per block) affect only the execution
    plan, not the results.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"min_cosine must be from -1 to 1, not {min_cosine}")
    require_columns(vectors, ("vec_id", "embedding"), "the vectors")
    # Upcast float32 only inside tasks, which halves storage and shuffle size.
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = (
        col("embedding") if is_float32 else col("embedding").cast("array<double>")
    )
    rows = vectors.select(
        col("vec_id").cast("bigint"), _null_if_invalid(embedding).alias("embedding")
    )
    valid_rows = rows.where(isnotnull("embedding"))
    vector_counts = valid_rows.groupBy("embedding").agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = materialize_columnar(
        vector_counts.withColumns(
            {"node": monotonically_increasing_id(), **_embedding_hash_columns()}
        )
    )

    edges = materialize(_grid_order_join(nodes, min_cosine, axes, block_values))
    degrees = materialize(edges.groupBy("node").agg(F.sum("links").alias("links")))
    matched_nodes = lookup_join(nodes.drop("embedding"), degrees, ["node"]).where(
        "links > 0 OR copies > 1"
    )
    with_roots = materialize(
        replace_with_roots(matched_nodes, "node", find_connected_components(edges))
    )
    component_stats = materialize(
        with_roots.groupBy("node").agg(
            F.min("first_id").alias("smallest"), count("*").alias("rows")
        )
    )
    assignments = materialize(
        lookup_join(with_roots, component_stats, ["node"], rows_per_key="rows").drop(
            "node", "first_id"
        )
    )

    joined = lookup_join(
        rows.withColumns(_embedding_hash_columns()).drop("embedding"),
        assignments,
        list(_embedding_hash_columns()),
    )
    component_id = coalesce("smallest", "vec_id")
    return joined.select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        equal_null("vec_id", component_id).alias("kept"),
    )


def _null_if_invalid(vector: Column) -> Column:
    # Spark orders NaN above infinity, so checking the min and max catches every non-finite value.
    max_abs = greatest(F.abs(array_min(vector)), F.abs(array_max(vector)))
    return when(
        (max_abs > 0) & (max_abs < math.inf) & forall(vector, isnotnull), vector
    )


def _embedding_hash_columns() -> dict[str, Column]:
    return {
        "digest_a": xxhash64("embedding"),
        "digest_b": xxhash64(size("embedding"), "embedding"),
    }


def _grid_order_join(
    nodes: DataFrame, min_cosine: float, axes: int, block_values: int
) -> DataFrame:
    """Return each matched ``node`` with its local degree (``links``) and root (``other``), per interval pair."""
    epsilon = math.sqrt(2 - 2 * min_cosine) + _ROUNDING_MARGIN
    vectors = nodes.select(
        "node", "copies", "embedding", size("embedding").alias("length")
    )
    basis = _principal_axes(vectors, axes)

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        points = _normalize_vectors(embeddings, len(basis)) @ basis
        return pa.ListArray.from_arrays(
            np.arange(0, points.size + 1, axes, dtype=np.int32), points.ravel()
        )

    cell = transform("point", lambda coordinate: floor(coordinate / epsilon))
    projected = vectors.withColumn("point", project("embedding")).withColumn(
        "cell", cell
    )
    ordered = number_rows(
        projected, ["length"], [col("cell"), col("point")], "position"
    )
    rows_per_block = ceil(lit(block_values) / col("length"))
    with_bounds = ordered.withColumns({"low": col("point"), "high": col("point")})
    members = sort_array(
        collect_list(struct("position", "node", "copies", "point", "embedding"))
    )
    by_block = with_bounds.groupBy(
        "length", floor((col("position") - 1) / rows_per_block).alias("block")
    )
    blocks = _assign_intervals(
        materialize_columnar(
            by_block.agg(*_bounding_box(axes), members.alias("members"))
        )
    )

    boxes = materialize(blocks.groupBy("length", "interval").agg(*_bounding_box(axes)))
    interval_id = explode(array_distinct(array("left", "right")))
    candidate_pairs = find_close_interval_pairs(boxes, axes, epsilon).withColumn(
        "interval", interval_id
    )
    pair_blocks = candidate_pairs.join(
        blocks.drop("low", "high").hint("merge"), ["length", "interval"]
    )

    def compare(group: pa.Table) -> pa.Table:
        return _compare_intervals(group, min_cosine, epsilon)

    return pair_blocks.groupBy("length", "left", "right").applyInArrow(
        compare, "node bigint, links bigint, other bigint"
    )


def _assign_intervals(blocks: DataFrame) -> DataFrame:
    """Add an ``interval`` column that groups consecutive blocks, targeting about two interval pairs per core."""
    target_intervals = math.ceil(
        2 * math.sqrt(blocks.sparkSession.sparkContext.defaultParallelism)
    )
    blocks_per_interval = min(
        math.ceil(max(blocks.count(), 1) / target_intervals), _MAX_BLOCKS_PER_INTERVAL
    )
    return blocks.withColumn("interval", floor(col("block") / blocks_per_interval))


def find_close_interval_pairs(boxes: DataFrame, axes: int, epsilon: float) -> DataFrame:
    """Return the interval pairs ``left <= right`` whose bounding boxes are within ``epsilon``.

    Recurses on coarser parent intervals first, and expands only the parent pairs that are not pruned.
    """
    if boxes.where(col("interval") >= _FAN_OUT).isEmpty():
        pairs = boxes.where(col("interval") == 0).select(
            "length", lit(0).alias("left"), lit(0).alias("right")
        )
    else:
        by_parent = boxes.groupBy(
            "length", floor(col("interval") / _FAN_OUT).alias("interval")
        )
        pairs = find_close_interval_pairs(
            materialize(by_parent.agg(*_bounding_box(axes))), axes, epsilon
        )
    for side in ("left", "right"):
        children = explode(
            sequence(col(side) * _FAN_OUT, col(side) * _FAN_OUT + _FAN_OUT - 1)
        )
        side_boxes = boxes.select(
            "length",
            col("interval").alias(side),
            struct("low", "high").alias(f"{side}_box"),
        )
        pairs = pairs.withColumn(side, children).join(side_boxes, ["length", side])
    left = col("left_box")
    right = col("right_box")
    gaps = [
        greatest(left.low[i] - right.high[i], right.low[i] - left.high[i], lit(0.0))
        for i in range(axes)
    ]
    is_candidate = (col("left") <= col("right")) & (
        sum(gap * gap for gap in gaps) <= epsilon**2
    )
    return pairs.where(is_candidate).select("length", "left", "right")


def _bounding_box(axes: int) -> tuple[Column, Column]:
    low = array(*(F.min(col("low")[axis]) for axis in range(axes)))
    high = array(*(F.max(col("high")[axis]) for axis in range(axes)))
    return low.alias("low"), high.alias("high")


def _principal_axes(vectors: DataFrame, axes: int) -> np.ndarray:
    """Fit PCA on the normalized vectors and return the leading principal axes as matrix columns.

    Uses the most common vector dimension, capped at ``_MAX_FITTED_DIMENSIONS``.
    """
    dim = min(
        vectors.agg(mode("length", deterministic=True)).first()[0] or 1,
        _MAX_FITTED_DIMENSIONS,
    )

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            rows = np.column_stack(
                [_normalize_vectors(batch["embedding"], dim), np.ones(len(batch))]
            )
            gram += rows.T @ rows
        nonzero = np.flatnonzero(gram)
        yield pa.record_batch({"place": nonzero, "value": gram.ravel()[nonzero]})

    partial_sums = cap_partitions(vectors.select("embedding")).mapInArrow(
        compute_moments, "place bigint, value double"
    )
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((dim + 1, dim + 1))
    gram.flat[sums["place"].to_numpy()] = sums["value"].to_numpy()
    scatter = gram[:-1, :-1] - np.outer(gram[-1, :-1], gram[-1, :-1]) / max(
        gram[-1, -1], 1
    )
    basis = np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :axes]
    return np.pad(basis, ((0, 0), (0, axes - basis.shape[1])))


def _normalize_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``dim`` dimensions."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
    row_idx = offsets_to_segment_ids(offsets)
    # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1][row_idx]
    )
    values /= np.sqrt(np.add.reduceat(values * values, offsets[:-1]))[row_idx]
    if (np.diff(offsets) == dim).all():
        return values.reshape(-1, dim)
    col_idx = np.arange(len(values)) - offsets[row_idx]
    in_bounds = col_idx < dim
    matrix = np.zeros((len(vectors), dim))
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix


def _compare_intervals(blocks: pa.Table, min_cosine: float, epsilon: float) -> pa.Table:
    """Compare the ``left`` and ``right`` intervals (possibly the same) and return matched nodes' degrees and roots."""
    dim, left, right = (blocks[name][0].as_py() for name in ("length", "left", "right"))
    order = np.argsort(blocks["block"].to_numpy())
    members = [blocks["members"][i].values for i in order]
    intervals = np.repeat(
        blocks["interval"].to_numpy()[order], [len(block) for block in members]
    )
    unit_vectors = np.vstack(
        [_normalize_vectors(block.field("embedding"), dim) for block in members]
    )
    points = (
        np.concatenate([block.field("point").flatten() for block in members])
        .reshape(len(unit_vectors), -1)
        .T.copy()
    )
    nodes, copies = (
        np.concatenate([block.field(name) for block in members])
        for name in ("node", "copies")
    )

    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    slices = (
        slice(*np.searchsorted(intervals, [side, side + 1])) for side in (left, right)
    )
    for src, dst in _find_similar_pairs(
        unit_vectors, _find_close_leaf_pairs(points, *slices, epsilon), min_cosine
    ):
        np.add.at(degrees, src, copies[dst])
        np.add.at(degrees, dst, copies[src])
        roots = union_components(roots, src, dst)
    matched = np.flatnonzero(degrees)
    return pa.table(
        {
            "node": nodes[matched],
            "links": degrees[matched],
            "other": nodes[roots[matched]],
        }
    )


def _find_similar_pairs(
    unit_vectors: np.ndarray,
    leaf_pairs: Iterator[tuple[slice, slice]],
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each leaf pair, yield the row index pairs with similarity of at least ``min_cosine``, lower index first.

    A float32 prefilter, at half the cost, discards rows that miss the threshold by more than its rounding error.
    """
    vectors_f32 = unit_vectors.astype(np.float32)
    threshold_f32 = min_cosine - (unit_vectors.shape[1] + 4) * np.finfo(np.float32).eps
    for rows, columns in leaf_pairs:
        candidates = rows.start + np.flatnonzero(
            (vectors_f32[columns] @ vectors_f32[rows].T).max(axis=0) >= threshold_f32
        )
        matches = np.flatnonzero(
            unit_vectors[candidates] @ unit_vectors[columns].T >= min_cosine
        )
        src, dst = np.divmod(matches, columns.stop - columns.start)
        src, dst = candidates[src], dst + columns.start
        yield src[src < dst], dst[src < dst]


def _find_close_leaf_pairs(
    points: np.ndarray, rows: slice, columns: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two intervals to leaf size, pruning pairs beyond ``epsilon`` or below the diagonal."""
    left, right = points[:, rows], points[:, columns]
    gaps = np.maximum(left.min(1) - right.max(1), right.min(1) - left.max(1)).clip(0)
    if rows.start >= columns.stop or gaps @ gaps > epsilon**2:
        return
    if max(left.shape[1], right.shape[1]) <= _LEAF_ROWS:
        yield rows, columns
        return
    for row_part in _split_interval(rows):
        for column_part in _split_interval(columns):
            yield from _find_close_leaf_pairs(points, row_part, column_part, epsilon)


def _split_interval(interval: slice) -> tuple[slice, ...]:
    if interval.stop - interval.start <= _LEAF_ROWS:
        return (interval,)
    middle = (interval.start + interval.stop) // 2
    return slice(interval.start, middle), slice(middle, interval.stop)
