"""Find near-duplicate embeddings with an epsilon grid order join (Böhm et al., SIGMOD 2001).

Unit vectors with cosine similarity of at least ``t`` lie within ``epsilon = sqrt(2 - 2t)`` of each other, and so do
their projections onto the leading principal axes. Vectors are sorted by the grid cell of their projection, so each
interval of the sequence covers a compact region. Interval pairs whose bounding boxes are more than epsilon apart are
pruned; the rest are split and joined recursively. Spark recurses down to blocks, and tasks continue from there.

The join is exact. Pruning efficiency depends on the variance explained by the leading axes: if vectors are spread
evenly over many dimensions, nearly every pair of blocks in a group must be compared.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.llm import arrays, frames
from beaconlake.operators import measures
from beaconlake.operators.joins import Lookup
from beaconlake.operators.timeline import Timeline
from beaconlake.sources.scratch import materialize, materialize_with_metrics

# Subintervals per split in Spark, and the tile size at which tasks stop splitting and use matrix multiplication.
_FAN_OUT = 16
_TILE_ROWS = 256
# Minimum block size that justifies a task, and the memory limit for a block's float64 vectors and projections.
_SMALL_BLOCK_ROWS = 4096
_BLOCK_BYTES = 32 << 20
# Added to epsilon so that rounding error never prunes a pair exactly at the threshold.
_TOLERANCE = 1e-6


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    group: str | None = "label",
    *,
    axes: int = 16,
    sample_rows: int = 2048,
    block_rows: int | None = None,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row with ``vec_id`` and ``embedding``.

    Two rows match if their vectors have the same dimension and a cosine similarity of at least ``min_cosine`` in
    double precision, and they have the same value in the ``group`` column, if given. ``n_links`` counts a row's
    matches. ``component_id`` is the smallest id in its connected component, and the row with that id is kept.

    A row has no matches if its group is null, or if its vector is null, empty, zero, or has a null or non-finite
    element. Duplicate rows match each other and are all returned. A null id is only the smallest if the component
    has no other id. Extra columns are ignored, and empty input produces empty output.

    The grid has ``axes`` dimensions and is fitted on at most ``sample_rows`` vectors. Each task joins two blocks of
    ``block_rows`` rows at a time, sized from the input by default. These three parameters only affect performance.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, not at {min_cosine}")
    epsilon = math.sqrt(2 - 2 * min_cosine) + _TOLERANCE
    keyed_df = _with_node_keys(embeddings, F.col(group) if group else F.lit(0))
    by_node = keyed_df.where(F.col("node").isNotNull()).groupBy(
        "pool", "node", "embedding"
    )
    deduped_df = by_node.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    points, metrics = materialize_with_metrics(
        deduped_df, "points", count=F.count("*"), width=F.max(F.size("embedding"))
    )
    num_tasks = max(
        frames.get_shuffle_partitions(points),
        points.sparkSession.sparkContext.defaultParallelism,
    )
    block_rows = block_rows or _choose_block_rows(
        metrics["count"] or 0, (metrics["width"] or 0) + axes, num_tasks
    )

    basis = _fit_principal_axes(points, axes, sample_rows)
    sorted_df, last_block = _sort_by_grid(points, basis, epsilon, block_rows)
    pairs = _find_candidate_block_pairs(sorted_df, last_block, epsilon)
    pair_blocks = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    # A block is shuffled once per pair, and recomputing its projections is cheaper than shuffling them.
    by_pair = pair_blocks.join(sorted_df.drop("spot"), ["pool", "block"]).groupBy(
        "pool", "left", "right"
    )
    edges = by_pair.applyInArrow(
        lambda pair: _join_blocks(pair, basis, min_cosine, epsilon),
        "node binary, root binary, links long",
    )
    edges = materialize(edges, "links")

    link_counts = points.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    matched_df = link_counts.select("node", "first_id", n_links.alias("n_links")).where(
        F.col("n_links") > 0
    )
    components = frames.with_component_id(
        matched_df, "node", "first_id", edges.select("node", "root")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return (
        Lookup.of(components, "classes")
        .attach_to(keyed_df.select("vec_id", "node"), ["node"], "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def _with_node_keys(embeddings: DataFrame, group: Column) -> DataFrame:
    """Add ``pool``, the blocking key for comparisons, and ``node``, a 128-bit hash shared by exact duplicates."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = group.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    blocking_key = F.concat_ws(":", F.size(vector), group.cast("string"))
    hash_parts = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), blocking_key, vector)), 16, "0")
        for seed in (0, 1)
    )
    node = F.when(is_valid, F.unhex(F.concat(*hash_parts)))
    return embeddings.select(
        "vec_id", "embedding", blocking_key.alias("pool"), node.alias("node")
    )


def _choose_block_rows(num_points: int, floats_per_point: int, num_tasks: int) -> int:
    """Return the largest block size that fits in memory and keeps all tasks busy. Doubling it halves the shuffle."""
    return max(
        1,
        min(
            _BLOCK_BYTES // (8 * floats_per_point),
            max(_SMALL_BLOCK_ROWS, num_points // num_tasks),
        ),
    )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize the vectors, zero-padding the shorter ones."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project_vectors(unit_vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Project vectors onto the basis. Dimensions they don't share are dropped, which never increases a distance."""
    return unit_vectors[:, : len(basis)] @ basis[: unit_vectors.shape[1]]


def _fit_principal_axes(points: DataFrame, axes: int, sample_rows: int) -> np.ndarray:
    """Return the PCA axes as orthonormal columns, ordered by decreasing variance.

    ``points`` is in hash order, so its first rows are an unbiased sample.
    """
    sample = [row.embedding for row in points.select("embedding").take(sample_rows)]
    unit_vectors = _normalize_vectors(
        pa.array(sample or [[1.0]], pa.list_(pa.float64()))
    )
    return (
        np.linalg.svd(unit_vectors - unit_vectors.mean(axis=0), full_matrices=False)
        .Vh[:axes]
        .T
    )


def _sort_by_grid(
    points: DataFrame, basis: np.ndarray, epsilon: float, block_rows: int
) -> tuple[DataFrame, int]:
    """Return the points with their projection (``spot``), ``position`` and ``block``, plus the last block index."""

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        coords = _project_vectors(_normalize_vectors(vectors), basis)
        return pa.FixedSizeListArray.from_arrays(coords.ravel(), coords.shape[1]).cast(
            pa.list_(pa.float64())
        )

    projected_df = points.withColumn("spot", project("embedding")).drop("first_id")
    grid_df = projected_df.withColumn(
        "cell", F.transform("spot", lambda x: F.floor(x / epsilon).cast("int"))
    )
    ranked_df = (
        Timeline.of(grid_df, ["pool"], ["cell", "node"])
        .with_preceding(position=measures.count())
        .rows
    )
    position = F.coalesce("position", F.lit(0))
    projection = F.struct(
        *(F.col("spot")[axis].alias(f"axis_{axis}") for axis in range(basis.shape[1]))
    )
    blocks = ranked_df.withColumns(
        {
            "spot": projection,
            "position": position,
            "block": F.floor(position / block_rows),
        }
    )
    sorted_df, metrics = materialize_with_metrics(
        blocks.drop("cell"), "grid-order", last=F.max("block")
    )
    return sorted_df, metrics["last"] or 0


def _find_candidate_block_pairs(
    sorted_df: DataFrame, last_block: int, epsilon: float
) -> DataFrame:
    """Return the block pairs ``left <= right`` per ``pool`` that may contain a match, pruning top-down."""
    axes = sorted_df.schema["spot"].dataType.names

    def merge_bounding_boxes(boxes: DataFrame, interval: Column) -> DataFrame:
        low = F.struct(*(F.min(F.col("low")[axis]).alias(axis) for axis in axes))
        high = F.struct(*(F.max(F.col("high")[axis]).alias(axis) for axis in axes))
        return boxes.groupBy("pool", interval.alias("interval")).agg(
            low.alias("low"), high.alias("high")
        )

    parent = F.floor(F.col("interval") / _FAN_OUT)
    point_boxes = sorted_df.withColumns({"low": F.col("spot"), "high": F.col("spot")})
    levels = [materialize(merge_bounding_boxes(point_boxes, F.col("block")), "boxes")]
    while _FAN_OUT ** (len(levels) - 1) <= last_block:
        levels.append(merge_bounding_boxes(levels[-1], parent))

    left = F.col("left_part")
    right = F.col("right_part")
    gaps = [
        F.greatest(
            left.low[axis] - right.high[axis],
            right.low[axis] - left.high[axis],
            F.lit(0),
        )
        for axis in axes
    ]
    is_candidate = (left.interval <= right.interval) & (
        sum(gap**2 for gap in gaps) <= epsilon**2
    )
    pairs = levels.pop().select(
        "pool", F.col("interval").alias("left"), F.col("interval").alias("right")
    )
    for boxes in reversed(levels):
        for side in ("left", "right"):
            box = F.struct("interval", "low", "high").alias(f"{side}_part")
            pairs = pairs.join(
                boxes.select("pool", parent.alias(side), box), ["pool", side]
            )
        pairs = pairs.where(is_candidate).select(
            "pool", left.interval.alias("left"), right.interval.alias("right")
        )
    return pairs


def _join_blocks(
    pair: pa.Table, basis: np.ndarray, min_cosine: float, epsilon: float
) -> pa.Table:
    """Join two blocks, or self-join one. Return each matched point with its match count and union-find root."""
    pair = pair.sort_by("position")
    unit_vectors = _normalize_vectors(pair["embedding"].combine_chunks())
    coords = _project_vectors(unit_vectors, basis)
    block_ids = pair["block"].to_numpy()
    copy_counts = pair["copies"].to_numpy()
    left_block = slice(0, int(np.count_nonzero(block_ids == block_ids[0])))
    right_block = (
        left_block
        if left_block.stop == len(pair)
        else slice(left_block.stop, len(pair))
    )

    degrees = np.zeros(len(pair), np.int64)
    forest = arrays.UnionFind(len(pair))
    for left, right in _iter_candidate_tile_pairs(
        coords, left_block, right_block, epsilon
    ):
        is_match = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        if left == right:
            is_match = np.triu(is_match, 1)
        degrees[left] += is_match @ copy_counts[right]
        degrees[right] += copy_counts[left] @ is_match
        rows, columns = np.nonzero(
            is_match & (forest.root[left, None] != forest.root[right])
        )
        forest.link(left.start + rows, right.start + columns)
    return pa.table(
        {"node": pair["node"], "root": pair["node"].take(forest.root), "links": degrees}
    ).filter(degrees > 0)


def _iter_candidate_tile_pairs(
    coords: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two intervals into tile pairs, pruning by bounding box and then by projected distance."""
    gaps = np.maximum(
        coords[left].min(0) - coords[right].max(0),
        coords[right].min(0) - coords[left].max(0),
    )
    if left.start > right.start or np.linalg.norm(gaps.clip(min=0)) > epsilon:
        return
    pairs = [
        (left_part, right_part)
        for left_part in _split_interval(left)
        for right_part in _split_interval(right)
    ]
    if len(pairs) > 1:
        for pair in pairs:
            yield from _iter_candidate_tile_pairs(coords, *pair, epsilon)
    elif _min_squared_distance(coords[left], coords[right]) <= epsilon**2:
        yield left, right


def _min_squared_distance(left: np.ndarray, right: np.ndarray) -> float:
    return (
        ((-2 * left) @ right.T + (right**2).sum(axis=1)).min(axis=1)
        + (left**2).sum(axis=1)
    ).min()


def _split_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _TILE_ROWS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
