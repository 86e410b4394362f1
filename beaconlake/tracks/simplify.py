"""Simplify each device's daily track with the Douglas-Peucker algorithm, using planar distances in degrees.

A track too long for one task is split only at retained fixes, so its result is identical. Its recursion runs in
multiple passes. In each pass, a task receives all fixes near both ends of an unresolved segment, but only a summary
of each block in between (flagged ``is_outline``): the convex hull, which bounds the block, and the fix farthest from
the segment's chord. The task recurses while this data determines each split exactly, and defers the remaining segments
to the next pass. As with the standard algorithm, the worst case is quadratic, when each level splits off only one fix.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.layers.fixes import COLUMNS, ORDER_COLUMNS
from beaconlake.operators import groups, measures
from beaconlake.operators.timeline import IS_SPLIT, Timeline
from beaconlake.sources.scratch import materialize, materialize_with_metrics

TOLERANCE_DEGREES = 0.0002

_TRACK_KEYS = ["device_id", "event_date"]
_POINT_COLUMNS = ["position", "longitude", "latitude"]


def simplify(
    fixes: DataFrame, tolerance: float = TOLERANCE_DEGREES, block_rows: int = 25_000
) -> DataFrame:
    """Return a subset of fixes such that every dropped fix is within ``tolerance`` of the simplified track.

    For a long track, a task holds at most four full blocks of ``block_rows``. Block size does not affect the result.
    """
    points = fixes.select(*COLUMNS)
    tracks = Timeline.of(
        points.withColumn("event_date", F.col("event_timestamp").cast("date")),
        _TRACK_KEYS,
        ORDER_COLUMNS,
    )
    simplified = tracks.where(~F.col(IS_SPLIT)).map_slices(
        partial(_simplify_tracks, tolerance=tolerance), points.schema
    )
    if tracks.cuts is None:
        return simplified
    indexed_fixes = (
        tracks.where(F.col(IS_SPLIT))
        .with_preceding(position=measures.count())
        .rows.fillna({"position": 0})
    )
    return simplified.unionByName(
        _simplify_in_passes(
            materialize(indexed_fixes, "long-tracks"), tolerance, block_rows
        )
    )


def _simplify_in_passes(
    fixes: DataFrame, tolerance: float, block_rows: int
) -> DataFrame:
    position = F.col("position")
    first = F.col("first.position")
    last = F.col("last.position")
    block, first_block, last_block = (
        F.floor(index / block_rows) for index in (position, first, last)
    )
    point = F.struct(*_POINT_COLUMNS)
    segments = fixes.groupBy(*_TRACK_KEYS).agg(
        F.min(point).alias("first"), F.max(point).alias("last")
    )
    results = []
    while True:
        segment_blocks = segments.withColumn(
            "block", F.explode(F.sequence(first_block, last_block))
        )
        segment_fixes = (
            fixes.withColumn("block", block)
            .join(segment_blocks, [*_TRACK_KEYS, "block"])
            .where(position.between(first, last))
        )
        segment_fixes = segment_fixes.withColumns(
            {
                "stretch": first,
                "is_outline": block.between(first_block + 2, last_block - 2),
            }
        )
        candidates = groups.map_groups(
            segment_fixes,
            [*_TRACK_KEYS, "block", "stretch"],
            ["position"],
            _filter_to_hull_points,
            segment_fixes.schema,
        )
        simplify_fn = partial(_simplify_segments, tolerance=tolerance)
        simplified = groups.map_groups(
            candidates,
            [*_TRACK_KEYS, "stretch"],
            ["position"],
            simplify_fn,
            segment_fixes.schema,
        )
        simplified, metrics = materialize_with_metrics(
            simplified, "thinned", open=F.count("last")
        )
        results.append(simplified.select(*COLUMNS))
        if not metrics["open"]:
            return reduce(DataFrame.union, results).distinct()
        segments = simplified.where(F.col("last").isNotNull()).select(
            *_TRACK_KEYS, point.alias("first"), "last"
        )


def _to_complex_points(fixes: pa.Table) -> np.ndarray:
    return fixes["longitude"].to_numpy() + 1j * fixes["latitude"].to_numpy()


def _simplify_tracks(
    tracks: pa.Table, starts: np.ndarray, tolerance: float
) -> pa.Table:
    keep_mask, _ = _douglas_peucker(
        _to_complex_points(tracks), starts, np.zeros(len(tracks), bool), tolerance
    )
    return tracks.select(COLUMNS).filter(keep_mask)


def _simplify_segments(
    sparse: pa.Table, starts: np.ndarray, tolerance: float
) -> pa.Table:
    """Return the retained fixes, with ``last`` set to the end of the unresolved segment each one starts, or null."""
    keep_mask, unresolved_ends = _douglas_peucker(
        _to_complex_points(sparse), starts, sparse["is_outline"].to_numpy(), tolerance
    )
    endpoints = (
        sparse.select(_POINT_COLUMNS)
        .to_struct_array()
        .take(pa.array(unresolved_ends, mask=unresolved_ends < 0))
    )
    return sparse.set_column(
        sparse.column_names.index("last"), "last", endpoints
    ).filter(keep_mask)


def _filter_to_hull_points(pieces: pa.Table, starts: np.ndarray) -> pa.Table:
    points = _to_complex_points(pieces)
    keep_mask = ~pieces["is_outline"].to_numpy()
    for start, size in zip(starts, groups.sizes(starts, len(points)), strict=True):
        if not keep_mask[start]:
            block_points = points[start : start + size]
            endpoints = (pieces[name][start].as_py() for name in ("first", "last"))
            chord_ends = (
                np.array([complex(end["longitude"], end["latitude"])])
                for end in endpoints
            )
            keep_mask[
                start
                + np.array(
                    [
                        _distances_to_segment(block_points, *chord_ends).argmax(),
                        *_convex_hull(block_points),
                    ]
                )
            ] = True
    return pieces.filter(keep_mask)


def _convex_hull(points: np.ndarray) -> list[int]:
    """Return the indices of the convex hull's vertices, using Quickhull."""
    vertices = [points.argmin(), points.argmax()]
    all_indices = np.arange(len(points))
    edges = [(*vertices, all_indices), (*vertices[::-1], all_indices)]
    while edges:
        start, end, candidates = edges.pop()
        cross_product = (
            (points[candidates] - points[start])
            * (points[end] - points[start]).conjugate()
        ).imag
        if (cross_product > 0).any():
            vertices.append(candidates[cross_product.argmax()])
            outside_indices = candidates[
                (cross_product > 0) & (candidates != vertices[-1])
            ]
            edges += [
                (start, vertices[-1], outside_indices),
                (vertices[-1], end, outside_indices),
            ]
    return vertices


def _douglas_peucker(
    points: np.ndarray, starts: np.ndarray, is_outline: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of retained points and, per point, the end index of the unresolved segment it starts, or -1.

    Each iteration processes one recursion level, vectorized over all segments (``first`` to ``last``). A block summary
    is guaranteed to contain the farthest point only at the top level. At deeper levels it only gives an upper bound.
    """
    first = starts
    last = starts + groups.sizes(starts, len(points)) - 1
    keep_mask = np.zeros(len(points), bool)
    unresolved_ends = np.full(len(points), -1)
    is_below_top_level = False
    while len(first):
        keep_mask[first] = keep_mask[last] = True
        has_outline_endpoint = is_outline[first] | is_outline[last]
        unresolved_ends[first[has_outline_endpoint]] = last[has_outline_endpoint]
        should_search = ~has_outline_endpoint & (last - first > 1)
        first = first[should_search]
        last = last[should_search]

        farthest, distances = _find_farthest_points(points, first, last)
        should_defer = (
            (distances > tolerance) & is_outline[farthest] & is_below_top_level
        )
        unresolved_ends[first[should_defer]] = last[should_defer]
        should_split = (distances > tolerance) & ~should_defer
        first = np.append(first[should_split], farthest[should_split])
        last = np.append(farthest[should_split], last[should_split])
        is_below_top_level = True
    return keep_mask, unresolved_ends


def _find_farthest_points(
    points: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of the interior point farthest from each segment's chord. Ties use the first."""
    counts = last - first - 1
    offsets = np.cumsum(counts) - counts
    interior_indices = np.arange(counts.sum()) + np.repeat(first + 1 - offsets, counts)
    distances = _distances_to_segment(
        points[interior_indices],
        *(np.repeat(points[end], counts) for end in (first, last)),
    )
    max_distances = np.maximum.reduceat(distances, offsets)
    candidates = np.where(
        distances == np.repeat(max_distances, counts), interior_indices, len(points)
    )
    return np.minimum.reduceat(candidates, offsets), max_distances


def _distances_to_segment(
    points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    offsets, chord = points - start, end - start
    projection = np.divide(
        offsets, chord, out=np.zeros_like(offsets), where=chord != 0
    ).real
    return np.abs(offsets - projection.clip(0, 1) * chord)
