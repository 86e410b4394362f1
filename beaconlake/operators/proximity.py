"""Exact spherical distance joins, implemented as equi-joins on grid cells.

The grid is 3D Cartesian, so the antimeridian and the poles need no special handling. A chord is never longer
than its arc, so the cells that intersect a point's bounding cube contain everything within its search radius.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake import settings
from beaconlake.functions import geo
from beaconlake.operators.joins import salted_join
from beaconlake.operators.ranking import top_n_per_group
from beaconlake.operators.timeline import Timeline
from beaconlake.sources.scratch import materialize

_AXES = ("_x", "_y", "_z")
_COORDINATE_COLUMNS = ("latitude", "longitude")

# Distances are ranked to the millimetre. This margin covers the resulting ties and rounding at cell boundaries.
_MARGIN_M = 0.002
# Ratio of cell sizes between successive grid levels in the nearest-neighbour search.
_GRID_STEP = 4
# Points are sorted by Z-order within areas of about one degree.
_AREA_SHIFT = 46


def find_pairs_within_radius(
    query_df: DataFrame,
    target_df: DataFrame,
    radius_m: float,
    keys: Sequence[str] = (),
    radii_per_cell: int = 4,
) -> DataFrame:
    """Return all (``seeker``, ``target``) pairs with equal ``keys`` and a ``distance_m`` of at most ``radius_m``.

    Both inputs need ``latitude`` and ``longitude``. Query rows are returned in the ``seeker`` struct and target
    rows in ``target``. ``target_df`` is scanned twice. Larger cells mean fewer copies of each query row but more
    distance checks, which pays off if the keys are selective.
    """
    cell_size = F.lit(float(radii_per_cell * radius_m))
    probe_df = query_df.withColumns({"_reach": F.lit(radius_m), "_side": cell_size})
    return _grid_join(probe_df, target_df.withColumn("_side", cell_size), keys)


def _grid_join(
    query_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each query point to the targets within its radius ``_reach``, on a grid with cell size ``_side``."""

    def to_struct(df: DataFrame, name: str) -> Column:
        return F.struct(
            *(
                column
                for column in df.columns
                if column not in (*keys, "_reach", "_side")
            )
        ).alias(name)

    def to_cell(metres: Column) -> Column:
        return F.floor(metres / F.col("_side"))

    # One hash sorts faster than four columns. Collisions only add candidates, which are then filtered by distance.
    cell_key = F.xxhash64(*keys, "_side", *_AXES).alias("_cell")
    coordinates = dict(zip(_AXES, geo.cartesian_m(geo.row_position()), strict=True))
    target_cells_df = target_df.withColumns(
        {axis: to_cell(coordinates[axis]) for axis in _AXES}
    )
    probe_df = query_df.withColumns(coordinates)
    radius = F.col("_reach") + _MARGIN_M
    for axis in _AXES:
        probe_df = probe_df.withColumn(
            axis,
            F.explode(
                F.sequence(to_cell(F.col(axis) - radius), to_cell(F.col(axis) + radius))
            ),
        )

    candidates_df = salted_join(
        target_cells_df.select(cell_key, *keys, to_struct(target_df, "target")),
        probe_df.select(cell_key, *keys, to_struct(query_df, "seeker"), "_reach"),
        ["_cell", *keys],
        block_rows=settings.CELL_BLOCK_ROWS.of(target_cells_df),
    )
    distances_df = candidates_df.withColumn(
        "distance_m", geo.distance_m(F.col("seeker"), F.col("target"))
    )
    return distances_df.where(F.col("distance_m") <= F.col("_reach")).select(
        *keys, "seeker", "target", "distance_m"
    )


def find_nearest_neighbours(
    points_df: DataFrame, key: str, count: int, radius_m: float
) -> DataFrame:
    """Find each point's ``count`` nearest neighbours within ``radius_m``.

    Neighbours are ranked by distance to the millimetre, then by ``key``. To avoid quadratic cost in dense
    clusters such as depots, each distinct location is queried once and only its first ``count + 1`` points are
    candidates. Each query uses a radius just large enough to guarantee the result, on a grid sized to match.
    """
    points_df = materialize(points_df.select(key, *_COORDINATE_COLUMNS), "points")
    target_df = materialize(
        top_n_per_group(
            points_df, _COORDINATE_COLUMNS, [F.col(key)], count + 1, "_place"
        ),
        "residents",
    )

    min_level, max_level = (
        math.ceil(math.log(2 * metres, _GRID_STEP)) for metres in (_MARGIN_M, radius_m)
    )
    cell_sizes = F.lit(
        [float(_GRID_STEP) ** level for level in range(min_level, max_level + 1)]
    )
    best_size = F.array_min(
        F.filter(cell_sizes, lambda size: size >= 2 * F.col("_reach"))
    )
    locations_df = _with_search_radius(target_df, key, count, radius_m).where(
        F.col("_place") == 1
    )
    query_df = locations_df.select(
        *_COORDINATE_COLUMNS,
        "_reach",
        F.coalesce(best_size, F.array_max(cell_sizes)).alias("_side")
    )
    pairs_df = _grid_join(
        query_df,
        target_df.select(
            key, *_COORDINATE_COLUMNS, F.explode(cell_sizes).alias("_side")
        ),
        [],
    )

    candidates_df = pairs_df.select(
        "seeker.*", F.col("target")[key].alias("neighbour_id"), "distance_m"
    )
    nearest_df = top_n_per_group(
        candidates_df,
        _COORDINATE_COLUMNS,
        [F.round("distance_m", 3), F.col("neighbour_id")],
        count + 1,
        "_place",
    )
    shortlist = F.sort_array(
        F.collect_list(F.struct("_place", "neighbour_id", "distance_m"))
    ).alias("_shortlist")
    neighbours = F.slice(
        F.filter(
            "_shortlist", lambda candidate: candidate["neighbour_id"] != F.col(key)
        ),
        1,
        count,
    )
    joined_df = salted_join(
        points_df,
        nearest_df.groupBy(*_COORDINATE_COLUMNS).agg(shortlist),
        _COORDINATE_COLUMNS,
    )
    return joined_df.select(
        key, F.posexplode(neighbours).alias("index", "near")
    ).select(
        key,
        (F.col("index") + 1).alias("neighbour_rank"),
        "near.neighbour_id",
        "near.distance_m",
    )


def _with_search_radius(
    points_df: DataFrame, key: str, count: int, radius_m: float
) -> DataFrame:
    """Add ``_reach``, a search radius covering ``count`` Z-order neighbours, capped at ``radius_m``."""
    indexed_df = points_df.withColumn("_curve", geo.z_order(geo.row_position()))
    timeline = Timeline.of(
        indexed_df.withColumn("_area", F.shiftright("_curve", _AREA_SHIFT)),
        ["_area"],
        ["_curve", key],
    )
    nearby_positions = F.collect_list(geo.row_position()).over(
        timeline.window.rowsBetween(-count, count)
    )
    nearby_df = timeline.sliced.withColumn("_around", nearby_positions)
    distances = F.sort_array(
        F.transform("_around", lambda other: geo.distance_m(geo.row_position(), other))
    )
    return nearby_df.withColumn(
        "_reach", F.least(F.get(distances, count) + _MARGIN_M, F.lit(radius_m))
    )
