"""Spatial aggregations of fleet activity: map tiles and hotspots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import geo, quality
from beaconlake.operators.components import COMPONENT, with_component
from beaconlake.operators.joins import with_group_totals
from beaconlake.sources.scratch import materialize

ZOOM_LEVELS = (10, 13, 16)
HOTSPOT_CELLS_PER_DEGREE = 1024
HOTSPOT_MIN_FIXES = 5

# The Web Mercator projection does not cover the poles.
_MAX_MERCATOR_LATITUDE = 85
# (north, east) offsets for four of a cell's eight neighbours. Adjacency is symmetric, so the rest are redundant.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def aggregate_activity_tiles(
    fixes: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Count readings, distinct devices and delayed readings per Web Mercator tile.

    Fixes are aggregated once, per device and tile at the maximum zoom. Coarser tile indices are derived by bit shifts.
    """
    max_zoom = max(zoom_levels)
    x, y = geo.map_tile(geo.row_position(), max_zoom)
    device_tiles_df = (
        fixes.where(
            F.col("latitude").between(-_MAX_MERCATOR_LATITUDE, _MAX_MERCATOR_LATITUDE)
        )
        .groupBy("device_id", x.alias("x"), y.alias("y"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(quality.is_delayed(quality.lag_seconds())).alias("delayed"),
        )
    )
    tiles = (
        F.struct(
            F.lit(zoom).alias("zoom"),
            *(
                F.shiftright(axis, max_zoom - zoom).alias(f"tile_{axis}")
                for axis in "xy"
            ),
        )
        for zoom in zoom_levels
    )
    exploded_df = device_tiles_df.select("*", F.inline(F.array(*tiles)))
    return exploded_df.groupBy("zoom", "tile_x", "tile_y").agg(
        F.sum("readings").alias("reading_count"),
        F.countDistinct("device_id").alias("device_count"),
        F.sum("delayed").alias("delayed_readings"),
    )


def find_hotspot_regions(
    fixes: DataFrame, min_fixes: int = HOTSPOT_MIN_FIXES
) -> DataFrame:
    """Assign each dense cell to a connected region of adjacent dense cells, identified by its smallest cell index."""

    def encode_cell_id(north_offset: int = 0, east_offset: int = 0) -> Column:
        return (
            F.shiftleft(F.col("cell_y").cast("bigint") + north_offset, 32)
            + F.col("cell_x")
            + east_offset
        )

    cells_df = fixes.groupBy(
        geo.cell_index(F.col("latitude"), HOTSPOT_CELLS_PER_DEGREE).alias("cell_y"),
        geo.cell_index(F.col("longitude"), HOTSPOT_CELLS_PER_DEGREE).alias("cell_x"),
    ).agg(F.count("*").alias("fix_count"))
    dense_df = materialize(
        cells_df.where(F.col("fix_count") >= min_fixes).withColumn(
            "cell", encode_cell_id()
        ),
        "cells",
    )

    neighbours_df = dense_df.select(
        F.col("cell").alias("own"),
        F.explode(
            F.array(*(encode_cell_id(*offset) for offset in _FORWARD_NEIGHBOUR_OFFSETS))
        ),
    )
    edges_df = neighbours_df.toDF("own", "cell").join(dense_df, "cell", "left_semi")
    min_cell = F.min(F.struct("cell_y", "cell_x"))
    regions_df = with_group_totals(
        with_component(dense_df, "cell", edges_df),
        [COMPONENT],
        min_cell["cell_y"].alias("region_y"),
        min_cell["cell_x"].alias("region_x"),
        F.count("*").alias("region_cells"),
        F.sum("fix_count").alias("region_fixes"),
    )
    return regions_df.drop(COMPONENT, "cell")
