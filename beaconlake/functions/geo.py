"""Geospatial functions on a spherical Earth. A *position* is any struct with ``latitude`` and ``longitude`` fields."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)

_Z_ORDER_BITS = 31


def position(latitude: Column, longitude: Column) -> Column:
    return F.struct(latitude.alias("latitude"), longitude.alias("longitude"))


def row_position() -> Column:
    """Build a position from the current row's ``latitude`` and ``longitude`` columns."""
    return F.struct("latitude", "longitude")


def is_plausible(point: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which GPS receivers report when they have no fix."""
    latitude = point["latitude"]
    longitude = point["longitude"]
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def distance_m(start: Column, end: Column) -> Column:
    """Return the great-circle distance in metres, using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(end["latitude"] - start["latitude"]) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(end["longitude"] - start["longitude"]) / 2), 2)
    haversine = (
        lat_term
        + F.cos(F.radians(start["latitude"]))
        * F.cos(F.radians(end["latitude"]))
        * lon_term
    )
    # For antipodal points, floating-point error can push the asin argument above 1.
    return 2 * EARTH_RADIUS_M * F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2))


def cartesian_m(point: Column) -> tuple[Column, Column, Column]:
    """Return Earth-centred x, y and z in metres, for grids with no discontinuity at the antimeridian or poles."""
    latitude = F.radians(point["latitude"])
    longitude = F.radians(point["longitude"])
    axis_distance = EARTH_RADIUS_M * F.cos(latitude)
    return (
        axis_distance * F.cos(longitude),
        axis_distance * F.sin(longitude),
        EARTH_RADIUS_M * F.sin(latitude),
    )


def wrap_longitude(degrees: Column) -> Column:
    """Normalize a longitude to the range -180 to 180."""
    return F.pmod(degrees + 180, F.lit(360.0)) - 180


def cell_index(degrees: Column, cells_per_degree: int) -> Column:
    """Return the row or column index in a regular latitude/longitude grid."""
    return F.floor(degrees * cells_per_degree).cast("int")


def cell_hash(point: Column, cells_per_degree: int) -> Column:
    """Hash a point's latitude/longitude grid cell. Null and out-of-range coordinates are accepted."""
    return F.xxhash64(
        *(F.rint(point[name] * cells_per_degree) for name in ("latitude", "longitude"))
    )


def map_tile(point: Column, zoom: int) -> tuple[Column, Column]:
    """Return the x and y indices of the Web Mercator tile containing ``point``."""
    tiles_per_axis = 2**zoom
    x = F.least(
        F.floor(tiles_per_axis * (point["longitude"] + 180) / 360),
        F.lit(tiles_per_axis - 1),
    )
    y = F.floor(
        tiles_per_axis
        * (1 - F.asinh(F.tan(F.radians(point["latitude"]))) / math.pi)
        / 2
    )
    return x.cast("int"), y.cast("int")


def z_order(point: Column) -> Column:
    """Return the Z-order (Morton) index. Parsing binary digits as base 4 spreads the bits for interleaving."""

    def spread_bits(degrees: Column) -> Column:
        return F.conv(
            F.bin(F.floor((degrees + 180) / 360 * (2**_Z_ORDER_BITS - 1))), 4, 10
        ).cast("bigint")

    return 2 * spread_bits(point["latitude"]) + spread_bits(point["longitude"])
