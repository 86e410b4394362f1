"""Geospatial reports on device location, movement and proximity."""

from pyspark.sql import DataFrame, SparkSession

from beaconlake.analytics import encounters, movement, places
from beaconlake.plans import inputs
from beaconlake.sources import tables
from beaconlake.tracks import homes, repair, simplify, smooth, stitch

DEPOT = movement.Geofence(latitude=47.25, longitude=19.75, radius_m=500)


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's positions to regular one-minute intervals."""
    return repair.resample(inputs.load_position_fixes(spark, data_dir))


def fill_missing_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with missing coordinates, forward-filled from the device's last known position."""
    return repair.fill_missing_coordinates(
        tables.read_operational_table(spark, data_dir)
    )


def swapped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose latitude and longitude are swapped, with the corrected position."""
    return repair.repair_swapped_coordinates(
        tables.read_operational_table(spark, data_dir)
    )


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each device's daily track for rendering, preserving its shape."""
    return simplify.simplify(inputs.load_position_fixes(spark, data_dir))


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each device's positions to filter out noise."""
    return smooth.smooth(inputs.load_position_fixes(spark, data_dir))


def stitch_device_tracks(
    spark: SparkSession, data_dir: str, max_beats: int = stitch.MAX_REPORT_INTERVALS
) -> DataFrame:
    """Assign each position fix to its physical unit's track, linking one-off ids and splitting shared ids."""
    return stitch.stitch(inputs.load_position_fixes(spark, data_dir), max_beats)


def device_home_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a home position for each device that is robust to outliers."""
    return homes.estimate_home_positions(inputs.load_position_fixes(spark, data_dir))


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance travelled and maximum speed per device and day."""
    return movement.compute_daily_distance(inputs.load_position_fixes(spark, data_dir))


def impossible_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that imply an impossible travel speed."""
    return movement.find_impossible_jumps(inputs.load_position_fixes(spark, data_dir))


def device_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect where and when devices were stationary for at least five minutes."""
    return movement.detect_stops(inputs.load_position_fixes(spark, data_dir))


def geofence_visits(
    spark: SparkSession, data_dir: str, area: movement.Geofence = DEPOT
) -> DataFrame:
    """Detect each device's visits to a circular geofence."""
    return movement.detect_visits(inputs.load_position_fixes(spark, data_dir), area)


def device_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every trip with its start, end and length."""
    return movement.detect_trips(inputs.load_position_fixes(spark, data_dir))


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips between map cells into an origin-destination matrix."""
    return movement.compute_trip_flows(inputs.load_position_fixes(spark, data_dir))


def activity_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings, devices and delays per map tile at three zoom levels."""
    return places.aggregate_activity_tiles(inputs.load_position_fixes(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge high-activity map cells into connected regions to identify depots and corridors."""
    return places.find_hotspot_regions(inputs.load_position_fixes(spark, data_dir))


def colocated_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of devices that were at the same location in the same minute."""
    return encounters.find_colocated_pairs(inputs.load_position_fixes(spark, data_dir))


def nearest_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's three nearest neighbours by last known position."""
    return encounters.nearest_devices(inputs.load_position_fixes(spark, data_dir))


def contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of devices linked by direct or transitive contact."""
    return encounters.find_contact_groups(inputs.load_position_fixes(spark, data_dir))
