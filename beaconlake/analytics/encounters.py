"""Device proximity reports: co-location, nearest neighbours and contact groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import clock, geo
from beaconlake.layers.fixes import ORDER_COLUMNS
from beaconlake.operators import proximity
from beaconlake.operators.components import COMPONENT, with_component
from beaconlake.operators.joins import with_group_totals
from beaconlake.operators.timeline import Timeline
from beaconlake.sources.scratch import materialize

COLOCATION_RADIUS_M = 50

NEIGHBOUR_COUNT = 3
NEIGHBOUR_RADIUS_M = 5_000

CONTACT_CELLS_PER_DEGREE = 1024
CONTACT_BUCKET_SECONDS = 5 * clock.MINUTE


def _get_latest_positions(fixes: DataFrame, *keys: Column | str) -> DataFrame:
    latest_fix = F.max(F.struct(*ORDER_COLUMNS, "latitude", "longitude"))
    return fixes.groupBy(*keys).agg(
        latest_fix["latitude"].alias("latitude"),
        latest_fix["longitude"].alias("longitude"),
    )


def find_colocated_pairs(
    fixes: DataFrame, radius_m: float = COLOCATION_RADIUS_M
) -> DataFrame:
    """Find device pairs whose latest positions in the same clock minute were within ``radius_m`` of each other."""
    minute = clock.floor_to(F.col("event_timestamp"), clock.MINUTE).alias("minute")
    positions_df = materialize(
        _get_latest_positions(fixes, "device_id", minute), "positions"
    )
    device_a = F.col("seeker.device_id")
    device_b = F.col("target.device_id")
    pairs_df = proximity.find_pairs_within_radius(
        positions_df, positions_df, radius_m, ["minute"]
    ).where(device_a < device_b)
    return pairs_df.groupBy(device_a.alias("device_a"), device_b.alias("device_b")).agg(
        F.count("*").alias("minutes_together"),
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
    )


def nearest_devices(
    fixes: DataFrame, k: int = NEIGHBOUR_COUNT, radius_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Find each device's ``k`` nearest neighbours within ``radius_m``, using the latest fixes regardless of age."""
    return proximity.find_nearest_neighbours(
        _get_latest_positions(fixes, "device_id"), "device_id", k, radius_m
    )


def find_contact_groups(fixes: DataFrame) -> DataFrame:
    """Assign each device to a connected component of the contact graph, identified by its smallest device id.

    Two devices are in contact if they have fixes in the same grid cell and five-minute bucket.
    """
    visits_df = fixes.select(
        geo.cell_index(F.col("latitude"), CONTACT_CELLS_PER_DEGREE).alias("cell_y"),
        geo.cell_index(F.col("longitude"), CONTACT_CELLS_PER_DEGREE).alias("cell_x"),
        clock.floor_to(F.col("event_timestamp"), CONTACT_BUCKET_SECONDS).alias("slot"),
        "device_id",
    ).distinct()
    # One edge per device gives the same connectivity as all pairs. Link each device to the first one in its cell
    # and bucket or, in later slices of an oversized group, to the last device of the previous slice.
    timeline = Timeline.of(
        visits_df, ["cell_y", "cell_x", "slot"], ["device_id"]
    ).with_previous()
    anchor_id = F.first(F.coalesce("previous.device_id", "device_id")).over(
        timeline.window
    )
    devices_df = materialize(fixes.select("device_id").distinct(), "devices")
    components_df = with_component(
        devices_df, "device_id", timeline.sliced.select("device_id", anchor_id)
    )
    group_aggs = F.min("device_id").alias("group_id"), F.count("*").alias("group_size")
    return with_group_totals(components_df, [COMPONENT], *group_aggs).drop(COMPONENT)
