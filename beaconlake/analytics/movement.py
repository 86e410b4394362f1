"""Device movement reports, derived from the legs between consecutive position fixes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import clock, geo
from beaconlake.layers.fixes import (
    MAX_SPEED_MPS,
    is_impossible_leg,
    leg_metres,
    leg_seconds,
    build_legs,
)
from beaconlake.operators import measures
from beaconlake.operators.joins import Lookup

# A longer reporting gap ends a trip, and movement during the gap is unknown.
MAX_LEG_SECONDS = 5 * clock.MINUTE

STOP_MAX_STEP_M = 25
STOP_MAX_GAP_SECONDS = 2 * clock.MINUTE
STOP_MIN_SECONDS = 5 * clock.MINUTE

VISIT_MAX_GAP_SECONDS = 10 * clock.MINUTE

TRIP_CELLS_PER_DEGREE = 128


@dataclass(frozen=True)
class Geofence:
    """A circular geofence that includes its boundary."""

    latitude: float
    longitude: float
    radius_m: float

    def contains(self, position: Column) -> Column:
        centre = geo.position(F.lit(self.latitude), F.lit(self.longitude))
        return geo.distance_m(centre, position) <= self.radius_m


def _is_run_start(continues_run: Column) -> Column:
    """Flag a new run when ``continues_run`` is false or null, as on a device's first fix, which has no leg."""
    return ~F.coalesce(continues_run, F.lit(False))


def compute_daily_distance(fixes: DataFrame) -> DataFrame:
    """Compute distance and maximum speed per device and day, from same-day legs of plausible duration and speed."""
    metres = F.col("metres")
    seconds = F.col("seconds")
    legs_df = build_legs(fixes).rows.withColumns(
        {
            "metres": leg_metres(),
            "seconds": leg_seconds(),
            "event_date": F.col("event_timestamp").cast("date"),
        }
    )
    speed = F.try_divide(metres, seconds)
    is_same_day = F.col("previous.event_timestamp").cast("date") == F.col("event_date")
    is_valid_leg = is_same_day & (seconds <= MAX_LEG_SECONDS) & (speed <= MAX_SPEED_MPS)
    return legs_df.groupBy("device_id", "event_date").agg(
        F.count("*").alias("fix_count"),
        F.count_if(is_valid_leg).alias("leg_count"),
        F.sum(F.when(is_valid_leg, metres).otherwise(0.0)).alias("distance_m"),
        F.max(F.when(is_valid_leg, speed)).alias("max_speed_mps"),
    )


def find_impossible_jumps(fixes: DataFrame) -> DataFrame:
    """Find fixes too far from the previous fix to be reachable, which indicates outliers or units sharing an id."""
    legs_df = build_legs(fixes).rows.select(
        "id",
        "device_id",
        "event_timestamp",
        F.col("previous.id").alias("previous_id"),
        leg_metres().alias("distance_m"),
        leg_seconds().alias("elapsed_seconds"),
    )
    return legs_df.where(
        is_impossible_leg(F.col("distance_m"), F.col("elapsed_seconds"))
    )


def detect_stops(fixes: DataFrame, min_seconds: int = STOP_MIN_SECONDS) -> DataFrame:
    """Find runs of near-stationary fixes lasting at least ``min_seconds``, each located at its first position."""
    event_time = F.col("event_timestamp")
    is_start = F.col("starts")
    is_stationary = (leg_seconds() <= STOP_MAX_GAP_SECONDS) & (
        leg_metres() <= STOP_MAX_STEP_M
    )
    legs = build_legs(fixes).with_columns(starts=_is_run_start(is_stationary))
    return legs.runs(
        is_start,
        having=F.col("ended_at") - F.col("started_at") >= clock.seconds(min_seconds),
        first_id=measures.only(F.col("id"), is_start),
        latitude=measures.only(F.col("latitude"), is_start),
        longitude=measures.only(F.col("longitude"), is_start),
        started_at=measures.least(event_time),
        ended_at=measures.greatest(event_time),
        fix_count=measures.count(),
    )


def detect_visits(fixes: DataFrame, geofence: Geofence) -> DataFrame:
    """Find runs of fixes inside ``geofence``. ``exited_at`` is null if the device stopped reporting while inside."""
    event_time = F.col("event_timestamp")
    is_inside = F.col("inside")
    follows_inside = F.col("follows_inside")
    # Most devices in a large fleet never enter the geofence, so filter out their fixes before the shuffle.
    visitor_lookup = Lookup.of(
        fixes.where(geofence.contains(geo.row_position()))
        .select("device_id")
        .distinct(),
        "visitors",
    )
    legs = build_legs(visitor_lookup.attach_to(fixes, ["device_id"])).with_columns(
        inside=geofence.contains(geo.row_position()),
        follows_inside=(leg_seconds() <= VISIT_MAX_GAP_SECONDS)
        & geofence.contains(F.col("previous")),
    )
    # The first fix outside the geofence is grouped with the visit that it ends.
    is_entry = _is_run_start(follows_inside)
    return legs.where(is_inside | follows_inside).runs(
        is_entry,
        first_id=measures.only(F.col("id"), is_entry),
        entered_at=measures.least(event_time),
        last_inside_at=measures.greatest(F.when(is_inside, event_time)),
        fix_count=measures.count(is_inside),
        exited_at=measures.only(event_time, ~is_inside),
    )


def detect_trips(fixes: DataFrame) -> DataFrame:
    """Sessionize fixes into trips at long reporting gaps, with start and end times, endpoints and distance."""
    event_time = F.col("event_timestamp")
    is_start = F.col("starts")
    metres = F.col("metres")
    legs = build_legs(fixes).with_columns(
        starts=_is_run_start(leg_seconds() <= MAX_LEG_SECONDS), metres=leg_metres()
    )
    is_valid_leg = ~is_start & (metres <= MAX_SPEED_MPS * leg_seconds())
    trips_df = legs.runs(
        is_start,
        first_id=measures.only(F.col("id"), is_start),
        started_at=measures.least(event_time),
        ended_at=measures.greatest(event_time),
        fix_count=measures.count(),
        distance_m=measures.total(F.when(is_valid_leg, metres).otherwise(0.0)),
        origin_latitude=measures.only(F.col("latitude"), is_start),
        origin_longitude=measures.only(F.col("longitude"), is_start),
        last=measures.greatest(F.struct(event_time, "id", "latitude", "longitude")),
    )
    destination_columns = {
        f"destination_{name}": F.col("last")[name] for name in ("latitude", "longitude")
    }
    return trips_df.withColumns(destination_columns).drop("last")


def compute_trip_flows(
    fixes: DataFrame, cells_per_degree: int = TRIP_CELLS_PER_DEGREE
) -> DataFrame:
    """Compute trip count, device count and mean duration per origin-destination pair of different grid cells."""
    cell_columns = {
        f"{endpoint}_{axis}": geo.cell_index(
            F.col(f"{endpoint}_{coordinate}"), cells_per_degree
        )
        for endpoint in ("origin", "destination")
        for axis, coordinate in (("y", "latitude"), ("x", "longitude"))
    }
    is_cross_cell = (F.col("origin_y") != F.col("destination_y")) | (
        F.col("origin_x") != F.col("destination_x")
    )
    cross_cell_df = detect_trips(fixes).withColumns(cell_columns).where(is_cross_cell)
    return cross_cell_df.groupBy(*cell_columns).agg(
        F.count("*").alias("trip_count"),
        F.countDistinct("device_id").alias("device_count"),
        F.avg(clock.seconds_between(F.col("started_at"), F.col("ended_at"))).alias(
            "avg_duration_seconds"
        ),
    )
