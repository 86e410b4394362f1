"""Resample tracks and repair missing or swapped coordinates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.functions import clock, geo, quality
from beaconlake.layers.fixes import COLUMNS, ORDER_COLUMNS, leg_seconds
from beaconlake.operators import measures
from beaconlake.operators.joins import Lookup
from beaconlake.operators.timeline import Timeline

# A fix older than this is too stale to infer the device's position from.
MAX_GAP_SECONDS = 5 * clock.MINUTE

# Minimum ratio of rows in the transposed grid cell to rows in the reported cell for coordinates to count as swapped.
SWAP_ODDS_THRESHOLD = 10


def resample(fixes: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Resample positions to whole minutes, interpolating along short legs. Timestamp ties keep the highest id."""
    latest_fix = F.max(F.struct("id", "latitude", "longitude"))
    deduplicated = fixes.groupBy("device_id", "event_timestamp").agg(
        latest_fix["latitude"].alias("latitude"),
        latest_fix["longitude"].alias("longitude"),
    )
    legs = (
        Timeline.of(deduplicated, ["device_id"], ["event_timestamp"])
        .with_previous()
        .rows
    )

    # Each fix emits the whole minutes in (start, end]. Without a short leg, only its own timestamp can qualify.
    start = F.col("previous.event_timestamp")
    end = F.col("event_timestamp")
    minute = F.col("minute_at")
    is_short_leg = leg_seconds() <= max_gap_seconds
    epoch_minutes = F.sequence(
        _epoch_minute(F.when(is_short_leg, start).otherwise(end)), _epoch_minute(end)
    )
    samples = (
        legs.withColumn("number", F.explode(epoch_minutes))
        .withColumn(
            "minute_at", clock.from_epoch_seconds(F.col("number") * clock.MINUTE)
        )
        .where((minute == end) | (is_short_leg & (minute > start)))
    )

    def interpolate(name: str) -> Column:
        start_value = F.col("previous")[name]
        fraction = clock.seconds_between(start, minute) / leg_seconds()
        return (
            F.when(minute == end, F.col(name))
            .otherwise(start_value + (F.col(name) - start_value) * fraction)
            .alias(name)
        )

    return samples.select(
        "device_id",
        minute,
        interpolate("latitude"),
        interpolate("longitude"),
        (minute != end).alias("is_interpolated"),
    )


def _epoch_minute(timestamp: Column) -> Column:
    return F.floor(clock.epoch_seconds(timestamp) / clock.MINUTE)


def fill_missing_coordinates(
    rows: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return operational rows with a missing coordinate, filled from the device's latest fix if it is recent enough.

    This as-of join sorts fixes and incomplete rows together, fixes first on ties, and forward-fills the last fix.
    """
    identified_rows = rows.dropna(subset=["device_id", "event_timestamp"])
    flagged_rows = identified_rows.select(
        *COLUMNS, quality.is_missing_location().alias("is_gap")
    )
    is_gap, donor = F.col("is_gap"), F.col("donor")
    timeline = Timeline.of(
        flagged_rows.where(is_gap | geo.is_plausible(geo.row_position())),
        ["device_id"],
        ["event_timestamp", "is_gap", "id"],
    )
    fix = F.when(~is_gap, F.struct(*ORDER_COLUMNS, "latitude", "longitude"))
    gaps = timeline.with_preceding(donor=measures.greatest(fix)).rows.where(is_gap)
    recent_donor = F.when(
        F.col("event_timestamp") - donor["event_timestamp"]
        <= clock.seconds(max_gap_seconds),
        donor,
    )
    return gaps.select(
        "id",
        "device_id",
        "event_timestamp",
        recent_donor["id"].alias("donor_id"),
        recent_donor["latitude"].alias("latitude"),
        recent_donor["longitude"].alias("longitude"),
    )


def repair_swapped_coordinates(
    rows: DataFrame, odds_threshold: int = SWAP_ODDS_THRESHOLD
) -> DataFrame:
    """Return corrected coordinates for operational rows whose latitude and longitude appear to be swapped.

    Swapped positions fall outside operating areas, so their one-degree cell has far fewer rows than its transpose.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range_rows = rows.where(
        latitude.between(-180, 180) & longitude.between(-180, 180)
    )
    with_cells = in_range_rows.withColumns(
        {"y": geo.cell_index(latitude, 1), "x": geo.cell_index(longitude, 1)}
    )
    cell_pair_total = F.sum("count").over(
        Window.partitionBy(F.least("y", "x"), F.greatest("y", "x"))
    )
    cell_counts = (
        with_cells.groupBy("y", "x")
        .count()
        .withColumn("mirrored", cell_pair_total - F.col("count"))
    )
    suspect_cells = Lookup.of(
        cell_counts.where(F.col("mirrored") >= odds_threshold * F.col("count")).select(
            "y", "x"
        ),
        "squares",
    )
    swapped_rows = suspect_cells.attach_to(
        with_cells.where(longitude.between(-90, 90)), ["y", "x"]
    )
    return swapped_rows.select(
        "id",
        "device_id",
        "event_timestamp",
        longitude.alias("repaired_latitude"),
        latitude.alias("repaired_longitude"),
    )
