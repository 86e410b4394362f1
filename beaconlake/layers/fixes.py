"""GPS fixes: operational rows that record a plausible device position at a known time."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import clock, geo
from beaconlake.operators.timeline import Timeline

COLUMNS = ("id", "device_id", "event_timestamp", "latitude", "longitude")
ORDER_COLUMNS = ("event_timestamp", "id")

# Each device reports at a fixed interval on its own schedule.
REPORTING_INTERVAL_SECONDS = 30
REPORTING_TOLERANCE_SECONDS = 2

MAX_SPEED_MPS = 70
# Maximum GPS receiver error. A shorter jump is plausible regardless of the implied speed.
MAX_ERROR_M = 100


def from_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a device id, a timestamp and a plausible position. Duplicates are kept."""
    return df.dropna(subset=["device_id", "event_timestamp"]).where(
        geo.is_plausible(geo.row_position())
    )


def build_legs(fixes: DataFrame) -> Timeline:
    """Order each device's fixes and pair each with the ``previous`` one. A *leg* is the segment between the two."""
    return Timeline.of(
        fixes.select(*COLUMNS), ["device_id"], ORDER_COLUMNS
    ).with_previous()


@cache
def leg_seconds() -> Column:
    """Return the duration of the current row's leg in seconds, or null for a device's first fix."""
    return clock.seconds_between(
        F.col("previous.event_timestamp"), F.col("event_timestamp")
    )


@cache
def leg_metres() -> Column:
    return geo.distance_m(F.col("previous"), geo.row_position())


def is_impossible_leg(metres: Column, seconds: Column) -> Column:
    """Return whether a leg exceeds both the GPS error margin and the maximum plausible speed."""
    return (metres > MAX_ERROR_M) & (metres > MAX_SPEED_MPS * seconds)
