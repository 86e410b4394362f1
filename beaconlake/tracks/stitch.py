"""Reconstruct the tracks of physical units with unreliable device ids.

Some units generate a new id for every message, while others share a single id. They can still be distinguished
because each reports at a regular interval and moves a limited distance between reports. Each ambiguous fix is linked
to its best-matching predecessor, each fix keeps at most one successor, and the connected components form the tracks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import clock
from beaconlake.layers.fixes import (
    REPORTING_INTERVAL_SECONDS,
    REPORTING_TOLERANCE_SECONDS,
    COLUMNS,
    MAX_ERROR_M,
    MAX_SPEED_MPS,
    is_impossible_leg,
    leg_metres,
    leg_seconds,
    build_legs,
)
from beaconlake.operators import measures, proximity
from beaconlake.operators.components import COMPONENT, with_component
from beaconlake.operators.joins import Lookup, with_group_totals
from beaconlake.sources.scratch import materialize

OWN, ONE_OFF, SHARED = "own", "one_off", "shared"

MAX_REPORT_INTERVALS = 3

# Units sharing an id are in different places, so its position often jumps off schedule; outliers jump on schedule.
# A healthy device can show the same pattern for a day or two, e.g. after its clock is set back. An id therefore counts
# as shared only if the pattern meets both the minimum number and share of days, or covers most of its fixes.
_JUMP_WINDOW_SECONDS = 5 * clock.MINUTE
_JUMPS_PER_WINDOW = 6
_SHARED_MIN_DAYS = 3
_SHARED_MIN_DAY_SHARE = 0.15

# In the link cost, this distance has the same weight as one missed report or one second of timing error.
_TYPICAL_STEP_M = 300

_OBSERVATION_COLUMNS = ("event_timestamp", "latitude", "longitude", "pool")


def stitch(fixes: DataFrame, max_intervals: int = MAX_REPORT_INTERVALS) -> DataFrame:
    """Return every fix with its ``id_kind`` and ``track_id``, the smallest fix id in its track.

    A device with its own id forms a single track. A reconstructed track links fixes only if a device could travel
    between them in the elapsed time. It ends at a gap of more than ``max_intervals`` reporting intervals, after which
    the unit can no longer be identified.
    """
    classified_fixes = Lookup.of(_classify_device_ids(fixes), "id-kinds").attach_to(
        fixes.select(*COLUMNS), ["device_id"]
    )
    has_own_id = F.col("id_kind") == OWN
    # One-off ids can link to each other; fixes with a shared id can link only within that id.
    pool = F.when(
        F.col("id_kind") == SHARED, F.concat(F.lit(f"{SHARED} "), "device_id")
    ).otherwise(ONE_OFF)
    ambiguous_fixes = materialize(
        classified_fixes.where(~has_own_id).select(
            *COLUMNS, "id_kind", pool.alias("pool")
        ),
        "doubtful",
    )

    # Deduplicate copies of a message into one observation, identified by their smallest id.
    observations = Lookup.of(
        ambiguous_fixes.groupBy(*_OBSERVATION_COLUMNS).agg(
            F.min("id").alias("sighting")
        ),
        "sightings",
    )
    linked_fixes = with_component(
        observations.attach_to(ambiguous_fixes, _OBSERVATION_COLUMNS),
        "sighting",
        _link_observations(observations.rows, max_intervals),
    )
    stitched_fixes = with_group_totals(
        materialize(linked_fixes, "chained"), [COMPONENT], F.min("id").alias("track_id")
    )
    output_columns = [*COLUMNS, "id_kind", "track_id"]
    return (
        classified_fixes.where(has_own_id)
        .select(*output_columns)
        .unionByName(stitched_fixes.select(*output_columns))
    )


def _classify_device_ids(fixes: DataFrame) -> DataFrame:
    is_off_schedule = (
        F.abs(leg_seconds() - REPORTING_INTERVAL_SECONDS) > REPORTING_TOLERANCE_SECONDS
    )
    event_time = F.col("event_timestamp")
    has_frequent_jumps = F.col("jumps") >= _JUMPS_PER_WINDOW
    base_measures = {
        "fixes": measures.count(),
        "since": measures.least(event_time),
        "until": measures.greatest(event_time),
        "id": measures.least(F.col("id")),
    }
    jump_count = measures.count(
        is_off_schedule & is_impossible_leg(leg_metres(), leg_seconds())
    )
    windowed_legs = build_legs(fixes).rows.withColumns(
        {
            "day": event_time.cast("date"),
            "spell": clock.floor_to(event_time, _JUMP_WINDOW_SECONDS),
        }
    )
    window_stats = measures.summarize(
        windowed_legs,
        ["device_id", "day", "spell"],
        base_measures | {"jumps": jump_count},
    )
    flagged_fix_count = measures.total(F.when(has_frequent_jumps, F.col("fixes")))
    flagged_windows = window_stats.withColumn("split_fixes", flagged_fix_count.value)
    daily_stats = measures.merge(
        flagged_windows,
        ["device_id", "day"],
        base_measures | {"split_fixes": flagged_fix_count},
    )
    is_recurring = F.count("split_fixes") >= F.greatest(
        F.lit(_SHARED_MIN_DAYS), _SHARED_MIN_DAY_SHARE * F.count("*")
    )
    affects_most_fixes = 2 * F.sum("split_fixes") > F.sum("fixes")
    id_kind = (
        F.when(F.min("since") == F.max("until"), ONE_OFF)
        .when(is_recurring | affects_most_fixes, SHARED)
        .otherwise(OWN)
    )
    return daily_stats.groupBy("device_id").agg(
        id_kind.alias("id_kind"), F.min("id").alias("track_id")
    )


def _link_observations(observations: DataFrame, max_intervals: int) -> DataFrame:
    """Link consecutive observations. Most are one interval apart, so only unmatched ones need the wider search."""
    adjacent_links = materialize(
        _match_best_pairs(observations, observations, 1), "steady-links"
    )
    if max_intervals == 1:
        return adjacent_links
    without_predecessor = observations.join(
        adjacent_links, F.col("sighting") == F.col("later"), "left_anti"
    )
    without_successor = observations.join(
        adjacent_links, F.col("sighting") == F.col("earlier"), "left_anti"
    )
    return adjacent_links.unionByName(
        _match_best_pairs(without_predecessor, without_successor, max_intervals)
    )


def _match_best_pairs(
    later: DataFrame, earlier: DataFrame, max_intervals: int
) -> DataFrame:
    """Match observations one-to-one by lowest cost, joining only reachable pairs a whole number of intervals apart."""
    slot_seconds = 2 * REPORTING_TOLERANCE_SECONDS
    event_seconds = clock.epoch_seconds(F.col("event_timestamp"))
    expected_previous_seconds = (
        event_seconds - F.col("beats") * REPORTING_INTERVAL_SECONDS
    )
    slots = F.sequence(
        *(
            F.floor(
                (expected_previous_seconds + sign * REPORTING_TOLERANCE_SECONDS)
                / slot_seconds
            )
            for sign in (-1, 1)
        )
    )
    with_lookbacks = later.withColumn(
        "beats", F.explode(F.sequence(F.lit(1), F.lit(max_intervals)))
    )
    query_points = with_lookbacks.withColumn("slot", F.explode(slots))
    target_points = earlier.withColumn("slot", F.floor(event_seconds / slot_seconds))

    elapsed = clock.seconds_between(
        F.col("target.event_timestamp"), F.col("seeker.event_timestamp")
    )
    timing_error = F.abs(elapsed - F.col("seeker.beats") * REPORTING_INTERVAL_SECONDS)
    cost = (
        F.col("seeker.beats") + timing_error + F.col("distance_m") / _TYPICAL_STEP_M
    ).alias("cost")
    radius_m = max(
        MAX_SPEED_MPS
        * (max_intervals * REPORTING_INTERVAL_SECONDS + REPORTING_TOLERANCE_SECONDS),
        MAX_ERROR_M,
    )
    candidate_pairs = proximity.find_pairs_within_radius(
        query_points, target_points, radius_m, ["pool", "slot"]
    )
    valid_pairs = candidate_pairs.where(
        (timing_error <= REPORTING_TOLERANCE_SECONDS)
        & ~is_impossible_leg(F.col("distance_m"), elapsed)
    )
    grouped = valid_pairs.groupBy(F.col("seeker.sighting").alias("later"))
    best_predecessors = grouped.agg(
        F.min(F.struct(cost, F.col("target.sighting").alias("earlier"))).alias("best")
    )
    return best_predecessors.groupBy("best.earlier").agg(
        F.min(F.struct("best.cost", "later"))["later"].alias("later")
    )
