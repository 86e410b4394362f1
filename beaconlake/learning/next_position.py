"""Predict a device's position at its next reading.

Dead reckoning extrapolates the last leg, scaled by a gain. The gain is near 1 for a moving device, whereas jitter
from a stationary device and jumps to outlier fixes tend to revert. When physical devices share an ID, the last fix
may come from another device, so the last fix in the same reporting phase is a better predictor.

After outliers, extrapolation resumes from the last plausible fix (``believable``): one that is reachable from either
of the two fixes before it without repeating that position exactly, as a receiver's fallback position does. For each
motion state (``situation``), the model selects the rule with the lowest historical error.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import clock, geo
from beaconlake.functions.numbers import clamp
from beaconlake.layers.fixes import (
    REPORTING_INTERVAL_SECONDS,
    REPORTING_TOLERANCE_SECONDS,
    COLUMNS,
    ORDER_COLUMNS,
    is_impossible_leg,
    leg_seconds,
    build_legs,
)
from beaconlake.operators import measures
from beaconlake.operators.fence import optimizer_barrier
from beaconlake.operators.timeline import Timeline
from beaconlake.sources.scratch import materialize

HISTORY_SECONDS = 2 * clock.MINUTE
ERROR_CAP_M = 500

# Each rule holds three weights: the gain on the last leg, the weight of the offset to the last same-phase fix, and
# the weight of the offset back to the last plausible fix. The first rule predicts no movement.
_MOTION_RULES = [
    *([gain, 0.0, 0.0] for gain in (0.0, -1.0, -0.5, -0.25, 0.25, 0.5, 0.75, 1.0)),
    [0.0, 1.0, 0.0],
    *([gain, 0.0, 1.0] for gain in (0.0, 0.5, 1.0)),
]
_NUM_SPEED_BUCKETS = 32
_NUM_MOTION_STATES = 4 * _NUM_SPEED_BUCKETS


def predict(fixes: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the position of each fix at or after ``cutoff`` that has two recent predecessors."""
    examples = materialize(_build_features(fixes), "cases")
    is_past = F.col("event_timestamp") < clock.at(cutoff)
    best_rules = F.lit(
        _select_best_rules(_with_same_phase_offset(examples.where(is_past)))
    )
    rule = F.lit(_MOTION_RULES)[best_rules[F.col("situation")]]
    north, east = _predict_displacement(rule[0], rule[1], rule[2])
    return _with_same_phase_offset(examples.where(~is_past)).select(
        "id",
        "device_id",
        clamp(F.col("last.latitude") + north, -90, 90).alias("predicted_latitude"),
        geo.wrap_longitude(F.col("last.longitude") + east).alias("predicted_longitude"),
    )


def _predict_displacement(
    gain: Column | float, phase_weight: Column | float, revert_weight: Column | float
) -> list[Column]:
    """Return a rule's predicted displacement from the last fix, in degrees north and east."""
    weights = {"onward": gain, "same_beat": phase_weight, "back": revert_weight}
    return [
        sum(F.col(name)[axis] * weight for name, weight in weights.items())
        for axis in ("north", "east")
    ]


def _scaled_displacement(
    start: Column, end: Column, scale: Column | float = 1.0
) -> Column:
    north = end["latitude"] - start["latitude"]
    east = geo.wrap_longitude(end["longitude"] - start["longitude"])
    return F.struct((north * scale).alias("north"), (east * scale).alias("east"))


def _distance_and_duration(start: Column, end: Column) -> tuple[Column, Column]:
    """Return the distance in metres and the duration in seconds between two fixes."""
    return geo.distance_m(start, end), clock.seconds_between(
        start["event_timestamp"], end["event_timestamp"]
    )


def _with_history(fixes: DataFrame) -> DataFrame:
    """Add the two preceding fixes (``previous``, ``earlier``) and the last plausible fix (``believable``).

    A plausible fix's ``witness`` is the predecessor it is reachable from.
    """

    def plausible_predecessor_or_null(candidate: Column) -> Column:
        metres, seconds = _distance_and_duration(candidate, F.struct(*COLUMNS))
        is_recent = (seconds > 0) & (seconds <= HISTORY_SECONDS)
        return F.when(
            is_recent & (metres > 0) & ~is_impossible_leg(metres, seconds), candidate
        )

    plausible = F.when(
        F.col("witness").isNotNull(),
        F.struct(*ORDER_COLUMNS, "latitude", "longitude", "witness"),
    )
    return (
        build_legs(fixes)
        .with_preceding(
            last_leg=measures.greatest(F.struct(*ORDER_COLUMNS, "previous"))
        )
        .with_columns(earlier=F.col("last_leg.previous"))
        .with_columns(
            witness=F.coalesce(
                plausible_predecessor_or_null(F.col("previous")),
                plausible_predecessor_or_null(F.col("earlier")),
            )
        )
        .with_preceding(believable=measures.greatest(plausible))
        .rows
    )


def _build_features(fixes: DataFrame) -> DataFrame:
    """Add each fix's ``last`` position, the ``onward`` and ``back`` displacements, and its motion state.

    The motion state (``situation``) encodes the speed bucket of the leg to extrapolate, whether the last fix is an
    outlier relative to the last plausible one, and whether this fix is too early to share the last one's phase.
    """
    last = F.col("previous")
    earlier = F.col("earlier")
    plausible = F.col("believable")
    event_time = F.col("event_timestamp")
    last_time = last["event_timestamp"]
    earlier_time = earlier["event_timestamp"]
    has_recent_history = (
        (earlier_time < last_time)
        & (last_time < event_time)
        & (event_time - earlier_time <= clock.seconds(HISTORY_SECONDS))
    )
    last_is_outlier = F.coalesce(
        is_impossible_leg(*_distance_and_duration(plausible, last)), F.lit(False)
    )
    examples = (
        _with_history(fixes)
        .where(has_recent_history)
        .withColumn("has_strayed", last_is_outlier)
    )

    use_plausible = F.col("has_strayed") | (plausible["id"] == last["id"])
    leg = {
        "leg_start": F.when(use_plausible, plausible["witness"]).otherwise(earlier),
        "leg_end": F.when(use_plausible, plausible.dropFields("witness")).otherwise(
            last
        ),
    }
    start, end = map(F.col, leg)
    metres, seconds = _distance_and_duration(start, end)
    speed_bucket = F.least(
        F.floor(2 * F.log2(1 + 4 * metres / seconds)), F.lit(_NUM_SPEED_BUCKETS - 1)
    )
    is_early = leg_seconds() < REPORTING_INTERVAL_SECONDS - REPORTING_TOLERANCE_SECONDS
    return optimizer_barrier(examples.withColumns(leg)).select(
        *COLUMNS,
        geo.position(last["latitude"], last["longitude"]).alias("last"),
        _scaled_displacement(
            start,
            end,
            clock.seconds_between(end["event_timestamp"], event_time) / seconds,
        ).alias("onward"),
        _scaled_displacement(last, end).alias("back"),
        is_early.alias("is_early"),
        (
            4 * speed_bucket
            + 2 * F.col("has_strayed").cast("int")
            + is_early.cast("int")
        ).alias("situation"),
    )


def _with_same_phase_offset(examples: DataFrame) -> DataFrame:
    """Add ``same_beat``, the offset from the last fix to the last same-phase fix. It is nonzero only for early fixes."""
    phase = F.floor(
        F.second("event_timestamp")
        % REPORTING_INTERVAL_SECONDS
        / REPORTING_TOLERANCE_SECONDS
    )
    phase_timeline = Timeline.of(
        examples.where("is_early").withColumn("phase", phase),
        ["device_id", "phase"],
        ORDER_COLUMNS,
    )
    last, previous = F.col("last"), F.col("previous")
    offset = F.when(
        previous.isNotNull(), _scaled_displacement(last, previous)
    ).otherwise(_scaled_displacement(last, last))
    early_fixes = phase_timeline.with_previous().rows.select(
        *examples.columns, offset.alias("same_beat")
    )
    return early_fixes.unionByName(
        examples.where(~F.col("is_early")).withColumn(
            "same_beat", _scaled_displacement(last, last)
        )
    )


def _select_best_rules(examples: DataFrame) -> list[int]:
    """Return the index of the lowest-error rule for each motion state, or 0 for unseen states.

    Errors use an equirectangular approximation, which is accurate enough within ``ERROR_CAP_M``.
    """
    actual = F.col("went")
    labelled = examples.withColumns(
        {
            "went": _scaled_displacement(F.col("last"), geo.row_position()),
            "narrowing": F.cos(F.radians("latitude")),
        }
    )

    def total_error(rule: list[float]) -> Column:
        north, east = _predict_displacement(*rule)
        error_degrees = F.sqrt(
            F.pow(actual["north"] - north, 2)
            + F.pow((actual["east"] - east) * F.col("narrowing"), 2)
        )
        return F.sum(F.least(error_degrees * geo.METRES_PER_DEGREE, F.lit(ERROR_CAP_M)))

    best_rules = [0] * _NUM_MOTION_STATES
    for state, errors in (
        labelled.groupBy("situation")
        .agg(F.array(*map(total_error, _MOTION_RULES)))
        .collect()
    ):
        best_rules[state] = errors.index(min(errors))
    return best_rules
