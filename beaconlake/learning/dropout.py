"""Predict which devices will send no readings in the next week.

Training examples come from recent forecast origins whose outcomes are known. A logistic regression uses them to
correct a heuristic prior: dropout risk grows with the time since the last reading, and device IDs with very few
readings are unlikely to reappear.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import clock
from beaconlake.learning import logistic
from beaconlake.sources.scratch import materialize

HORIZON_DAYS = 7

# Forecast origins for training, in days relative to the cutoff. Each horizon ends by the cutoff.
_TRAINING_OFFSET_DAYS = (-HORIZON_DAYS, -HORIZON_DAYS - 3)
# Days of inactivity at which the prior gives a 50% dropout probability.
_EVEN_ODDS_DAYS = 5
# Covers a single message and one duplicate.
_LOW_ACTIVITY_READINGS = 2
_FEATURES = ("quiet", "volume", "days_seen", "hardly_seen")
_REGULARIZATION = 5


def predict(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the dropout ``risk`` and actual ``went_silent`` label for each device seen before ``cutoff``.

    The risk uses only rows before the cutoff.
    """
    day_offset = (
        clock.seconds_between(clock.at(cutoff), F.col("event_timestamp")) / clock.DAY
    )
    activity = (
        df.dropna(subset=["device_id", "event_timestamp"])
        .groupBy("device_id", F.floor(day_offset).alias("day"))
        .agg(F.count("*").alias("readings"), F.max(day_offset).alias("last_heard"))
    )
    device_days = materialize(activity, "device-days")
    train_df = _build_examples_as_of(device_days, _TRAINING_OFFSET_DAYS).withColumns(
        {"trials": F.lit(1), "hits": F.col("went_silent").cast("int")}
    )
    model = logistic.fit(train_df, _FEATURES, _REGULARIZATION)
    return _build_examples_as_of(device_days, [0]).select(
        "device_id", "went_silent", model.risk().alias("risk")
    )


def _build_examples_as_of(device_days: DataFrame, origins: Sequence[int]) -> DataFrame:
    """Build point-in-time features and a label for each forecast origin and each device seen before it."""
    origin, day = F.col("origin"), F.col("day")
    is_past = day < origin
    reading_count = F.sum(F.when(is_past, F.col("readings")))
    examples = (
        device_days.withColumn("origin", F.explode(F.lit(list(origins))))
        .groupBy("device_id", origin)
        .agg(
            F.log1p(origin - F.max(F.when(is_past, F.col("last_heard")))).alias(
                "quiet"
            ),
            F.log(reading_count).alias("volume"),
            F.log(F.count_if(is_past)).alias("days_seen"),
            (reading_count <= _LOW_ACTIVITY_READINGS)
            .cast("double")
            .alias("hardly_seen"),
            (~F.bool_or(~is_past & (day < origin + HORIZON_DAYS))).alias("went_silent"),
        )
    )
    prior_log_odds = 2 * (F.col("quiet") - F.log1p(F.lit(_EVEN_ODDS_DAYS))) + 5 * F.col(
        "hardly_seen"
    )
    return examples.where(F.col("quiet").isNotNull()).withColumn(
        logistic.PRIOR_COLUMN, prior_log_odds
    )
