"""Forecast hourly reading volume for the next week.

The forecast is a weekly level times each hour's seasonal share of the week. The historical hour-of-week share is
noisy, so it is blended with the product of the day-of-week and hour-of-day shares.

A volume is *recurring* if the same hour reached it in at least two recent weeks. Recurring peaks bypass the blend
and are forecast in full. One-off spikes have no predictive value, so they are replaced with the recurring volume
for that hour.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.functions import clock

HOURS_PER_WEEK = 168

# Exponential decay: a week's weight relative to the following week. The level adapts faster than the seasonality.
_SEASONAL_DECAY = 0.8
_LEVEL_DECAY = 0.25
# Weight of the hour-of-week share when blending it with the pooled share.
_OWN_WEIGHT = 0.3
_RECENT_WEEKS = 4
# A spike exceeds this multiple of both its hour's recurring volume and the 95th percentile of hourly counts.
_SPIKE_FACTOR = 3


def forecast(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return hourly forecast and actual counts for the week from ``cutoff``. The forecast uses only earlier rows."""
    week = F.floor(F.col("hour") / HOURS_PER_WEEK)
    count = F.col("count")
    hour = F.floor(
        clock.seconds_between(clock.at(cutoff), F.col("event_timestamp")) / clock.HOUR
    )
    hourly_counts = (
        df.dropna(subset=["device_id", "event_timestamp"])
        .groupBy(hour.alias("hour"))
        .count()
    )
    hour_spine = df.sparkSession.range(HOURS_PER_WEEK).select(
        F.col("id").alias("hour"), F.lit(0).alias("count")
    )

    # These windows process only one row per hour of history.
    hour_of_week_window = Window.partitionBy(F.pmod("hour", F.lit(HOURS_PER_WEEK)))
    recent_counts = F.collect_list(
        F.when(week.between(-_RECENT_WEEKS, -1), count)
    ).over(hour_of_week_window)
    baselines = {
        "busy": F.percentile(F.when(week < 0, count), 0.95).over(Window.partitionBy()),
        "recurring": F.coalesce(
            F.get(F.sort_array(recent_counts, asc=False), 1), F.lit(0)
        ),
    }
    peak = F.greatest(F.col("recurring") - F.col("busy"), F.lit(0))
    despiked_count = F.when(
        count > _SPIKE_FACTOR * F.greatest("recurring", "busy"), F.col("recurring")
    ).otherwise(count)
    decomposed = hourly_counts.withColumns(baselines).withColumns(
        {"peak": peak, "usual": F.greatest(despiked_count - peak, F.lit(0))}
    )

    def decayed_sum(decay: float) -> Column:
        return F.sum(
            F.when(week < 0, F.col("usual") * F.pow(F.lit(decay), -1 - week)).otherwise(
                0.0
            )
        )

    slots = (
        decomposed.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy(F.pmod("hour", F.lit(HOURS_PER_WEEK)).alias("slot"))
        .agg(
            F.sum(F.when(week == 0, count).otherwise(0)).alias("actual_readings"),
            decayed_sum(_SEASONAL_DECAY).alias("shape"),
            decayed_sum(_LEVEL_DECAY).alias("level"),
            F.max(F.when(week < 0, -week)).alias("weeks_known"),
            F.max(F.coalesce("peak", F.lit(0))).alias("peak"),
        )
    )

    # The windows below process only the 168 hourly slots of one week.
    week_window = Window.partitionBy()
    slot = F.col("slot")

    def share(group: Column) -> Column:
        return F.try_divide(
            F.sum("shape").over(Window.partitionBy(group)),
            F.sum("shape").over(week_window),
        )

    blended_share = _OWN_WEIGHT * share(slot) + (1 - _OWN_WEIGHT) * share(
        F.floor(slot / 24)
    ) * share(slot % 24)
    total_weight = (
        1 - F.pow(F.lit(_LEVEL_DECAY), F.max("weeks_known").over(week_window))
    ) / (1 - _LEVEL_DECAY)
    level = F.sum("level").over(week_window) / total_weight
    return slots.select(
        (clock.at(cutoff) + slot * clock.seconds(clock.HOUR)).alias("hour_start"),
        "actual_readings",
        (F.coalesce(level * blended_share, F.lit(0.0)) + F.col("peak")).alias(
            "forecast_readings"
        ),
    )
