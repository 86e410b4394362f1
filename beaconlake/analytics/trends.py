"""Trend reports over Gold. Window partitions hold one row per calendar day, regardless of reading volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.functions import clock
from beaconlake.functions.numbers import percentage
from beaconlake.layers.gold import mean_lag
from beaconlake.operators import measures

_WEEK_DAYS = 7

# Indexed by Spark's grouping_id for a cube over device and week.
_ROLLUP_LEVELS = ["device_week", "device", "week", "fleet"]


def compute_weekly_rollup(gold_df: DataFrame) -> DataFrame:
    """Aggregate totals by device and week, by device, by week and fleet-wide. Averages weight readings equally."""
    sum_cols = (
        "reading_count",
        "delayed_readings",
        "on_time_readings",
        "lag_sum",
        "lag_count",
    )
    aggregates = {name: measures.total(F.col(name)) for name in sum_cols} | {
        "device_days": measures.count()
    }
    group_keys = ["device_id", "week_start"]
    weekly_df = measures.summarize(
        gold_df.withColumn("week_start", clock.week_start(F.col("event_date"))),
        group_keys,
        aggregates,
    )
    rollup_level = F.lit(_ROLLUP_LEVELS)[F.grouping_id()].alias("rollup_level")
    cube_df = weekly_df.cube(*group_keys).agg(
        rollup_level, *(F.sum(name).alias(name) for name in aggregates)
    )
    return cube_df.select(
        "rollup_level",
        *group_keys,
        "reading_count",
        "device_days",
        "delayed_readings",
        mean_lag().alias("avg_lag_seconds"),
        percentage(F.col("on_time_readings"), F.col("reading_count")).alias(
            "on_time_pct"
        ),
    )


def compute_rolling_on_time_rate(gold_df: DataFrame) -> DataFrame:
    """Compute each device-day's on-time rate over the trailing seven calendar days and the preceding seven."""

    def rolling_sum(column: str, weeks_ago: int) -> Column:
        end_offset = -weeks_ago * _WEEK_DAYS
        window = (
            Window.partitionBy("device_id")
            .orderBy("day")
            .rangeBetween(end_offset - _WEEK_DAYS + 1, end_offset)
        )
        return F.sum(column).over(window)

    def on_time_rate(weeks_ago: int) -> Column:
        return percentage(
            rolling_sum("on_time_readings", weeks_ago),
            rolling_sum("reading_count", weeks_ago),
        )

    return gold_df.withColumn("day", F.unix_date("event_date")).select(
        "device_id",
        "event_date",
        rolling_sum("reading_count", 0).alias("readings_7d"),
        on_time_rate(0).alias("on_time_pct_7d"),
        on_time_rate(1).alias("previous_pct_7d"),
    )


def compute_fleet_growth(gold_df: DataFrame) -> DataFrame:
    """Count active, new, returning, newly lapsed and cumulative known devices for each day with readings."""
    previous_date = F.lag("event_date").over(
        Window.partitionBy("device_id").orderBy("event_date")
    )
    days_since_active = F.col("days_away")
    daily_df = (
        gold_df.select(
            "event_date", F.datediff("event_date", previous_date).alias("days_away")
        )
        .groupBy("event_date")
        .agg(
            F.count("*").alias("active_devices"),
            F.count_if(days_since_active.isNull()).alias("new_devices"),
            F.count_if(days_since_active > 1).alias("returning_devices"),
            F.count_if(days_since_active == 1).alias("stayed"),
        )
    )
    date_window = Window.orderBy("day")
    previous_day_active = F.coalesce(
        F.sum("active_devices").over(date_window.rangeBetween(-1, -1)), F.lit(0)
    )
    window_metrics = {
        "lapsed_devices": previous_day_active - F.col("stayed"),
        "known_devices": F.sum("new_devices").over(date_window),
    }
    return (
        daily_df.withColumn("day", F.unix_date("event_date"))
        .withColumns(window_metrics)
        .drop("stayed", "day")
    )
