"""Device connectivity reports: ingestion lag, delay streaks, out-of-order readings and outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.functions import clock, quality
from beaconlake.operators import measures
from beaconlake.operators.ranking import percentiles
from beaconlake.operators.timeline import Timeline

MIN_STREAK_READINGS = 3
OUTAGE_THRESHOLD_SECONDS = clock.HOUR

_TIMING_COLUMNS = ("id", "device_id", "event_timestamp", "ingested_at")


def filter_known_lag(df: DataFrame) -> DataFrame:
    """Keep operational rows that have an id, a device and both timestamps, and add ``is_delayed``."""
    return df.dropna(subset=list(_TIMING_COLUMNS)).withColumn(
        "is_delayed", quality.is_delayed(quality.lag_seconds())
    )


def compute_lag_percentiles(readings: DataFrame) -> DataFrame:
    """Compute the exact p50, p95, p99 and maximum of each device's non-null ingestion lags."""
    percentile_levels = {
        "p50_seconds": 50,
        "p95_seconds": 95,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    return percentiles(
        readings, ["device_id"], "ingestion_lag_seconds", "lag_count", percentile_levels
    )


def find_delay_streaks(
    df: DataFrame, min_readings: int = MIN_STREAK_READINGS
) -> DataFrame:
    """Find runs of consecutive delayed readings. An on-time reading ends a run; a reporting gap does not."""
    event_time = F.col("event_timestamp")
    is_delayed = F.col("is_delayed")
    timing_df = filter_known_lag(df).select(*_TIMING_COLUMNS, "is_delayed")
    delayed_timeline = (
        Timeline.of(timing_df, ["device_id"], ["event_timestamp", "id"])
        .with_previous()
        .where(is_delayed)
    )
    is_start = ~F.coalesce("previous.is_delayed", F.lit(False))
    return delayed_timeline.runs(
        is_start,
        having=F.col("reading_count") >= min_readings,
        first_id=measures.only(F.col("id"), is_start),
        started_at=measures.least(event_time),
        ended_at=measures.greatest(event_time),
        reading_count=measures.count(),
        max_lag_seconds=measures.greatest(quality.lag_seconds()),
    )


def summarize_out_of_order(df: DataFrame) -> DataFrame:
    """Count each device's out-of-order readings and report their maximum lag behind the latest event time seen."""
    event_time = F.col("event_timestamp")
    running_max = F.col("newest_so_far")
    arrival_timeline = Timeline.of(
        filter_known_lag(df).select(*_TIMING_COLUMNS),
        ["device_id"],
        ["ingested_at", "id"],
    )
    lateness_ms = F.when(
        event_time < running_max, clock.millis_between(event_time, running_max)
    ).otherwise(0)
    running_max_df = arrival_timeline.with_preceding(
        newest_so_far=measures.greatest(event_time)
    ).rows
    return running_max_df.groupBy("device_id").agg(
        F.count("*").alias("reading_count"),
        F.count_if(event_time < running_max).alias("out_of_order_count"),
        F.max(lateness_ms).alias("max_behind_ms"),
    )


def find_reporting_gaps(
    df: DataFrame, threshold_seconds: int = OUTAGE_THRESHOLD_SECONDS
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between each device's consecutive readings.

    No such gap fits inside a threshold-sized bucket, so buckets are reduced to their first and last timestamps before
    any shuffle. The window then processes one row per bucket (an hour by default), however many units share the id.
    """
    event_time = F.col("event_timestamp")
    gap_start = F.col("gap_start")
    gap_end = F.col("gap_end")
    buckets_df = (
        df.dropna(subset=["device_id", "event_timestamp"])
        .groupBy(
            "device_id", F.floor(clock.epoch_seconds(event_time) / threshold_seconds)
        )
        .agg(F.min(event_time).alias("gap_end"), F.max(event_time).alias("last_time"))
    )
    intervals_df = buckets_df.withColumn(
        "gap_start",
        F.lag("last_time").over(Window.partitionBy("device_id").orderBy(gap_end)),
    )
    gaps_df = intervals_df.where(gap_end - gap_start > clock.seconds(threshold_seconds))
    return gaps_df.select(
        "device_id",
        gap_start,
        gap_end,
        (gap_end - gap_start).cast("bigint").alias("gap_seconds"),
    )
