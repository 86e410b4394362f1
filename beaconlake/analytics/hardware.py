"""Device diagnostics: near-duplicate ids, clock faults and firmware rollout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.analytics.links import filter_known_lag
from beaconlake.functions import json_values, quality
from beaconlake.functions.numbers import percentage
from beaconlake.layers import envelopes, silver
from beaconlake.operators.joins import with_group_totals
from beaconlake.sources.scratch import materialize

# No device predates this year, so an earlier timestamp indicates a clock reset to the Unix epoch.
MIN_PLAUSIBLE_YEAR = 2000
CLOCK_AHEAD_THRESHOLD_SECONDS = 5


def find_near_duplicate_ids(df: DataFrame) -> DataFrame:
    """Find ids that match a more frequent id after trimming and lowercasing. These split a device's history."""
    id_counts_df = (
        df.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count("*").alias("reading_count"))
    )
    normalized_df = materialize(
        id_counts_df.withColumn("folded", F.lower(F.trim("device_id"))), "ids"
    )
    most_frequent = F.min(
        F.struct((-F.col("reading_count")).alias("rank"), "device_id")
    )
    canonical_aggs = most_frequent["device_id"].alias("main_device_id"), (
        -most_frequent["rank"]
    ).alias("main_reading_count")
    duplicates_df = with_group_totals(normalized_df, ["folded"], *canonical_aggs).where(
        F.col("device_id") != F.col("main_device_id")
    )
    return duplicates_df.drop("folded")


def detect_clock_faults(df: DataFrame) -> DataFrame:
    """Count readings with a ``reset`` or ``ahead`` clock fault per device and ingestion date.

    The reading with the minimum lag has negligible transit time, so its lag is the offset to add to device timestamps.
    """
    lag = quality.lag_seconds()
    fault = F.when(F.year("event_timestamp") < MIN_PLAUSIBLE_YEAR, "reset").when(
        lag < -CLOCK_AHEAD_THRESHOLD_SECONDS, "ahead"
    )
    faults_df = (
        filter_known_lag(df)
        .withColumn("fault", fault)
        .where(F.col("fault").isNotNull())
    )
    return faults_df.groupBy(
        "device_id", F.col("ingested_at").cast("date").alias("ingest_date"), "fault"
    ).agg(F.count("*").alias("reading_count"), F.min(lag).alias("correction_seconds"))


def summarize_firmware_rollout(bronze: DataFrame) -> DataFrame:
    """Compute device count, reading count and on-time rate per day and firmware. Only Bronze has the firmware field."""
    firmware = json_values.text_at(
        envelopes.unwrap(F.col("record_content")), "$.after.firmware"
    )
    on_time_count = F.count_if(F.col("data_quality_severity") == quality.ON_TIME)
    readings_df = silver.readings(envelopes.from_bronze(bronze))
    return readings_df.groupBy("event_date", firmware.alias("firmware")).agg(
        F.countDistinct("device_id").alias("device_count"),
        F.count("*").alias("reading_count"),
        percentage(on_time_count, F.count("*")).alias("on_time_pct"),
    )
