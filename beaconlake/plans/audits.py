"""Data quality and pipeline health reports for the topics and the source table."""

from pyspark.sql import DataFrame, SparkSession

from beaconlake.analytics import health
from beaconlake.layers import bronze
from beaconlake.plans import inputs
from beaconlake.sources import tables


def change_operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots, inserts, updates, deletes and other records per day, to verify that every type arrives."""
    return health.count_operations(tables.read_change_topic(spark, data_dir))


def envelope_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type in the envelopes, with when it was first and last seen."""
    return health.detect_schema_drift(
        bronze.from_topic(tables.read_change_topic(spark, data_dir))
    )


def decode_binary_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the coordinates that were sent as Base64 binary decimals, which Silver reads as null."""
    return health.find_binary_coordinates(tables.read_change_topic(spark, data_dir))


def source_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the operational table for nulls, invalid values and duplicates before migrating it."""
    return health.run_source_checks(tables.read_operational_table(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing records in the CDC and raw topics from gaps in their offsets."""
    topics = {
        name: tables.topic(spark, data_dir, name) for name in ("cdc_topic", "raw_topic")
    }
    return health.audit_offsets(topics)


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count, bytes and hottest key of each CDC topic partition, to diagnose skew."""
    return health.compute_partition_load(tables.topic(spark, data_dir, "cdc_topic"))


def hop_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily latency percentiles for each pipeline stage from the device to the CDC topic."""
    return health.compute_stage_latency(tables.read_change_topic(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days each Gold date keeps receiving late readings, to size the refresh lookback window."""
    return health.summarize_late_arrivals(inputs.readings(spark, data_dir))


def capture_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which CDC stalled, with the number of changes each one delayed."""
    return health.detect_capture_stalls(inputs.load_change_log(spark, data_dir))
