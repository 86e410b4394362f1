"""Silver layer: one typed, quality-tagged row per reading.

A reading is a CDC envelope whose after image has a device ID, coordinates and an event timestamp.

Silver is an append-only log, not current state: updates and redeliveries add rows, and deletes remove none. Every
function here works row by row on decoded envelopes, so it needs no shuffle and runs on streams unchanged.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake import schemas
from beaconlake.functions import quality
from beaconlake.layers import envelopes
from beaconlake.sources.warehouse import Table

_FLATTENED = {
    "event_id": "bigint",
    **schemas.ROW_VALUES,
    "cdc_operation": "string",
    "source_captured_at": "timestamp_ntz",
    "cdc_processed_at": "timestamp_ntz",
}

COLUMNS = _FLATTENED | {
    "ingestion_lag_seconds": "bigint",
    "data_quality_severity": "string",
}

TABLE = Table(
    "clean",
    "silver_iot_events",
    COLUMNS
    | schemas.TOPIC_POSITION
    | {"appended_at": "timestamp_ntz", "event_date": "date"},
    partition_by="event_date",
    sort_by=("device_id",),
)

REJECTS = Table(
    "clean",
    "silver_rejects",
    schemas.TOPIC_RECORD | {"reason": "string", "event_id": "bigint"},
)


def flatten(decoded: DataFrame) -> DataFrame:
    """Select the flattened columns of every envelope with an after image, even an incomplete one."""
    return decoded.where("has_after").select(*schemas.TOPIC_POSITION, *_FLATTENED)


@cache
def is_reading(keep_invalid_locations: bool = False) -> Column:
    has_required_fields = (
        F.col("device_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    return (
        has_required_fields
        if keep_invalid_locations
        else has_required_fields & ~quality.is_missing_location()
    )


def readings(df: DataFrame, keep_invalid_locations: bool = False) -> DataFrame:
    """Filter decoded envelopes or operational rows to valid readings, and add lag, severity and event date.

    Rows without coordinates are dropped by default, so the ``invalid_location`` severity occurs only with
    ``keep_invalid_locations``.
    """
    valid_df = df.where(is_reading(keep_invalid_locations))
    return valid_df.withColumn(
        "ingestion_lag_seconds", quality.lag_seconds()
    ).withColumns(_derived_columns())


@cache
def _derived_columns() -> dict[str, Column]:
    return {
        "data_quality_severity": quality.classify_severity(
            F.col("ingestion_lag_seconds")
        ),
        "event_date": F.col("event_timestamp").cast("date"),
    }


def from_bronze(bronze: DataFrame) -> DataFrame:
    """Transform Bronze rows into the stored Silver schema."""
    return readings(envelopes.from_bronze(bronze)).select(*TABLE.columns)


def from_topic(records: DataFrame) -> DataFrame:
    """Build the same rows as ``from_bronze`` directly from topic records, for callers that don't persist Bronze."""
    return readings(envelopes.from_topic(records)).select(*TABLE.columns)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the topic records that yield no reading, with their raw text and the first matching reject reason."""
    missing_after = ~F.col("has_after")
    reason = (
        F.when(F.col("msg_value").isNull(), "tombstone")
        .when(~F.col("is_readable"), "unreadable")
        .when(missing_after & (F.col("cdc_operation") == envelopes.DELETE), "delete")
        .when(missing_after, "no_after")
        .when(F.col("device_id").isNull(), "missing_device")
        .when(quality.is_missing_location(), "missing_location")
        .otherwise("missing_time")
    )
    rejected = envelopes.from_topic(records).where(~is_reading())
    return rejected.select(
        *schemas.TOPIC_RECORD,
        reason.alias("reason"),
        F.coalesce("event_id", "before_id").alias("event_id")
    )
