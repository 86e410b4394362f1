"""Encode and decode the raw topic's JSON device messages, and convert them to operational rows."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake import schemas
from beaconlake.functions import clock, json_values
from beaconlake.functions.numbers import finite_or_null
from beaconlake.operators.fence import optimizer_barrier
from beaconlake.sources.warehouse import Table

TOPIC = "iot-events"

LANDED = Table(
    "operational", "iot_events", schemas.TOPIC_POSITION | schemas.OPERATIONAL_ROW
)

QUARANTINE = Table("operational", "unreadable_messages", schemas.TOPIC_RECORD)

OFFSET_BITS = 43
_PARTITION_BITS = 63 - OFFSET_BITS


def encode(messages: DataFrame) -> DataFrame:
    """Serialize each message to JSON in ``msg_value``, without validation. Non-finite coordinates become null."""
    payload = F.struct(
        F.col("device_id").alias("deviceId"),
        finite_or_null(F.col("latitude")).alias("latitude"),
        finite_or_null(F.col("longitude")).alias("longitude"),
        F.col("sent_at").alias("timestamp"),
    )
    return messages.select(
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("msg_value")
    )


def with_message_fields(encoded: DataFrame) -> DataFrame:
    """Parse ``msg_value`` and add the original message fields as columns. This is the inverse of ``encode``."""
    payload = F.from_json(
        "msg_value",
        "deviceId string, latitude double, longitude double, timestamp string",
    )
    flattened = encoded.withColumn("_sent", payload).select(*encoded.columns, "_sent.*")
    return flattened.withColumnsRenamed(
        {"deviceId": "device_id", "timestamp": "sent_at"}
    )


def decode(records: DataFrame) -> DataFrame:
    """Add ``is_readable`` and the typed device ID, coordinates and UTC timestamp to raw topic records.

    The format varies by firmware: the ID is ``deviceId`` or ``device_id``, and the timestamp is an ISO string or
    epoch milliseconds. Unparseable fields become null, and no rows are dropped.
    """
    parsed = records.withColumn(
        "_content", json_values.parse_object(F.col("msg_value"))
    )
    return optimizer_barrier(
        parsed.withColumns(_raw_text_columns())
        .withColumns(_typed_values())
        .drop("_content")
    )


@cache
def _raw_text_columns() -> dict[str, Column]:
    content = F.col("_content")
    device_id = F.coalesce(
        json_values.text_at(content, "$.deviceId"),
        json_values.text_at(content, "$.device_id"),
    )
    return {
        "is_readable": content.isNotNull(),
        "device_id": device_id,
        "latitude": json_values.raw_text_at(content, "$.latitude"),
        "longitude": json_values.raw_text_at(content, "$.longitude"),
        "event_timestamp": json_values.raw_text_at(content, "$.timestamp"),
    }


@cache
def _typed_values() -> dict[str, Column]:
    raw_time = F.col("event_timestamp")
    return {
        "latitude": json_values.to_double(F.col("latitude")),
        "longitude": json_values.to_double(F.col("longitude")),
        "event_timestamp": F.coalesce(
            clock.from_iso(raw_time),
            clock.from_epoch_millis(json_values.to_long(raw_time)),
        ),
    }


def decode_identified(records: DataFrame) -> DataFrame:
    """Decode messages and drop those without a device ID or event timestamp."""
    return decode(records).dropna(subset=["device_id", "event_timestamp"])


def _row_id() -> Column:
    """Derive a deterministic row ID from the topic position, so IDs survive retries without a central sequence.

    The partition and offset are bit-packed. If either is out of range, the ID falls back to a negative hash.
    """
    partition = F.col("topic_partition")
    offset = F.col("topic_offset")
    in_range = partition.between(0, 2**_PARTITION_BITS - 1) & offset.between(
        0, 2**OFFSET_BITS - 1
    )
    hashed_id = F.xxhash64(partition, offset).bitwiseOR(-(2**63))
    return F.when(in_range, F.shiftleft(partition, OFFSET_BITS) + offset).otherwise(
        hashed_id
    )


def to_rows(decoded: DataFrame, ingested_at: Column) -> DataFrame:
    """Convert each parseable message to an operational row, even if fields are missing."""
    rows = decoded.where("is_readable").withColumns(
        {"id": _row_id(), "ingested_at": ingested_at}
    )
    return rows.select(*LANDED.columns)
