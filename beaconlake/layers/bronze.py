"""Bronze layer: every readable CDC record, stored in full in a variant column that can be queried by path.

A variant rounds numbers with more than 38 digits or an exponent, and can't represent unpaired surrogates. Records that
may contain any of these also keep their ``original_text``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake import schemas
from beaconlake.functions import json_values
from beaconlake.layers import envelopes
from beaconlake.operators.fence import optimizer_barrier
from beaconlake.sources.warehouse import Table

TABLE = Table(
    "raw",
    "iot_events",
    {
        **schemas.TOPIC_POSITION,
        "appended_at": "timestamp_ntz",
        "msg_key": "string",
        "record_content": "variant",
        "original_text": "string",
        "append_date": "date",
    },
    partition_by="append_date",
    in_order=True,
)

QUARANTINE = Table("raw", "unreadable_changes", schemas.TOPIC_RECORD)

_LOSSY_JSON_PATTERN = r"[:,\[\\](?:\s*+-?+(?:[0-9.]{38}|[0-9.]++[eE])|u[dD][89a-fA-F])"


def parse(records: DataFrame) -> DataFrame:
    """Add ``record_content`` to topic records; it is null for tombstones and unreadable values."""
    return optimizer_barrier(
        records.withColumn(
            "record_content", json_values.parse_object(F.col("msg_value"))
        )
    )


def filter_readable(parsed: DataFrame) -> DataFrame:
    """Return the readable records as Bronze rows, keeping deletes, heartbeats, redeliveries and unknown fields."""
    readable = parsed.where(F.col("record_content").isNotNull())
    derived_columns = {
        "original_text": F.col("msg_value"),
        "append_date": F.col("appended_at").cast("date"),
    }
    return readable.withColumns(derived_columns).select(*TABLE.columns)


def parse_and_trim(records: DataFrame) -> DataFrame:
    """Like ``parse``, but keep ``msg_value`` only where parsing failed or may have lost information."""
    text = F.col("msg_value")
    needs_raw_text = F.col("record_content").isNull() | text.rlike(_LOSSY_JSON_PATTERN)
    return parse(records).withColumn("msg_value", F.when(needs_raw_text, text))


def from_topic(records: DataFrame) -> DataFrame:
    """Convert CDC topic records to Bronze rows."""
    return filter_readable(parse_and_trim(records))


def from_topic_with_quarantine(records: DataFrame) -> DataFrame:
    """Return Bronze and quarantine rows with the columns of both tables. Tombstones are expected and are dropped.

    ``msg_value`` is set only for unreadable records, whose value isn't a single JSON object.
    """
    text = F.col("msg_value")
    is_readable = F.col("record_content").isNotNull()
    text_columns = {
        "original_text": F.when(is_readable, text),
        "msg_value": F.when(~is_readable, text),
    }
    parsed = parse_and_trim(records.where(text.isNotNull()))
    return parsed.withColumns(
        text_columns | {"append_date": F.col("appended_at").cast("date")}
    )


def from_rows(df: DataFrame, operation: str, captured_at: Column) -> DataFrame:
    """Wrap each operational row in a CDC envelope. Rows that didn't come from a topic get a null topic position."""
    position_columns = (
        F.col(name) if name in df.columns else F.lit(None).cast(data_type).alias(name)
        for name, data_type in schemas.TOPIC_POSITION.items()
    )
    return df.select(
        *position_columns,
        captured_at.alias("appended_at"),
        F.col("device_id").alias("msg_key"),
        envelopes.encode(operation, captured_at).alias("record_content"),
        F.lit(None).cast("string").alias("original_text"),
        captured_at.cast("date").alias("append_date"),
    )


def to_json_view(bronze_df: DataFrame) -> DataFrame:
    """Return Bronze as JSON text with the operation and row id, for inspection and tools without variant support."""
    return envelopes.from_bronze(bronze_df).select(
        *schemas.TOPIC_POSITION,
        "msg_key",
        F.coalesce("original_text", F.to_json("record_content")).alias(
            "record_content"
        ),
        "cdc_operation",
        "event_id",
        "has_after",
    )
