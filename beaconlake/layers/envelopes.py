"""Convert between typed columns and CDC envelopes, each of which describes a change to one operational row.

An envelope contains the ``before`` and ``after`` row images, the operation ``op``, the change timestamp
``source.ts_ms`` and the capture timestamp ``ts_ms``. It may be wrapped in a ``payload`` field.

The decoding expressions are large, so each is built once per process rather than once per micro-batch.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import clock, json_values
from beaconlake.functions.numbers import finite_or_null
from beaconlake.layers import usual_layout
from beaconlake.operators.fence import optimizer_barrier

SNAPSHOT = "r"
INSERT = "c"
UPDATE = "u"
DELETE = "d"

# Maps each decoded column to its JSON path and wire type.
_FIELDS = {
    "before_id": ("$.before.id", "bigint"),
    "event_id": ("$.after.id", "bigint"),
    "device_id": ("$.after.device_id", "string"),
    "latitude": ("$.after.latitude", "double"),
    "longitude": ("$.after.longitude", "double"),
    "event_timestamp": ("$.after.event_timestamp", "bigint"),
    "ingested_at": ("$.after.ingested_at", "bigint"),
    "source_captured_at": ("$.source.ts_ms", "bigint"),
    "cdc_operation": ("$.op", "string"),
    "cdc_processed_at": ("$.ts_ms", "bigint"),
}
_COORDINATES = ("latitude", "longitude")
_MICROSECOND_TIMES = ("event_timestamp", "ingested_at")
_MILLISECOND_TIMES = ("source_captured_at", "cdc_processed_at")


def unwrap(content: Column) -> Column:
    """Return a parsed record's envelope: its ``payload`` if that is an object, otherwise the record itself."""
    is_wrapped = json_values.is_object(content, "$.payload")
    return F.when(is_wrapped, json_values.variant_at(content, "$.payload")).otherwise(
        content
    )


@cache
def _raw_text_columns() -> dict[str, Column]:
    """Step 1: extract the raw text of each field from the parsed ``_envelope``."""
    envelope = F.col("_envelope")
    text_columns = {
        name: (
            json_values.text_at(envelope, path)
            if data_type == "string"
            else json_values.raw_text_at(envelope, path)
        )
        for name, (path, data_type) in _FIELDS.items()
    }
    return text_columns | {
        "has_after": json_values.is_object(envelope, "$.after"),
        "is_readable": envelope.isNotNull(),
    }


@cache
def _parsed_values() -> dict[str, Column]:
    """Step 2: convert each field's text to a typed value."""
    converters = {
        "bigint": json_values.to_long,
        "double": json_values.to_double,
        "string": lambda text: text,
    }
    return {
        name: converters[data_type](F.col(name))
        for name, (_, data_type) in _FIELDS.items()
    }


@cache
def _matched_or_parsed_values() -> dict[str, Column]:
    """Step 2 with a fast path: use the values matched by ``usual_layout``, falling back to the parsed values."""
    captured = F.col("_captured")

    def decode_field(name: str, data_type: str) -> Column:
        text = usual_layout.get_field(captured, name)
        return F.when(text != "", text.cast(data_type)).otherwise(
            _parsed_values()[name]
        )

    return {
        name: decode_field(name, data_type) for name, (_, data_type) in _FIELDS.items()
    } | {
        "has_after": F.when(
            usual_layout.get_field(captured, "event_id") != "", True
        ).otherwise(F.col("has_after")),
        "is_readable": F.when(usual_layout.is_match(captured), True).otherwise(
            F.col("is_readable")
        ),
    }


@cache
def _timestamp_columns() -> dict[str, Column]:
    """Step 3: convert epoch values to timestamps."""
    timestamps = {
        name: clock.from_epoch_micros(F.col(name)) for name in _MICROSECOND_TIMES
    }
    return timestamps | {
        name: clock.from_epoch_millis(F.col(name)) for name in _MILLISECOND_TIMES
    }


def _decode(unwrapped: DataFrame, value_columns: dict[str, Column]) -> DataFrame:
    extracted = optimizer_barrier(unwrapped.withColumns(_raw_text_columns()))
    return (
        optimizer_barrier(extracted.withColumns(value_columns))
        .withColumns(_timestamp_columns())
        .drop("_envelope", "_captured")
    )


def from_bronze(bronze_df: DataFrame) -> DataFrame:
    """Add one typed column per field, plus ``has_after`` and ``is_readable``. Fields that can't be parsed are null."""
    return _decode(
        bronze_df.withColumn("_envelope", unwrap(F.col("record_content"))),
        _parsed_values(),
    )


def from_topic(records: DataFrame) -> DataFrame:
    """Add the ``from_bronze`` columns to topic records, readable or not. Only fast-path misses are parsed as JSON."""
    unmatched_text = F.when(
        ~usual_layout.is_match(F.col("_captured")), F.col("msg_value")
    )
    unwrapped = (
        records.withColumn("_captured", usual_layout.extract_fields(F.col("msg_value")))
        .withColumn("_envelope", json_values.parse_object(unmatched_text))
        .withColumn("_envelope", unwrap(F.col("_envelope")))
    )
    return _decode(unwrapped, _matched_or_parsed_values())


def before_row(envelope: Column) -> Column:
    """Return the values of the envelope's before image as a typed struct."""

    def get_raw_text(name: str) -> Column:
        return json_values.raw_text_at(envelope, f"$.before.{name}")

    return F.struct(
        json_values.text_at(envelope, "$.before.device_id").alias("device_id"),
        *(
            json_values.to_double(get_raw_text(name)).alias(name)
            for name in _COORDINATES
        ),
        *(
            clock.from_epoch_micros(json_values.to_long(get_raw_text(name))).alias(name)
            for name in _MICROSECOND_TIMES
        ),
    )


def encode(operation: str, captured_at: Column) -> Column:
    """Encode the current operational row as a CDC envelope in a variant column."""
    after = F.struct(
        "id",
        "device_id",
        *(finite_or_null(F.col(name)).alias(name) for name in _COORDINATES),
        *(clock.epoch_micros(F.col(name)).alias(name) for name in _MICROSECOND_TIMES),
    )
    ts_ms = clock.epoch_millis(captured_at).alias("ts_ms")
    payload = F.struct(
        F.lit(None).cast("string").alias("before"),
        after.alias("after"),
        F.struct(ts_ms).alias("source"),
        F.lit(operation).alias("op"),
        ts_ms,
    )
    return F.to_variant_object(F.struct(payload.alias("payload")))
