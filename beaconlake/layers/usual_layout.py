"""Regex fast path for the compact JSON layout used by nearly all CDC envelopes::

    {"payload":{"before":ROW,"after":ROW,"source":{"table":"…","ts_ms":1},"op":"c","ts_ms":2}}

The extra fields written by PostgreSQL CDC are also accepted, in their standard order. A single regex match is
twice as fast as the JSON parser. The pattern accepts only valid JSON without duplicate keys, and captures no values
with escapes or exponents, so they need no further validation. This is purely an optimization: anything that
doesn't match falls back to the parser.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names in capture group order.
_CAPTURED_FIELDS = (
    "before_id",
    "event_id",
    "device_id",
    "latitude",
    "longitude",
    "event_timestamp",
    "ingested_at",
    "source_captured_at",
    "cdc_operation",
    "cdc_processed_at",
)

_INTEGER = r"-?(?:0|[1-9][0-9]{0,17}+)"
_DECIMAL = rf"{_INTEGER}(?:\.[0-9]{{1,18}}+)?+"
_TEXT = r'[^"\\\x00-\x1f]++'
_NUMERIC_FIELD_PATTERNS = {
    "latitude": _DECIMAL,
    "longitude": _DECIMAL,
    "event_timestamp": _INTEGER,
    "ingested_at": _INTEGER,
}
_SCALAR_VALUE = rf'(?:"(?:{_TEXT}|\\")*+"|{_INTEGER}|null|true|false)'

# Optional ``source`` fields before and after its ``ts_ms``, and optional trailing envelope fields.
_SOURCE_HEAD = ("version", "connector", "name")
_SOURCE_TAIL = (
    "snapshot",
    "db",
    "sequence",
    "ts_us",
    "ts_ns",
    "schema",
    "table",
    "txId",
    "lsn",
    "xmin",
)
_ENVELOPE_TAIL = ("ts_us", "ts_ns", "transaction")


def _row_pattern(capture_values: bool) -> str:
    """Build a regex matching null or a row with at most one extra string field. The row ID is always captured."""
    group_start = "(" if capture_values else "(?:"
    numeric_fields = "".join(
        f',"{name}":(?:{group_start}{pattern})|null)'
        for name, pattern in _NUMERIC_FIELD_PATTERNS.items()
    )
    known_keys = "|".join(["id", "device_id", *_NUMERIC_FIELD_PATTERNS])
    extra_field = f'(?:,"(?!(?:{known_keys})"){_TEXT}":"{_TEXT}")?+'
    return rf'(?:null|\{{"id":({_INTEGER}),"device_id":"{group_start}{_TEXT})"{numeric_fields}{extra_field}\}})'


def _object_end_pattern(names: tuple[str, ...]) -> str:
    """Build a regex matching the given optional fields, in order, followed by the closing brace."""
    optional_fields = "".join(f'(?:,"{name}":{_SCALAR_VALUE})?+' for name in names)
    return rf"(?:\}}|{optional_fields}\}})"


_SHORT_SOURCE = rf'"table":"{_TEXT}",(?="ts_ms":{_INTEGER}\}})'
_FULL_SOURCE = "".join(f'(?:"{name}":{_SCALAR_VALUE},)?+' for name in _SOURCE_HEAD)
_ENVELOPE = (
    rf'\{{"before":{_row_pattern(capture_values=False)},"after":{_row_pattern(capture_values=True)},'
    rf'"source":\{{(?:{_SHORT_SOURCE}|{_FULL_SOURCE})"ts_ms":({_INTEGER}){_object_end_pattern(_SOURCE_TAIL)},'
    rf'"op":"({_TEXT})","ts_ms":({_INTEGER}){_object_end_pattern(_ENVELOPE_TAIL)}'
)
# Empty group 1 matches only if the payload wrapper is present, in which case its closing brace is required.
_OPTIONALLY_WRAPPED_ENVELOPE = rf'(?:\{{"payload":())?{_ENVELOPE}(?:\1\}}|(?!\1))'


def extract_fields(text: Column) -> Column:
    """Extract an array of raw field strings for ``get_field``. All are empty if ``text`` doesn't match."""
    # Spark extracts one group per match. Replacing the text with its quote-delimited groups gets them all in one.
    replacement = '"'.join(f"${index}" for index in range(2, len(_CAPTURED_FIELDS) + 2))
    return F.split(
        F.regexp_replace(
            text, rf"(?s)\A(?:{_OPTIONALLY_WRAPPED_ENVELOPE}\z|.*)", replacement
        ),
        '"',
    )


def get_field(captured: Column, name: str) -> Column:
    """Return a field's raw text, or an empty string if the field is null or the layout didn't match."""
    return F.get(captured, _CAPTURED_FIELDS.index(name))


def is_match(captured: Column) -> Column:
    return get_field(captured, "cdc_operation") != ""
