"""Explicit input schemas. The library never uses schema inference."""

from collections.abc import Mapping

Columns = Mapping[str, str]

TOPIC_POSITION = {"topic_partition": "bigint", "topic_offset": "bigint"}

TOPIC_RECORD = TOPIC_POSITION | {
    "appended_at": "timestamp_ntz",
    "msg_key": "string",
    "msg_value": "string",
}

DEVICE_MESSAGE = {
    "device_id": "string",
    "latitude": "double",
    "longitude": "double",
    "sent_at": "string",
}

ROW_VALUES = {
    "device_id": "string",
    "latitude": "double",
    "longitude": "double",
    "event_timestamp": "timestamp_ntz",
    "ingested_at": "timestamp_ntz",
}

OPERATIONAL_ROW = {"id": "bigint"} | ROW_VALUES

EXPORT_FILE = {"file_name": "string", "file_text": "string"}

SELECTION = {
    "selection_id": "bigint",
    "device_ids": "array<string>",
    "start_date": "date",
    "end_date": "date",
    "as_of": "timestamp_ntz",
}


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
