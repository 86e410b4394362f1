"""Builders for test input tables. All devices, messages and malformed payloads are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from beaconlake import schemas
from beaconlake.jobs import exports

SHARED_ID = "shared-by-many"
EDGE_CASE_IDS = [
    "",
    " ",
    "twin",
    "Twin",
    "twin ",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\r\nlines",
    "#note",
    "null",
    "12",
]
UNICODE_IDS = [
    "\u00e9",
    "e\u0301",
    "\uffee",
    "🚚",
    "\ufeffmarked",
    "nul\0inside",
    "\0",
    "lone\rreturn",
    "long" * 100,
]

_COLUMNS = {
    "cdc_topic": schemas.TOPIC_RECORD,
    "raw_topic": {
        name: data_type
        for name, data_type in schemas.TOPIC_RECORD.items()
        if name != "msg_key"
    },
    "iot_events": schemas.OPERATIONAL_ROW,
    "device_messages": schemas.DEVICE_MESSAGE,
    "export_files": schemas.EXPORT_FILE,
    "dashboard_selections": schemas.SELECTION,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# A depot, plus sites near the antimeridian, the North Pole and (0, 0).
_SITES = [(47.2535, 19.75), (-16.5, 179.9999), (89.9995, 10.0), (0.0001, -0.0001)]
# Shortly before a daylight saving time transition and the reference timestamps used by the plans.
_SHIFT_STARTS = [
    datetime(2026, 3, 8, 1, 55),
    datetime(2026, 3, 15, 23, 55),
    datetime(2026, 3, 21, 23, 55),
    datetime(2026, 3, 27, 23, 55),
    datetime(2026, 3, 28, 23, 55),
    datetime(2026, 3, 30, 17, 50),
]

MALFORMED_PAYLOADS = [
    "",
    " ",
    "null",
    "12",
    '"text"',
    "[{}]",
    "plain text",
    '{"op":"c"',
    '{"op":"c"} tail',
    "{}{}",
    '{"a":1,"a":2}',
]


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in _COLUMNS[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are written empty."""
    for table in _COLUMNS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_row(
    row_id: int,
    device_id: str | None,
    latitude: float | None,
    longitude: float | None,
    event_time,
    lag: float = 1,
) -> dict:
    ingested_at = (
        None
        if event_time is None or lag is None
        else event_time + timedelta(seconds=lag)
    )
    return dict(
        zip(
            schemas.OPERATIONAL_ROW,
            (row_id, device_id, latitude, longitude, event_time, ingested_at),
            strict=True,
        )
    )


def to_epoch_micros(timestamp: datetime | None) -> int | None:
    return (
        None
        if timestamp is None
        else (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    )


def make_cdc_envelope(
    operation: str,
    before: dict | None,
    after: dict | None,
    changed_at: datetime,
    delay_ms: int = 7,
) -> dict:
    def encode_row(row: dict | None) -> dict | None:
        return row and row | {
            name: to_epoch_micros(row[name])
            for name in ("event_timestamp", "ingested_at")
        }

    millis = to_epoch_micros(changed_at) // 1000
    source = {"table": "iot_events", "ts_ms": millis}
    return {
        "before": encode_row(before),
        "after": encode_row(after),
        "source": source,
        "op": operation,
        "ts_ms": millis + delay_ms,
    }


def compact(value: object) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def make_topic_records(messages: list[tuple[datetime, str | None]]) -> list[dict]:
    """Build topic records with skewed partitions and offset gaps."""
    rng = random.Random(1)
    offsets = [0, 2**40, 5]
    records = []
    for appended_at, value in sorted(messages, key=lambda pair: pair[0]):
        partition = rng.choice([0, 0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 20 + [2, 9])
        position = {"topic_partition": partition, "topic_offset": offsets[partition]}
        records.append(
            position
            | {
                "appended_at": appended_at,
                "msg_key": rng.choice(["k", None]),
                "msg_value": value,
            }
        )
    return records


def make_edge_case_fleet(seed: int = 0) -> dict[str, list[dict]]:
    """Build all six tables for a small fleet with every kind of dirty data and a hot key (a third of the rows)."""
    rng = random.Random(seed)
    rows = _make_operational_rows(rng)
    non_finite_rows = [
        make_row(-1, "broken", float("nan"), 1.0, _SHIFT_STARTS[0]),
        make_row(-2, "broken", 1.0, float("-inf"), _SHIFT_STARTS[0]),
    ]
    pending_messages = [
        {**row, "sent_at": rng.choice([None, "", " soon\t", "2026-03-31T00:00:00Z"])}
        for row in rows[::9]
    ]
    return {
        "iot_events": rows + non_finite_rows,
        "cdc_topic": make_topic_records(_make_cdc_events(rows, rng)),
        "raw_topic": make_topic_records(_make_messages(rows, rng)),
        "device_messages": pending_messages + pending_messages[:3] + non_finite_rows,
        "export_files": export_files(),
        "dashboard_selections": _make_selections(),
    }


def _make_operational_rows(rng: random.Random) -> list[dict]:
    readings = []
    for device_id in EDGE_CASE_IDS + UNICODE_IDS + ["busy"] * 4 + [SHARED_ID] * 11:
        latitude, longitude = rng.choice(_SITES)
        for event_time in rng.sample(_SHIFT_STARTS, 2):
            max_step = rng.choice([0.00002, 0.00002, 0.002])
            lag = rng.choice([0.4, 30, 95])
            for _ in range(14):
                event_time += timedelta(
                    seconds=rng.choice(
                        [30] * 20
                        + [0, 0.000001, 29.9, 120, 300, 300.5, 600, 3600, 3601]
                    )
                )
                latitude = round(
                    min(latitude + rng.uniform(-max_step, max_step), 90), 6
                )
                longitude = round(
                    (longitude + rng.uniform(-max_step, max_step) + 180) % 360 - 180, 6
                )
                coordinates = rng.choice(
                    [(latitude, longitude)] * 25
                    + [(None, longitude), (latitude, None), (0, 0), (999, 5)]
                )
                readings.append(
                    (
                        device_id,
                        *coordinates,
                        event_time,
                        rng.choice([lag] * 12 + [None, -20, 30.2, 31, 200_000]),
                    )
                )
    readings += [
        (f"once-{index}", *rng.choice(_SITES), rng.choice(_SHIFT_STARTS), 1)
        for index in range(24)
    ]
    readings += [
        (None, 1.0, 2.0, _SHIFT_STARTS[0], 1),
        (None, 1.0, 2.0, _SHIFT_STARTS[0], 1),
        ("busy", 1.0, 2.0, None, None),
        ("swapper", 19.75, 47.2535, _SHIFT_STARTS[1], 1),
        ("swapper", 179.9999, -16.5, _SHIFT_STARTS[1], 1),
        ("busy", -90.0, 180.0, datetime(1969, 12, 31, 23, 59, 59, 999_999), 31),
        ("busy", 85.0, 180.0, datetime(1970, 1, 1, 0, 0, 3), 1_773_000_000),
        ("ancient", 1e-7, 0.1234567891234, datetime(1, 1, 1, 0, 7), 2),
        ("ancient", 1.5, 2.5, datetime(1582, 10, 10), None),
        ("future", 1e22, -180.0, datetime(9999, 12, 31, 23), -1),
    ]
    rng.shuffle(readings)
    return [
        make_row(3_000_000_000 + 20_000 * index, *reading)
        for index, reading in enumerate(readings)
    ]


def _arrival_time(row: dict) -> datetime:
    return min(
        max(row["ingested_at"] or _SHIFT_STARTS[1], _SHIFT_STARTS[0]),
        datetime(2026, 4, 3),
    )


def _make_cdc_events(
    rows: list[dict], rng: random.Random
) -> list[tuple[datetime, str | None]]:
    events = []

    def emit_event(
        operation: str, before: dict | None, after: dict | None, changed_at: datetime
    ) -> None:
        envelope = make_cdc_envelope(
            operation,
            before,
            after,
            changed_at,
            rng.choice([7] * 30 + [-3, 60_000, 400_000]),
        )
        if after and rng.random() < 0.05:
            envelope["after"] = {
                name: None if value is None else str(value)
                for name, value in envelope["after"].items()
            }
        if after and rng.random() < 0.2:
            envelope["after"]["firmware"] = rng.choice(["1.0", "2.0", 3, {"major": 4}])
        text = rng.choice([compact] * 5 + [json.dumps])(
            rng.choice([{"payload": envelope}] * 4 + [envelope])
        )
        for delay in rng.choice(
            [[0.25]] * 20 + [[], [0], [3600], [3600.001], [0.25, 90_000]]
        ):
            events.append((changed_at + timedelta(seconds=delay), text))

    for row in rows:
        emit_event(rng.choice("cccccccr"), None, row, _arrival_time(row))
    # Change the first row repeatedly to create a hot key.
    for row in rng.sample(rows, 120) + rows[:1] * 80:
        changed_at = rng.choice(
            [
                _arrival_time(row),
                rng.choice(_SHIFT_STARTS) + timedelta(minutes=rng.randrange(12)),
            ]
        )
        updates = rng.choice(
            [
                {},
                {"latitude": None},
                {"device_id": "twin"},
                {"event_timestamp": _SHIFT_STARTS[2]},
                None,
            ]
        )
        emit_event(
            "d" if updates is None else "u",
            row,
            None if updates is None else row | updates,
            changed_at,
        )

    after = make_cdc_envelope(
        "c", None, make_row(7, "odd", 1.5, 2.5, _SHIFT_STARTS[3]), _SHIFT_STARTS[3]
    )["after"]
    edge_case_fields = [
        {"id": None},
        {"id": 8.5, "device_id": 12},
        {"id": "-8.5", "device_id": 1.5},
        {"id": 2**63, "ingested_at": 2**62},
        {"id": True, "latitude": " 1.5", "longitude": "NaN"},
        {"event_timestamp": "1.7e15", "latitude": "1e999"},
        {
            "latitude": {"scale": 6, "value": "AtD6UA=="},
            "longitude": {"scale": 1, "value": "/w=="},
        },
        {"latitude": {"scale": 19, "value": "AQ=="}},
        {"longitude": {"scale": 0, "value": "AAAAAAAAAAAB"}, "latitude": {}},
        {
            "id": 11,
            "a.b": 1,
            "a": {"b": 2, "c": {"d": {"e": {"f": [{"g": 1}], "": None}}}},
        },
    ]
    edge_cases = [
        compact(
            {"after": after | fields, "op": "u", "source": {"ts_ms": 5}, "before": {}}
        )
        for fields in edge_case_fields
    ]
    edge_cases += [
        "{}",
        ' {"payload":{"ts_ms":1}}\n',
        '{"after":{},"op":"C"}',
        '{"payload":[],"after":"x","op":"d"}',
        None,
    ]
    return events + [
        (rng.choice(_SHIFT_STARTS), text) for text in edge_cases + MALFORMED_PAYLOADS
    ]


def _make_messages(
    rows: list[dict], rng: random.Random
) -> list[tuple[datetime, str | None]]:
    messages = []
    for row in rows + rows[:40] + rows[1:2] * 60:
        event_time = row["event_timestamp"] or _SHIFT_STARTS[0]
        timestamp_variants = [
            event_time.isoformat(),
            f"{event_time.isoformat()}Z",
            f"{(event_time + timedelta(minutes=45)).isoformat()}+00:45",
        ]
        timestamp_variants += [
            to_epoch_micros(event_time) // 1000,
            str(to_epoch_micros(event_time) // 1000),
            f"{event_time.isoformat()}-05:30",
        ]
        invalid_timestamps = [
            None,
            "2026-02-30T00:00:00",
            "2026-03-01 00:00:00",
            "2026-03-01T24:00:00",
            "soon",
            10**17,
        ]
        message = {
            rng.choice(["deviceId", "deviceId", "device_id"]): row["device_id"],
            "latitude": rng.choice([row["latitude"], str(row["latitude"])]),
            "longitude": row["longitude"],
            "timestamp": rng.choice(timestamp_variants * 10 + invalid_timestamps),
        }
        messages.append((_arrival_time(row), json.dumps(message)))
    return messages + [
        (rng.choice(_SHIFT_STARTS), text) for text in [None, "{}", *MALFORMED_PAYLOADS]
    ]


def _make_selections() -> list[dict]:
    device_lists = [
        None,
        [],
        [None],
        [SHARED_ID, SHARED_ID, "", None],
        ["TWIN", "twin ", "unknown"],
        EDGE_CASE_IDS + UNICODE_IDS,
    ]
    march = date(2026, 3, 16), date(2026, 3, 29)
    date_ranges = [
        (date.min, date.max),
        march,
        march[::-1],
        (march[0], None),
        (date(2030, 1, 1), date(2031, 1, 1)),
    ]
    date_ranges += [
        (date(1582, 10, 10), date(1969, 12, 31)),
        (date(1970, 1, 1), march[0]),
    ]
    timestamps = [
        datetime(2026, 3, 30, 18),
        datetime(2026, 3, 8, 2, 3),
        datetime(1970, 1, 1),
        datetime(9999, 12, 31, 23, 59),
    ]
    filters = [
        (devices, *date_range) for devices in device_lists for date_range in date_ranges
    ]
    return [
        dict(
            zip(
                schemas.SELECTION,
                (index, *filter_values, timestamps[index % len(timestamps)]),
                strict=True,
            )
        )
        for index, filter_values in enumerate(filters)
    ]


def export_files() -> list[dict]:
    events_header, summary_header, gold_header = (
        ",".join(layout.titles)
        for layout in (
            exports.EVENTS_LAYOUT,
            exports.SUMMARY_LAYOUT,
            exports.GOLD_LAYOUT,
        )
    )
    metrics = "1.5,2.5,1,2,2,3,2026-02-01 10:00:00.000,2026-02-01 11:00:00,0.50,1,2,0,0,100.00"
    event_lines = [
        events_header,
        "a,2026-02-01T10:00:00.123,54,-0.5,0,🟢 On-time,c",
        "",
        events_header,
        '" b, ""x"" ",2026-02-01 10:00:00,"1.25",,31,🟡 Delayed,',
        ",,,,,🔴 Invalid,u",
        '"",2026-02-01T10:00:00,1,2,-3,⚪ Unknown,r',
        "short,2026-02-01T10:00:00",
        "long,2026-02-01T10:00:00,1,2,3,x,c,more",
        "bad-day,2026-02-30T10:00:00,1,2,3,x,c",
        "bad-lag,2026-02-01T10:00:00,1,2,3.5,x,c",
        "spaced,2026-02-01T10:00:00, 1,2,3,x,c",
        '"open,2026-02-01T10:00:00,1,2,3,x,c',
    ]
    revised_days = [
        f"a,2026-02-01,4,{metrics}",
        "a,2026-02-01,5" + "," * 14,
        f"b,2026-02-01,,{metrics}",
    ]
    file_contents = {
        "01-events.csv": "\n".join(event_lines) + "\n",
        "02-events.csv": "\ufeff" + "\r\n".join(event_lines),
        "03-summary.csv": f"\ufeff{summary_header}\n0,a,3,0,100,2026-02-01T10:00:00.000\n{summary_header}\n1,,2,,66.7,\nx,b,1,0,0,\n",
        "04-gold.csv": f"{gold_header}\na,2026-02-01,1,{metrics}\nb,2026-02-01,2,{metrics}\na,2026-02-02,3,{metrics}\n",
        "05-gold.csv": "\r\n".join([gold_header, *revised_days]),
        "06-other.csv": f"{events_header.lower()}\n{event_lines[1]}\n",
        "07-header.csv": events_header,
        "08-empty.csv": "",
        "09-null.csv": None,
    }
    return [
        {"file_name": name, "file_text": text} for name, text in file_contents.items()
    ]
