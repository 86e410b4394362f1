"""Test CSV exports as external tools read them, and imports of synthetic, deliberately malformed files."""

import csv
import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from beaconlake import schemas, settings
from beaconlake.analytics.dashboard import Selection
from beaconlake.cli import main
from beaconlake.jobs import exports, imports
from beaconlake.plans import spreadsheets
from beaconlake.sources import csv_files, tables
from tests import made_up
from tests.support import (
    run_sql,
    assert_same_rows,
    configured,
    records,
    tuples,
    work_done,
)

TEN_AM = datetime(2026, 2, 1, 10)
MULTI_FILE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_exported_lines(warehouse, name: str, header: str) -> list[list[str]]:
    lines = []
    for file in sorted(
        Path(exports.get_latest_export_folder(warehouse, name)).glob("*.csv")
    ):
        with file.open(encoding="utf-8", newline="") as handle:
            assert handle.readline() == f"{header}\n"
            lines += csv.reader(handle)
    return lines


def test_summary_export_has_unnamed_sequential_index(spark, odd_tables, warehouse):
    with configured(spark, MULTI_FILE_CONF):
        count = spreadsheets.export_device_summary_csv(
            spark, odd_tables, warehouse.root
        ).count()
    lines = read_exported_lines(
        warehouse,
        "device_summary",
        ",DEVICE_ID,READINGS,AVG_LAG_S,ON_TIME_PCT,LAST_SEEN",
    )
    assert [line[0] for line in lines] == [str(index) for index in range(count)]


def test_gold_export_is_sorted_and_replaces_previous_export(
    spark, odd_tables, warehouse
):
    header = ",".join(exports.GOLD_LAYOUT.titles)
    with configured(spark, MULTI_FILE_CONF):
        spreadsheets.export_gold_csv(spark, odd_tables, warehouse.root)
    keys = [line[:2] for line in read_exported_lines(warehouse, "gold", header)]
    assert keys == sorted(keys)

    spreadsheets.export_gold_csv(spark, odd_tables, warehouse.root, Selection(["a,b"]))
    assert {line[0] for line in read_exported_lines(warehouse, "gold", header)} == {
        "a,b"
    }


def test_events_round_trip_through_csv(spark, small_tables, warehouse):
    exported_df = spreadsheets.export_events_csv(spark, small_tables, warehouse.root)
    lines = read_exported_lines(
        warehouse, "events", ",".join(exports.EVENTS_LAYOUT.titles)
    )
    assert all(
        re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}", line[1])
        for line in lines
    )

    files = csv_files.read_text_files(
        spark, exports.get_latest_export_folder(warehouse, "events")
    )
    imported_df = imports.import_events(warehouse, files)
    assert_same_rows(
        tuples(imported_df.select(*exported_df.columns).fillna({"device_id": ""})),
        tuples(exported_df),
    )


def test_event_import_casts_types_and_quarantines_invalid_lines(
    spark, odd_tables, warehouse
):
    valid_lines = [
        (
            2,
            "a",
            TEN_AM.replace(microsecond=123_000),
            54.0,
            -0.5,
            0,
            "🟢 On-time",
            "c",
            "on_time",
        ),
        (5, ' b, "x" ', TEN_AM, 1.25, None, 31, "🟡 Delayed", None, "delayed"),
        (6, None, None, None, None, None, "🔴 Invalid", "u", "invalid_location"),
        (7, None, TEN_AM, 1.0, 2.0, -3, "⚪ Unknown", "r", None),
    ]
    errors = [
        "wrong fields",
        "wrong fields",
        "bad event_timestamp",
        "bad ingestion_lag_seconds",
        "bad latitude",
    ]
    invalid_lines = list(enumerate([*errors, "wrong fields"], 8))
    files = ("01-events.csv", "02-events.csv")

    imported_df = spreadsheets.import_event_exports(spark, odd_tables, warehouse.root)
    assert_same_rows(
        tuples(imported_df), [(file, *line) for file in files for line in valid_lines]
    )
    quarantined_df = warehouse.read(imports.QUARANTINE).drop("line")
    assert_same_rows(
        tuples(quarantined_df),
        [(file, *line) for file in files for line in invalid_lines],
    )


def test_summary_import_preserves_index(spark, odd_tables):
    assert sorted(tuples(spreadsheets.import_summary_exports(spark, odd_tables))) == [
        ("03-summary.csv", 2, 0, "a", 3, 0.0, 100.0, TEN_AM),
        ("03-summary.csv", 4, 1, None, 2, None, 66.7, None),
    ]


@pytest.mark.parametrize("loads", [["0[45]"], ["04", "05"], ["05", "04", "04"]])
def test_gold_import_keeps_latest_record_regardless_of_load_order(
    spark, odd_tables, warehouse, loads
):
    files = tables.export_files(spark, odd_tables)
    for pattern in loads:
        history = imports.import_gold_history(
            warehouse, files.where(files["file_name"].rlike(pattern))
        )
    assert sorted(
        tuples(
            history.select(
                "device_id", "event_date", "reading_count", "avg_latitude", "file_name"
            )
        )
    ) == [
        ("a", date(2026, 2, 1), 5, None, "05-gold.csv"),
        ("a", date(2026, 2, 2), 3, 1.5, "04-gold.csv"),
        ("b", date(2026, 2, 1), 2, 1.5, "04-gold.csv"),
    ]


def test_mixed_folder_import_is_idempotent_and_reports_each_file(
    spark, tmp_path, warehouse
):
    folder = tmp_path / "downloads"
    folder.mkdir()
    for file in [
        *made_up.export_files(),
        {"file_name": "10 é (1).txt", "file_text": "\ufeff"},
    ]:
        (folder / file["file_name"]).write_bytes((file["file_text"] or "").encode())
    assert main(["import", warehouse.root, str(folder)], spark) == 0
    assert sorted(tuples(imports.import_folder(warehouse, str(folder)))) == [
        ("01-events.csv", "event", 4, 6, 2, 8),
        ("02-events.csv", "event", 4, 6, 2, 8),
        ("03-summary.csv", "summary", 2, 1, 1, 5),
        ("04-gold.csv", "gold", 3, 0, 2, None),
        ("05-gold.csv", "gold", 2, 1, 1, 4),
        ("06-other.csv", "unknown", 0, 0, 0, None),
        ("07-header.csv", "event", 0, 0, 0, None),
        ("08-empty.csv", "empty", 0, 0, 0, None),
        ("09-null.csv", "empty", 0, 0, 0, None),
        ("10 é (1).txt", "empty", 0, 0, 0, None),
    ]
    target_tables = (
        imports.EVENT_LINES,
        imports.SUMMARY_LINES,
        imports.GOLD_HISTORY,
        imports.QUARANTINE,
    )
    assert [warehouse.read(table).count() for table in target_tables] == [8, 2, 3, 14]


def make_event_csv(row_count: int) -> str:
    return "\n".join(
        [
            ",".join(exports.EVENTS_LAYOUT.titles),
            *["a,2026-02-01T10:00:00,1.0,2.0,0,,c"] * row_count,
        ]
    )


def test_parse_lines_splits_only_large_files_across_partitions(spark):
    file_rows = [
        ("long", make_event_csv(1_000)),
        *((f"short-{index}", make_event_csv(30)) for index in range(10)),
    ]
    files = spark.createDataFrame(file_rows, schemas.to_ddl(schemas.EXPORT_FILE))
    with configured(spark, MULTI_FILE_CONF | {settings.SLICE_ROWS.key: "50"}):
        lines = csv_files.parse_lines(files, exports.EVENTS_LAYOUT).withColumn(
            "task", F.spark_partition_id()
        )
        partition_counts = dict(
            tuples(lines.groupBy("file_name").agg(F.countDistinct("task")))
        )
    assert partition_counts.pop("long") > 2
    assert set(partition_counts.values()) == {1}


def test_slicing_preserves_all_lines_of_duplicate_and_unnamed_files(spark):
    text = f"{make_event_csv(2)}\r\n\r\nbroken\n{make_event_csv(1)}"
    file_rows = [
        ("twice", text),
        ("twice", text),
        (None, text),
        ("null", None),
        ("empty", ""),
    ]
    files = spark.createDataFrame(file_rows, schemas.to_ddl(schemas.EXPORT_FILE))
    with configured(spark, {settings.SLICE_ROWS.key: "2"}):
        lines = tuples(
            csv_files.parse_lines(files, exports.EVENTS_LAYOUT).select(
                "file_name", "line_number", "problem"
            )
        )
    expected = [(2, None), (3, None), (5, "wrong fields"), (7, None)]
    assert_same_rows(
        lines, [(name, *line) for name in ("twice", "twice", None) for line in expected]
    )


def test_folder_import_packs_small_files_into_few_tasks(spark, tmp_path, warehouse):
    folder = tmp_path / "downloads"
    folder.mkdir()
    for index in range(400):
        (folder / f"{index}.csv").write_text(make_event_csv(2) if index else "")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "16m"}), work_done(
        spark
    ) as metrics:
        report = tuples(imports.import_folder(warehouse, str(folder)))
    expected = [(f"{index}.csv", "event", 2, 0, 1, None) for index in range(1, 400)]
    assert_same_rows(report, [("0.csv", "empty", 0, 0, 0, None), *expected])
    assert 0 < metrics["tasks"] < 100


@pytest.mark.parametrize("long_lines", [0, 1_000])
def test_folder_import_shuffles_only_lines_of_large_files(
    spark, tmp_path, warehouse, long_lines
):
    folder = tmp_path / "downloads"
    folder.mkdir()
    row_counts = {"long.csv": long_lines} | {
        f"short-{index}.csv": 150 for index in range(10)
    }
    for name, count in row_counts.items():
        (folder / name).write_text(make_event_csv(count))
    with configured(spark, {settings.SLICE_ROWS.key: "200"}), work_done(
        spark
    ) as metrics:
        report = tuples(imports.import_folder(warehouse, str(folder)))
    assert_same_rows(
        report,
        [
            (name, "event", count, 0, min(count, 1), None)
            for name, count in row_counts.items()
        ],
    )
    assert long_lines <= metrics["rows_shuffled"] < long_lines + 150


@pytest.mark.parametrize("slice_rows", ["6", "7"])
def test_malformed_files_import_identically_with_and_without_slicing(
    spark, tmp_path, warehouse, slice_rows
):
    # This synthetic malformed file has seven lines.
    payload = (
        f"\ufeff{make_event_csv(2)}\r\n\r\n".encode()
        + b"bro\xffken\n"
        + make_event_csv(1).encode()
    )
    folder = tmp_path / "downloads"
    folder.mkdir()
    for name, content in {
        "first": payload,
        "copy": payload,
        "empty": b"",
        "blank": b"\n" * 9,
    }.items():
        (folder / name).write_bytes(content)
    with configured(spark, {settings.SLICE_ROWS.key: slice_rows}):
        report = tuples(imports.import_folder(warehouse, str(folder)))
    expected = [(name, "event", 3, 1, 1, 5) for name in ("first", "copy")]
    assert_same_rows(
        report,
        [
            *expected,
            ("empty", "empty", 0, 0, 0, None),
            ("blank", "unknown", 0, 0, 0, None),
        ],
    )
    assert [
        warehouse.read(table).count()
        for table in (imports.EVENT_LINES, imports.QUARANTINE)
    ] == [6, 2]


def test_empty_folder_import_returns_empty_report(tmp_path, warehouse):
    folder = tmp_path / "downloads"
    folder.mkdir()
    assert tuples(imports.import_folder(warehouse, str(folder))) == []


def test_failed_folder_import_restores_session_config(spark, tmp_path, warehouse):
    with configured(spark, {"spark.sql.files.openCostInBytes": "3m"}):
        with pytest.raises(AnalysisException):
            imports.import_folder(warehouse, str(tmp_path / "missing"))
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "3m"


def read_with_python(data_dir: str, layout: csv_files.Layout) -> list[tuple]:
    parser_by_type = {
        "string": str,
        "bigint": int,
        "double": float,
        "date": date.fromisoformat,
    }
    parsers = [
        parser_by_type.get(dtype, datetime.fromisoformat)
        for dtype in layout.columns.values()
    ]
    parsed_rows = []
    for name, text in run_sql(
        data_dir, "SELECT * FROM export_files WHERE file_text <> '' ORDER BY file_name"
    ):
        header, *lines = re.split(r"\r?\n", text.removeprefix("\ufeff"))
        for line_number, line in enumerate(
            lines if header == ",".join(layout.titles) else [], 2
        ):
            fields = zip(parsers, next(csv.reader([line])), strict=True)
            try:
                parsed_rows.append(
                    (
                        name,
                        line_number,
                        *(parse(field) if field else None for parse, field in fields),
                    )
                )
            except ValueError:
                continue
    return sorted(parsed_rows, key=lambda row: row[:2])


def test_imports_match_python_csv_reader(spark, medium_tables):
    events = spreadsheets.import_event_exports(spark, medium_tables).drop(
        "data_quality_severity"
    )
    assert_same_rows(
        tuples(events), read_with_python(medium_tables, exports.EVENTS_LAYOUT)
    )
    summaries = spreadsheets.import_summary_exports(spark, medium_tables)
    assert_same_rows(
        tuples(summaries), read_with_python(medium_tables, exports.SUMMARY_LAYOUT)
    )

    lines = read_with_python(medium_tables, exports.GOLD_LAYOUT)
    latest_by_key = {
        tuple(fields[:2]): (*fields, name)
        for name, _, *fields in lines
        if None not in fields[:3]
    }
    assert_same_rows(
        tuples(spreadsheets.import_gold_exports(spark, medium_tables)),
        list(latest_by_key.values()),
    )
    assert records(events) and records(summaries) and latest_by_key
