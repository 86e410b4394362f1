"""Test reports on small synthetic datasets against hand-computed results. Each includes rows that must not be reported."""

from datetime import date, datetime, timedelta

import pytest

from beaconlake.plans import audits, fleet, geography
from tests import made_up
from tests.made_up import compact, make_cdc_envelope, make_row
from tests.support import assert_same_rows, tuples

DAY = date(2026, 3, 10)
NOON = datetime(2026, 3, 10, 12)


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def write_cdc_topic(folder, envelopes: list[dict]) -> str:
    return made_up.write_tables(
        folder,
        cdc_topic=made_up.make_topic_records(
            [(NOON, compact(envelope)) for envelope in envelopes]
        ),
    )


def test_trips_split_on_long_gaps_and_exclude_jumps_from_distance(spark, tmp_path):
    track = [(0, 10.0), (30, 10.001), (330, 10.002), (631, 10.002), (661, 11.0)]
    rows = [
        make_row(row_id, "van", latitude, 20.0, at(second))
        for row_id, (second, latitude) in enumerate(track)
    ]
    trips = geography.device_trips(
        spark, made_up.write_tables(tmp_path, iot_events=rows)
    )
    columns = (
        "first_id",
        "started_at",
        "ended_at",
        "fix_count",
        "origin_latitude",
        "destination_latitude",
        "distance_m",
    )
    assert sorted(tuples(trips.select(*columns))) == [
        (0, at(0), at(330), 3, 10.0, 10.002, pytest.approx(222.39, abs=0.01)),
        (3, at(631), at(661), 2, 10.002, 11.0, 0.0),
    ]


def test_capture_stalls_exclude_snapshots_and_redeliveries(spark, tmp_path):
    capture_lags = [
        (1, "c", 0, 300_000),
        (2, "u", 100, 200_000),
        (3, "c", 1_000, 61_000),
        (4, "c", 2_000, 60_000),
        (5, "r", 3_000, 900_000),
        (6, "c", 5_000, 10),
        (6, "c", 5_000, 900_000),
    ]
    changes = [
        make_cdc_envelope(
            op, None, make_row(n, "a", 1.0, 1.0, NOON), at(second), lag_ms
        )
        for n, op, second, lag_ms in capture_lags
    ]
    assert sorted(
        tuples(audits.capture_stalls(spark, write_cdc_topic(tmp_path, changes)))
    ) == [
        (at(0), at(300), 2, 300_000),
        (at(1_000), at(1_061), 1, 61_000),
    ]


def test_device_id_variants_differ_only_in_case_or_surrounding_spaces(spark, tmp_path):
    device_ids = (
        ["van 1"] * 3 + ["VAN 1"] * 2 + [" van 1 ", "van1", "van  1", "van 2", None]
    )
    rows = [
        make_row(row_id, device, 1.0, 1.0, NOON)
        for row_id, device in enumerate(device_ids)
    ]
    variants_df = fleet.device_id_twins(
        spark, made_up.write_tables(tmp_path, iot_events=rows)
    )
    assert sorted(tuples(variants_df)) == [
        (" van 1 ", 1, "van 1", 3),
        ("VAN 1", 2, "van 1", 3),
    ]


def test_clock_faults_flag_reset_and_fast_clocks_but_not_network_delay(spark, tmp_path):
    reset_time = datetime(1970, 1, 1, 0, 1)
    rows = [
        make_row(1, "reset", 1.0, 1.0, reset_time, (NOON - reset_time).total_seconds()),
        make_row(2, "fast", 1.0, 1.0, NOON, -600),
        make_row(3, "fast", 1.0, 1.0, NOON, -590),
        make_row(4, "a little fast", 1.0, 1.0, NOON, -5),
        make_row(5, "slow link", 1.0, 1.0, NOON, 400_000),
        make_row(6, "unknown", 1.0, 1.0, NOON, None),
    ]
    assert sorted(
        tuples(
            fleet.clock_faults(spark, made_up.write_tables(tmp_path, iot_events=rows))
        )
    ) == [
        ("fast", DAY, "ahead", 2, -600),
        ("reset", DAY, "reset", 1, 1_773_143_940),
    ]


def test_firmware_rollout_aggregates_readings_by_version(spark, tmp_path):
    readings = [
        ("a", "1.0", 1),
        ("a", "2.0", 31),
        ("b", "2.0", 30),
        ("b", "2.0", 99),
        ("c", None, 1),
        (None, "3.0", 1),
    ]
    rows = [
        make_row(1, device, 1.0, 1.0, NOON, lag) | {"firmware": firmware}
        for device, firmware, lag in readings
    ]
    changes = [make_cdc_envelope("c", None, row, NOON) for row in rows] + [
        make_cdc_envelope("d", rows[0], None, NOON)
    ]
    assert_same_rows(
        tuples(fleet.firmware_rollout(spark, write_cdc_topic(tmp_path, changes))),
        [
            (DAY, None, 1, 1, 100.0),
            (DAY, "1.0", 1, 1, 100.0),
            (DAY, "2.0", 2, 3, 100 / 3),
        ],
    )


def test_coordinates_are_flagged_only_when_swapping_matches_a_busy_site(
    spark, tmp_path
):
    positions = (
        [(19.75, 47.25), (-33.5, 18.5)]
        + [(47.25, 19.75)] * 10
        + [(10.5, 20.5), (20.5, 10.5)] * 10
    )
    rows = [
        make_row(row_id, "van", *position, NOON)
        for row_id, position in enumerate(positions)
    ]
    swapped_df = geography.swapped_coordinates(
        spark, made_up.write_tables(tmp_path, iot_events=rows)
    )
    assert tuples(swapped_df) == [(0, "van", NOON, 47.25, 19.75)]


def test_topic_partition_load_reports_hottest_key_per_partition(spark, tmp_path):
    messages = [
        (0, "hot", "é"),
        (0, "hot", "ab"),
        (0, "hot", None),
        (0, "cold", "a"),
        (1, None, "abc"),
        (1, None, ""),
    ]
    topic_records = [
        {
            "topic_partition": partition,
            "topic_offset": offset,
            "appended_at": NOON,
            "msg_key": key,
            "msg_value": value,
        }
        for offset, (partition, key, value) in enumerate(messages)
    ]
    load_df = audits.topic_partition_load(
        spark, made_up.write_tables(tmp_path, cdc_topic=topic_records)
    )
    assert sorted(tuples(load_df)) == [
        (0, 4, 5, 2, "hot", 75.0),
        (1, 2, 3, 0, None, None),
    ]
