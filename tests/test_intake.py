"""Tests for the intake job, buffered sink loads and archive replay, using synthetic messages."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from beaconlake import settings
from beaconlake.jobs import intake, restore
from beaconlake.jobs.rebuild import DataQualityError
from beaconlake.layers import bronze
from beaconlake.plans import ingestion
from beaconlake.sources import tables
from beaconlake.streaming.buffer import OPEN_LOADS, FlushLimits, split_into_loads
from tests import made_up
from tests.made_up import compact, make_cdc_envelope, make_row
from tests.support import (
    run_sql,
    assert_same_rows,
    caches_at_publishing,
    configured,
    remove_batch_commit,
    records,
    tuples,
    work_done,
)

NOON = datetime(2026, 3, 25, 12)
UNKEYED_RECORD_SCHEMA = "topic_partition bigint, topic_offset bigint, appended_at timestamp_ntz, msg_value string"


def test_intake_steps_run_independently_and_missing_rows_are_detected(
    spark, odd_tables, warehouse
):
    source_path = tables.table_path(odd_tables, "device_messages")
    topic = intake.get_local_topic(warehouse)
    assert intake.run(warehouse, source_path, topic, steps=[intake.FORWARD]).isEmpty()
    landed_df = intake.run(warehouse, source_path, topic, steps=[intake.LAND])
    [(sent_count,)] = run_sql(odd_tables, "SELECT count(*) FROM device_messages")
    assert landed_df.select("id").dropna().distinct().count() == sent_count
    with pytest.raises(DataQualityError, match="2 messages"):
        intake.require_landed(topic.read(spark), landed_df.orderBy("id").offset(2))


def reference_loads(topic_records: list[tuple], limits: FlushLimits) -> list[tuple]:
    loads, buffers = [], defaultdict(list)

    def flush(partition: int, reason: str) -> None:
        buffer = buffers.pop(partition)
        loads.append(
            (
                partition,
                buffer[0][0],
                buffer[-1][0],
                buffer[0][1],
                len(buffer),
                sum(row[2] for row in buffer),
                reason,
            )
        )

    for partition, offset, timestamp, value in sorted(topic_records):
        if buffers[partition] and timestamp - buffers[partition][0][1] >= timedelta(
            seconds=limits.seconds
        ):
            flush(partition, "time")
        buffers[partition].append((offset, timestamp, len((value or "").encode())))
        if len(buffers[partition]) == limits.records:
            flush(partition, "count")
        elif sum(row[2] for row in buffers[partition]) >= limits.size_bytes:
            flush(partition, "size")
    for partition in list(buffers):
        flush(partition, "open")
    return loads


def read_cdc_records(data_dir: str) -> list[tuple]:
    return run_sql(
        data_dir,
        "SELECT topic_partition, topic_offset, appended_at, msg_value FROM cdc_topic",
    )


def test_sample_topic_loads_match_reference(spark, medium_tables):
    expected = reference_loads(read_cdc_records(medium_tables), FlushLimits())
    assert_same_rows(
        tuples(ingestion.buffered_sink_loads(spark, medium_tables)), expected
    )


def test_buffered_sink_writes_bronze_and_quarantine_without_caching(
    spark, odd_tables, warehouse
):
    with caches_at_publishing(spark) as cache_counts:
        loads = tuples(ingestion.buffered_sink_loads(spark, odd_tables, warehouse.root))
    assert set(cache_counts) == {0}
    topic_records = read_cdc_records(odd_tables)
    assert_same_rows(loads, reference_loads(topic_records, FlushLimits()))
    quarantined = [
        row["msg_value"] for row in records(warehouse.read(bronze.QUARANTINE))
    ]
    assert set(quarantined) == set(made_up.MALFORMED_PAYLOADS)
    assert warehouse.read(bronze.TABLE).count() + len(quarantined) == sum(
        value is not None for *_, value in topic_records
    )


def test_loads_are_unaffected_by_blocks_batches_and_retries(spark, tmp_path, warehouse):
    rng = random.Random(0)
    timestamp = NOON
    topic_records = []
    for offset in range(1_500):
        timestamp += timedelta(seconds=rng.choice([0, 0, 0, 0.5, 1, 1, 5, -4]))
        value = rng.choice(
            [None, "junk", "{}", "{}", compact({"padding": "é" * rng.randrange(60)})]
        )
        position = {
            "topic_partition": rng.choice([0, 0, 0, 0, 7]),
            "topic_offset": 3 * offset,
        }
        topic_records.append(position | {"appended_at": timestamp, "msg_value": value})
    data_dir = str(tmp_path)
    limits = FlushLimits(records=9, size_bytes=200, seconds=6)

    with configured(spark, {settings.SLICE_ROWS.key: "20"}):
        for batch_id, batch in enumerate([topic_records[:701], topic_records[701:]]):
            made_up.write_table(
                tmp_path / "cdc_topic.parquet" / f"{batch_id}.parquet",
                "cdc_topic",
                batch,
            )
            ingestion.buffered_sink_loads(spark, data_dir, warehouse.root, limits)
        remove_batch_commit(warehouse.root, 1)
        loads = tuples(
            ingestion.buffered_sink_loads(spark, data_dir, warehouse.root, limits)
        )

    assert_same_rows(
        loads,
        reference_loads([tuple(record.values()) for record in topic_records], limits),
    )
    assert {load[-1] for load in loads} == {"count", "size", "time", "open"}
    assert warehouse.read(bronze.TABLE).count() == sum(
        record["msg_value"] not in (None, "junk") for record in topic_records
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_split_into_loads_reads_and_shuffles_records_at_most_twice(
    spark, medium_tables, warehouse, broadcast_limit
):
    topic_df = tables.topic(spark, medium_tables, "cdc_topic")
    topic_records = read_cdc_records(medium_tables)
    conf = {
        settings.SLICE_ROWS.key: "200",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    limits = FlushLimits(records=5)
    with configured(spark, conf), work_done(spark) as metrics:
        loads = tuples(split_into_loads(topic_df, warehouse.read(OPEN_LOADS), limits))
    assert_same_rows(loads, reference_loads(topic_records, limits))
    assert len(topic_records) <= metrics["rows_read"] < 2.2 * len(topic_records)
    assert metrics["rows_shuffled"] < 2.2 * len(topic_records)


def test_split_into_loads_handles_sparse_duplicate_and_extreme_offsets(
    spark, warehouse
):
    offsets = [
        -(2**63),
        -5,
        -1,
        *range(12),
        *[7] * 9,
        *range(100, 90_000, 997),
        2**63 - 2,
        2**63 - 1,
    ]
    topic_records = [
        (0, offset, NOON + timedelta(seconds=offset % 7), [None, "", "é"][offset % 3])
        for offset in offsets
    ]
    topic_df = spark.createDataFrame(topic_records, UNKEYED_RECORD_SCHEMA)
    limits = FlushLimits(records=3, size_bytes=4, seconds=4)
    with configured(spark, {settings.SLICE_ROWS.key: "4"}):
        loads = tuples(split_into_loads(topic_df, warehouse.read(OPEN_LOADS), limits))
    assert_same_rows(loads, reference_loads(topic_records, limits))


def test_null_offset_sorts_first_and_null_partition_is_excluded(spark, warehouse):
    topic_records = [
        (0, 5, NOON, "a"),
        (0, None, NOON, "bb"),
        (0, -9, NOON, None),
        (None, 1, NOON, "c"),
    ]
    topic_df = spark.createDataFrame(topic_records, UNKEYED_RECORD_SCHEMA)
    empty_state_df = warehouse.read(OPEN_LOADS)
    loads = tuples(split_into_loads(topic_df, empty_state_df, FlushLimits(records=2)))
    assert_same_rows(
        loads, [(0, None, -9, NOON, 2, 2, "count"), (0, 5, 5, NOON, 1, 1, "open")]
    )
    assert split_into_loads(topic_df.limit(0), empty_state_df, FlushLimits()).isEmpty()


def test_replay_restores_only_never_stored_rows_and_is_idempotent(
    spark, tmp_path, warehouse
):
    ids = {"stored": 2**63 - 1, "deleted": -1, "corrected": 0, "captured": -(2**63)}
    rows = {
        device: make_row(row_id, device, 1.0, 2.0, NOON)
        for device, row_id in ids.items()
    }
    changes = [
        make_cdc_envelope("d", rows["deleted"], None, NOON),
        make_cdc_envelope(
            "u", rows["corrected"], rows["corrected"] | {"device_id": "renamed"}, NOON
        ),
        make_cdc_envelope("c", None, rows["captured"], NOON),
    ]
    raw_messages = [
        (
            NOON + timedelta(seconds=n),
            compact({"deviceId": device, "latitude": n, "timestamp": NOON.isoformat()}),
        )
        for n, device in enumerate([*ids, "lost", "lost", "Stored", None])
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        iot_events=[rows["stored"]],
        cdc_topic=made_up.make_topic_records(
            [(NOON, compact(change)) for change in changes]
        ),
        raw_topic=made_up.make_topic_records(raw_messages),
    )
    first_run, second_run = (
        records(ingestion.replay_raw_archive(spark, data_dir, warehouse.root))
        for _ in range(2)
    )
    assert first_run == second_run and warehouse.read(restore.REPAIRED).count() == 3
    assert {(row["device_id"], row["latitude"]) for row in first_run} == {
        ("lost", 4.0),
        ("Stored", 6.0),
    }
    assert len({row["id"] for row in first_run} - {None, *ids.values()}) == 2
