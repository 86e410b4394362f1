"""Test that streaming output matches a full rebuild regardless of arrival order, restarts and retries."""

import random
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from beaconlake.layers import bronze, messages
from beaconlake.plans import catalogue, inputs
from beaconlake.sources.files import StorePath
from beaconlake.sources.topics import DRAIN, TriggerConfig, FolderTopic
from beaconlake.streaming import hops, monitors
from tests import made_up
from tests.support import (
    run_sql,
    assert_matches_sql,
    assert_same_rows,
    caches_at_publishing,
    records,
    tuples,
)

PLANS = catalogue.discover_plans()
HOPS = [
    "forward_messages",
    "land_messages",
    "ingestion_run",
    "archive_raw_topic",
    "bronze_ingest",
    "messages_to_gold",
]
STREAMS = HOPS + [name for name in PLANS if name.startswith("stream_")]


class IncrementalFeed:
    """Test source that writes the edge-case fleet's records to input folders in two random halves."""

    def __init__(self, folder: Path):
        self.data_dir = str(folder)
        self._tables = made_up.make_edge_case_fleet()
        for rows in self._tables.values():
            random.Random(0).shuffle(rows)

    def deliver(self, half: int) -> None:
        """Write half of each table to a hidden file, then rename it so a running stream never reads a partial file."""
        for table, rows in self._tables.items():
            staging_path = Path(self.data_dir, f"{table}.parquet", "_incoming")
            made_up.write_table(staging_path, table, rows[half::2])
            staging_path.rename(staging_path.with_name(f"{half}.parquet"))


@pytest.fixture
def feed(tmp_path) -> IncrementalFeed:
    return IncrementalFeed(tmp_path / "inputs")


@pytest.mark.parametrize("publishes", [False, True])
@pytest.mark.parametrize("tables_done", range(2))
def test_stream_recovers_from_failure_between_batch_steps(
    spark, feed, warehouse, monkeypatch, tables_done, publishes
):
    plan = PLANS["stream_live_activity"]
    feed.deliver(0)
    plan(spark, feed.data_dir, warehouse.root)
    feed.deliver(1)

    original_move = StorePath.move_to
    completed_moves = []

    def failing_move(source: StorePath, target: StorePath) -> None:
        should_fail = len(completed_moves) == tables_done
        if publishes or not should_fail:
            completed_moves.append(original_move(source, target))
        if should_fail:
            raise OSError("the store is unreachable")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="unreachable"
    ):
        patched.setattr(StorePath, "move_to", failing_move)
        plan(spark, feed.data_dir, warehouse.root)
    assert_matches_sql(
        plan(spark, feed.data_dir, warehouse.root),
        "stream_live_activity",
        feed.data_dir,
    )


def test_short_partition_period_gives_same_result_but_cannot_be_changed(
    feed, warehouse
):
    short_period_warehouse = replace(warehouse, period_seconds=7_000)
    for half in (0, 1):
        feed.deliver(half)
        monitors.count_activity(
            inputs.change_stream(feed.data_dir), short_period_warehouse, DRAIN
        ).awaitTermination()
    assert_matches_sql(
        monitors.compute_live_activity(short_period_warehouse),
        "stream_live_activity",
        feed.data_dir,
    )
    since = datetime(2026, 3, 22, 0, 1)
    expected = [
        window
        for window in tuples(monitors.compute_live_activity(short_period_warehouse))
        if window[0] >= since
    ]
    assert_same_rows(
        tuples(monitors.compute_live_activity(short_period_warehouse, since)), expected
    )
    with pytest.raises(ValueError, match="periods of 7000 seconds"):
        monitors.count_activity(inputs.change_stream(feed.data_dir), warehouse, DRAIN)


def test_landing_assigns_unique_ids_and_quarantines_invalid_messages(
    odd_tables, warehouse
):
    hops.land(inputs.raw_stream(odd_tables), warehouse, DRAIN).awaitTermination()
    landed_rows = records(warehouse.read(messages.LANDED))
    assert len({row["id"] for row in landed_rows} - {None}) == len(landed_rows)
    assert all(row["ingested_at"] for row in landed_rows)
    assert {
        row["msg_value"] for row in records(warehouse.read(messages.QUARANTINE))
    } == {None, *made_up.MALFORMED_PAYLOADS}


def test_bronze_quarantines_malformed_records_but_not_tombstones(odd_tables, warehouse):
    hops.ingest_bronze(
        inputs.change_stream(odd_tables), warehouse, DRAIN
    ).awaitTermination()
    assert {
        row["msg_value"] for row in records(warehouse.read(bronze.QUARANTINE))
    } == set(made_up.MALFORMED_PAYLOADS)


def test_bronze_reads_each_batch_once_without_caching(spark, odd_tables, warehouse):
    with caches_at_publishing(spark) as cache_counts:
        query = hops.ingest_bronze(inputs.change_stream(odd_tables), warehouse, DRAIN)
        query.awaitTermination()
    assert cache_counts == [0, 0]
    [(input_count,)] = run_sql(odd_tables, "SELECT count(*) FROM cdc_topic")
    assert (
        sum(progress.numInputRows for progress in query.recentProgress) == input_count
    )


# The malformed values are synthetic test data.
@pytest.mark.parametrize(
    "good, bad",
    [([], []), (["{}"], []), ([], ["{"]), (["{}", "{}", '{"a":1e999}'], ["", ""])],
)
def test_bronze_routes_records_by_message_value_only(
    spark, tmp_path, warehouse, good, bad
):
    topic_records = [
        {"topic_partition": 1, "msg_key": "k", "msg_value": value}
        for value in [*good, None, *bad]
    ]
    bronze_df = PLANS["bronze_ingest"](
        spark, made_up.write_tables(tmp_path, cdc_topic=topic_records), warehouse.root
    )
    assert sorted(row["record_content"] for row in records(bronze_df)) == sorted(good)
    null_metadata = {"topic_offset": None, "appended_at": None}
    assert records(warehouse.read(bronze.QUARANTINE)) == [
        row | null_metadata for row in topic_records if row["msg_value"] in bad
    ]


@pytest.mark.parametrize("moves_done", range(4))
def test_bronze_and_quarantine_recover_from_any_failed_move(
    spark, odd_tables, warehouse, monkeypatch, moves_done
):
    original_move = StorePath.move_to
    completed_moves = []

    def failing_move(source: StorePath, target: StorePath) -> None:
        if len(completed_moves) == moves_done:
            raise OSError("the store is unreachable")
        completed_moves.append(original_move(source, target))

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="unreachable"
    ):
        patched.setattr(StorePath, "move_to", failing_move)
        PLANS["bronze_ingest"](spark, odd_tables, warehouse.root)
    bronze_df = PLANS["bronze_ingest"](spark, odd_tables, warehouse.root)
    assert_matches_sql(bronze_df, "bronze_ingest", odd_tables)
    [(non_null_count,)] = run_sql(odd_tables, "SELECT count(msg_value) FROM cdc_topic")
    stored_count, quarantined_count = (
        spark.table(warehouse.register(table)).count()
        for table in (bronze.TABLE, bronze.QUARANTINE)
    )
    assert stored_count == bronze_df.count() == non_null_count - quarantined_count


def test_archive_can_be_replayed_as_topic(odd_tables, warehouse):
    hops.archive(inputs.raw_stream(odd_tables), warehouse, DRAIN).awaitTermination()
    partitions = {
        f"archive_date={day}"
        for (day,) in tuples(hops.read_archive(warehouse).select("archive_date"))
    }
    assert {
        folder.name
        for folder in Path(hops.archive_folder(warehouse)).glob("archive_date=*")
    } == partitions

    hops.land(
        FolderTopic(hops.archive_folder(warehouse)), warehouse, DRAIN
    ).awaitTermination()
    assert_matches_sql(warehouse.read(messages.LANDED), "land_messages", odd_tables)


def test_folder_topic_batch_size_approximates_max_records(feed, warehouse):
    for half in (0, 1):
        feed.deliver(half)
    query = hops.archive(
        inputs.raw_stream(feed.data_dir),
        warehouse,
        TriggerConfig(max_records=100, drain=True),
    )
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 2


def test_single_file_is_replayed_in_multiple_batches(spark, odd_tables, warehouse):
    query = hops.refresh_gold(
        inputs.change_stream(odd_tables).in_batches(spark, 3), warehouse, DRAIN
    )
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
