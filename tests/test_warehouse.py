"""Test that I/O scales with batch size, deltas are aggregated and compacted, and every commit is atomic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from beaconlake import schemas
from beaconlake.jobs import compaction, rebuild
from beaconlake.layers import bronze
from beaconlake.plans import catalogue
from beaconlake.sources import tables
from beaconlake.sources.manifest import Manifest
from beaconlake.sources.warehouse import Table
from beaconlake.streaming.delivery import DISTINCT_MESSAGES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    data_files,
    physical_plan,
    records,
    count_parquet_rows,
    tuples,
    work_done,
)

TOTALS = Table(
    "test",
    "totals",
    {"id": "bigint", "n": "bigint"},
    fold=lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
)


def make_unit_count_rows(spark, count):
    return spark.range(count, numPartitions=1).withColumn("n", F.lit(1))


def test_appends_are_auto_compacted_and_remain_idempotent(spark, warehouse):
    warehouse.append(TOTALS, make_unit_count_rows(spark, 600_000), "base")
    [base_folder] = warehouse.folders(TOTALS)
    snapshot_df = warehouse.read(TOTALS)
    for batch_id in [*range(9), 0, 8]:
        warehouse.append(TOTALS, make_unit_count_rows(spark, 2), f"batch-{batch_id}")

    assert len(warehouse.folders(TOTALS)) == 3 and base_folder in warehouse.folders(
        TOTALS
    )
    assert dict(tuples(warehouse.read(TOTALS).where("id < 3"))) == {0: 10, 1: 10, 2: 1}
    assert dict(tuples(snapshot_df.where("id < 2"))) == {0: 1, 1: 1}
    assert len(warehouse.retired_folders(TOTALS)) == 10

    with pytest.raises(ValueError, match="settle"):
        warehouse.register(TOTALS)
    warehouse.settle(TOTALS)
    assert "Exchange" not in physical_plan(warehouse.read(TOTALS))
    assert dict(tuples(spark.table(warehouse.register(TOTALS)).where("id < 3"))) == {
        0: 10,
        1: 10,
        2: 1,
    }

    warehouse.replace(TOTALS, make_unit_count_rows(spark, 1))
    warehouse.append(TOTALS, make_unit_count_rows(spark, 2), "batch-0")
    assert dict(tuples(warehouse.read(TOTALS))) == {0: 2, 1: 1}


def test_concurrent_write_conflict_is_detected(spark, warehouse):
    stale_manifest = Manifest.current(spark, warehouse.path(TOTALS))
    warehouse.append(TOTALS, make_unit_count_rows(spark, 2))
    with pytest.raises(FileExistsError):
        stale_manifest.publish([])
    assert warehouse.read(TOTALS).count() == 2


@pytest.mark.parametrize(
    "name", ["stream_cdc_replica", "stream_gold_refresh", "stream_last_position"]
)
def test_small_batch_does_not_read_or_rewrite_existing_data(
    spark, medium_tables, tmp_path, warehouse, name
):
    cdc_table = pq.read_table(tables.table_path(medium_tables, "cdc_topic"))
    folder = tmp_path / "cdc_topic.parquet"
    folder.mkdir()
    pq.write_table(cdc_table[:-100], folder / "0.parquet")
    catalogue.discover_plans()[name](spark, str(tmp_path), warehouse.root)
    existing_files = {file: file.read_bytes() for file in data_files(warehouse.root)}

    # Corrupt the existing files so that the next batch fails if it reads any of them.
    for file in existing_files:
        file.write_bytes(b"unreadable")
    pq.write_table(cdc_table[-100:], folder / "1.parquet")
    catalogue.discover_plans()[name](spark, str(tmp_path), warehouse.root)
    assert (
        0 < count_parquet_rows(data_files(warehouse.root) - set(existing_files)) <= 100
    )


def test_deduplication_lists_only_partitions_affected_by_batch(
    spark, small_tables, warehouse
):
    catalogue.discover_plans()["stream_dedup_messages"](
        spark, small_tables, warehouse.root
    )
    stored_df = warehouse.read(DISTINCT_MESSAGES)
    period = stored_df.first().period
    input_files = warehouse.read_touched(
        DISTINCT_MESSAGES, stored_df.where(F.col("period") == period)
    ).inputFiles()
    assert {Path(file).parent.name for file in input_files} == {f"period={period}"}
    assert len(input_files) < len(stored_df.inputFiles())


@pytest.fixture
def scattered(spark, odd_tables, warehouse):
    """Return a warehouse with a fragmented Bronze table: two multi-file loads and a third in its own date partition."""
    topic_df = tables.read_change_topic(spark, odd_tables)
    is_isolated_date = F.to_date("appended_at") == date(2026, 3, 16)
    for half in (0, 1):
        rebuild.load_bronze(
            warehouse,
            topic_df.where(~is_isolated_date & (F.col("topic_offset") % 2 == half)),
            f"half-{half}",
        )
    rebuild.load_bronze(
        warehouse, topic_df.where(is_isolated_date).coalesce(1), "alone"
    )
    return warehouse


def test_compaction_preserves_records_and_skips_compacted_partitions(
    spark, odd_tables, scattered
):
    rows_before = tuples(bronze.to_json_view(scattered.read(bronze.TABLE)))
    report = compaction.compact_bronze(scattered, target_bytes=40_000)
    assert_matches_sql(report, "compact_bronze", odd_tables)
    daily_stats = records(report)
    assert all(
        1
        <= day["files_after"]
        <= min(day["files_before"], -(-day["bytes_before"] // 40_000))
        for day in daily_stats
    )
    assert any(1 < day["files_after"] < day["files_before"] for day in daily_stats)
    assert (
        len(list(Path(scattered.path(bronze.TABLE)).glob("*/append_date=2026-03-16")))
        == 1
    )

    first_half = tables.read_change_topic(spark, odd_tables).where(
        "topic_offset % 2 = 0"
    )
    rebuild.load_bronze(scattered, first_half, "half-0")
    assert_same_rows(
        tuples(bronze.to_json_view(scattered.read(bronze.TABLE))), rows_before
    )
    assert_same_rows(
        tuples(bronze.to_json_view(spark.table(scattered.register(bronze.TABLE)))),
        rows_before,
    )


def test_compaction_is_not_committed_when_records_are_lost(scattered, monkeypatch):
    folders = scattered.folders(bronze.TABLE)
    monkeypatch.setattr(
        compaction, "_in_files", lambda df, _: df.where("topic_offset % 50 > 0")
    )
    with pytest.raises(rebuild.DataQualityError, match="differ"):
        compaction.compact_bronze(scattered)
    assert scattered.folders(bronze.TABLE) == folders


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.withColumn("msg_key", F.lit("other")),
        lambda df: df.withColumn("record_content", F.parse_json(F.lit("{}"))),
        lambda df: df.union(df),
        lambda df: df.limit(0),
    ],
    ids=["key", "content", "doubled", "emptied"],
)
def test_compaction_is_not_committed_when_records_are_altered(
    scattered, monkeypatch, damage
):
    folders = scattered.folders(bronze.TABLE)
    monkeypatch.setattr(compaction, "_in_files", lambda df, _: damage(df))
    with pytest.raises(rebuild.DataQualityError, match="differ"):
        compaction.compact_bronze(scattered)
    assert scattered.folders(bronze.TABLE) == folders


def test_compaction_reads_each_file_once(spark, odd_tables, scattered):
    row_count = scattered.read(bronze.TABLE).count()
    with work_done(spark) as compaction_metrics:
        assert_matches_sql(
            compaction.compact_bronze(scattered), "compact_bronze", odd_tables
        )
    with work_done(spark) as rerun_metrics:
        assert_matches_sql(
            compaction.compact_bronze(scattered), "compact_bronze", odd_tables
        )
    assert row_count < compaction_metrics["rows_read"] < 2.2 * row_count
    assert rerun_metrics["rows_read"] == row_count


def test_valid_compaction_succeeds_despite_mismatched_observed_metrics(
    odd_tables, scattered, monkeypatch
):
    observed_metrics = iter([{"records": 2}, {"records": 1}])
    monkeypatch.setattr(Observation, "get", property(lambda _: next(observed_metrics)))
    monkeypatch.setattr(compaction, "_in_files", lambda df, _: df.coalesce(1))
    assert_matches_sql(
        compaction.compact_bronze(scattered), "compact_bronze", odd_tables
    )


def test_compaction_succeeds_with_auto_broadcast_disabled(spark, odd_tables, scattered):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            compaction.compact_bronze(scattered), "compact_bronze", odd_tables
        )


def test_compaction_preserves_duplicates_nulls_and_undated_records(spark, warehouse):
    # These records are synthetic test data.
    noon = datetime(2026, 3, 1, 12)
    topic_records = [
        (0, 1, noon, "k", '{"after":{"device_id":"a"}}'),
        (None, None, noon, None, "{}"),
        (0, 2, None, "", "{}"),
    ]
    for load_id in ("first", "copy"):
        rebuild.load_bronze(
            warehouse,
            spark.createDataFrame(topic_records, schemas.to_ddl(schemas.TOPIC_RECORD)),
            load_id,
        )
    rows_before = tuples(bronze.to_json_view(warehouse.read(bronze.TABLE)))
    partition_files = [
        file
        for file in data_files(warehouse.root)
        if file.parent.name == "append_date=2026-03-01"
    ]
    partition_files[0].with_name("_note").write_text("not data")

    report = tuples(compaction.compact_bronze(warehouse))
    assert report == [
        (
            noon.date(),
            4,
            0,
            1,
            len(partition_files),
            sum(file.stat().st_size for file in partition_files),
            1,
        )
    ]
    assert_same_rows(
        tuples(bronze.to_json_view(warehouse.read(bronze.TABLE))), rows_before
    )
