"""Tests for the warehouse output and rerun behaviour of the batch jobs."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from beaconlake.analytics.dashboard import Selection
from beaconlake.jobs import rebuild, replica, serving
from beaconlake.jobs.refresh import refresh_dashboard, read_stored_panels
from beaconlake.layers import bronze, gold, silver
from beaconlake.plans import change_capture, ingestion, inputs, layers
from tests.support import (
    run_sql,
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    tuples,
)


def test_build_does_not_overwrite_unmanaged_directory(spark, small_tables, warehouse):
    unmanaged_file = Path(warehouse.path(silver.TABLE), "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.touch()
    with pytest.raises(FileExistsError):
        layers.gold_build(spark, small_tables, warehouse.root)
    assert unmanaged_file.exists()


def test_rebuild_without_bronze_fails_and_preserves_other_layers(
    spark, small_tables, warehouse
):
    built_warehouse = inputs.build_warehouse(spark, small_tables, warehouse.root)
    with pytest.raises(FileNotFoundError):
        rebuild.run_all(built_warehouse)
    assert_matches_sql(built_warehouse.read(silver.TABLE), "silver_build", small_tables)


def test_strict_mode_raises_after_writing_outputs(spark, odd_tables, warehouse):
    with pytest.raises(rebuild.DataQualityError, match="silver.event_id"):
        layers.warehouse_tests(spark, odd_tables, warehouse.root, strict=True)
    assert_matches_sql(
        warehouse.read(rebuild.TEST_REPORT), "warehouse_tests", odd_tables
    )


def test_all_data_tests_fail_on_invalid_data(spark, odd_tables, warehouse):
    readings_df = inputs.readings(spark, odd_tables).where("event_date = '2026-03-16'")
    null_columns = dict.fromkeys(
        [
            "event_id",
            "device_id",
            "latitude",
            "longitude",
            "event_date",
            "reading_count",
        ],
        F.lit(None),
    )
    warehouse.replace(
        silver.TABLE,
        readings_df.withColumns(
            null_columns | {"data_quality_severity": F.lit("unheard_of")}
        ),
    )
    warehouse.replace(
        gold.TABLE, gold.from_silver(readings_df).withColumns(null_columns)
    )
    assert len(rebuild.run_data_tests(warehouse).failed) == 8


def test_backfill_rerun_adds_no_duplicates(spark, odd_tables, warehouse):
    for _ in range(2):
        result_df = ingestion.snapshot_backfill(spark, odd_tables, warehouse.root)
    assert_matches_sql(result_df, "snapshot_backfill", odd_tables)
    assert result_df.where(
        "source_captured_at IS NULL OR cdc_processed_at IS NULL"
    ).isEmpty()
    assert [(warehouse.read(bronze.TABLE).count(),)] == run_sql(
        odd_tables, "SELECT count(*) FROM iot_events"
    )


def test_cdc_merge_is_idempotent(spark, odd_tables, warehouse):
    change_capture.cdc_merge_into_table(spark, odd_tables, warehouse.root)
    replayed_df = inputs.load_change_log(spark, odd_tables).where(
        "to_date(changed_at) = '2026-03-29'"
    )
    replica.apply_changes(warehouse, replayed_df)
    assert_matches_sql(
        replica.read_current_rows(warehouse), "cdc_merge_into_table", odd_tables
    )


def test_rejects_are_stored_with_raw_payload(spark, odd_tables, warehouse):
    layers.silver_rejects(spark, odd_tables, warehouse.root)
    expected = run_sql(
        odd_tables,
        "SELECT msg_value FROM envelopes ANTI JOIN readings USING (topic_partition, topic_offset)",
    )
    assert_same_rows(
        tuples(warehouse.read(silver.REJECTS).select("msg_value")), expected
    )


def test_refresh_writes_all_panels_and_overwrites_on_rerun(
    spark, odd_tables, warehouse
):
    built_warehouse = inputs.build_warehouse(spark, odd_tables, warehouse.root)
    now = datetime(2026, 3, 30, 18)
    report = refresh_dashboard(built_warehouse, now=now)
    panels = read_stored_panels(built_warehouse)
    for panel, *_ in tuples(report):
        assert_matches_sql(panels[panel], panel, odd_tables)

    report = {
        panel: counts
        for panel, *counts in tuples(
            refresh_dashboard(built_warehouse, Selection([]), now + timedelta(1))
        )
    }
    assert report["kpi_row"] == report["live_count"] == [1, 0]
    assert report["latest_events"] == report["quality_breakdown"] == [0, 0]


def test_failed_refresh_preserves_previous_panels(
    spark, small_tables, warehouse, monkeypatch
):
    built_warehouse = inputs.build_warehouse(spark, small_tables, warehouse.root)
    refresh_dashboard(built_warehouse)
    failing_panel = serving.Panel(
        lambda request: request.days.select(
            F.raise_error("lost").cast("int").alias("n")
        )
    )
    monkeypatch.setitem(serving.PANELS, "latest_events", failing_panel)
    with pytest.raises(Exception, match="lost"):
        refresh_dashboard(built_warehouse, Selection([]))
    assert_matches_sql(
        read_stored_panels(built_warehouse)["kpi_row"], "kpi_row", small_tables
    )


def test_panels_and_exports_are_served_from_stored_tables(
    spark, small_tables, warehouse
):
    built_warehouse = inputs.build_warehouse(spark, small_tables, warehouse.root)
    folders_before = [
        built_warehouse.folders(table) for table in (silver.TABLE, gold.TABLE)
    ]
    for name in ("device_summary", "live_count", "export_gold_csv"):
        assert_matches_sql(
            serving.serve(built_warehouse, name, now=datetime(2026, 3, 30, 18)),
            name,
            small_tables,
        )
    filtered_df = serving.serve(
        built_warehouse, "kpi_row", Selection(start=date(2026, 3, 5))
    )
    assert "PartitionFilters: [isnotnull(event_date" in physical_plan(filtered_df)
    assert [
        built_warehouse.folders(table) for table in (silver.TABLE, gold.TABLE)
    ] == folders_before


def test_selection_prunes_partitions_and_pushes_down_filters(
    spark, small_tables, warehouse
):
    built_warehouse = inputs.build_warehouse(spark, small_tables, warehouse.root)
    for table in (silver.TABLE, gold.TABLE):
        plan = physical_plan(
            Selection(["a", "b"], date(2026, 3, 5), date(2026, 3, 9)).of(
                built_warehouse.read(table)
            )
        )
        assert "PartitionFilters: [isnotnull(event_date" in plan
        assert "PushedFilters: [In(device_id" in plan
