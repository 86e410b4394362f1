"""Dashboard plans: individual panels, a full refresh, and panels computed in bulk for all viewer selections."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from beaconlake.analytics import dashboard, selections
from beaconlake.analytics.dashboard import SELECT_ALL, Selection
from beaconlake.jobs.refresh import refresh_dashboard
from beaconlake.layers import gold, silver
from beaconlake.plans import inputs
from beaconlake.sources import tables
from beaconlake.sources.scratch import materialize
from beaconlake.sources.warehouse import Warehouse

NOW = datetime(2026, 3, 30, 18)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    selection: Selection = SELECT_ALL,
    now: datetime = NOW,
) -> DataFrame:
    """Write all eleven panels from a single snapshot of Silver and Gold, and return a summary of each."""
    return refresh_dashboard(
        inputs.build_warehouse(spark, data_dir, root), selection, now
    )


def device_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every device with its position in the filter list."""
    return dashboard.get_device_options(inputs.readings(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest dates available in the date filter."""
    return dashboard.get_date_bounds(inputs.readings(spark, data_dir))


def kpi_row(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the KPIs: device count, reading count, mean lag and on-time rate."""
    return dashboard.kpi_row(inputs.load_device_days(spark, data_dir), selection)


def live_count(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    now: datetime = NOW,
) -> DataFrame:
    """Count the readings ingested since five minutes before ``now``, as a data freshness indicator."""
    return dashboard.live_count(inputs.readings(spark, data_dir), now, selection)


def reading_trend(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the reading count per day."""
    return dashboard.reading_trend(inputs.load_device_days(spark, data_dir), selection)


def top_devices(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the top ten devices by reading count."""
    return dashboard.top_devices(inputs.load_device_days(spark, data_dir), selection)


def device_positions(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each device's mean position and reading count for the bubble map."""
    return dashboard.device_positions(
        inputs.load_device_days(spark, data_dir), selection
    )


def device_summary(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each device's reading count, mean lag, on-time rate and last-seen time."""
    return dashboard.device_summary(inputs.load_device_days(spark, data_dir), selection)


def quality_breakdown(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the counts and proportions of on-time, delayed and invalid readings."""
    return dashboard.quality_breakdown(
        inputs.load_device_days(spark, data_dir), selection
    )


def worst_offenders(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the top ten devices by number of delayed readings."""
    return dashboard.worst_offenders(
        inputs.load_device_days(spark, data_dir), selection
    )


def latest_events(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the latest 300 readings with status labels."""
    return dashboard.latest_events(inputs.readings(spark, data_dir), selection)


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs and live reading count for each viewer selection."""
    unused_columns = (
        "event_id",
        "cdc_operation",
        "source_captured_at",
        "cdc_processed_at",
        "appended_at",
    )
    readings_df = materialize(
        inputs.readings(spark, data_dir).drop(*unused_columns), "readings"
    )
    return selections.compute_kpis(
        readings_df,
        gold.from_silver(readings_df),
        tables.read_selections(spark, data_dir),
    )


def selection_top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten devices by reading count for each viewer selection."""
    return selections.get_top_devices(
        inputs.load_device_days(spark, data_dir),
        tables.read_selections(spark, data_dir),
    )


def selection_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 300 readings for each viewer selection."""
    return selections.latest_events(
        inputs.readings(spark, data_dir), tables.read_selections(spark, data_dir)
    )


def serve_stored_panels(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Serve five panels per viewer selection from stored Gold, building it only if neither Gold nor Silver exists."""
    warehouse = Warehouse.at(spark, root)
    if not warehouse.exists(gold.TABLE) and not warehouse.exists(silver.TABLE):
        warehouse = inputs.build_warehouse(spark, data_dir, root)
    device_days_df = gold.select_public_columns(warehouse.read_existing(gold.TABLE))
    return selections.build_gold_panels(
        device_days_df, tables.read_selections(spark, data_dir)
    )
