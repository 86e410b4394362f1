"""CSV exports under ``<root>/exports``. Each is written to a new folder, replaces the previous one and is read back."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.analytics import dashboard
from beaconlake.analytics.dashboard import SELECT_ALL, Selection
from beaconlake.layers import gold
from beaconlake.operators.timeline import with_row_number
from beaconlake.sources import csv_files
from beaconlake.sources.csv_files import ROW_INDEX, Layout
from beaconlake.sources.scratch import materialize
from beaconlake.sources.warehouse import Table, Warehouse

LAYER = "exports"

EVENTS_LAYOUT = Layout(
    {
        "device_id": "string",
        "event_timestamp": "timestamp_ntz",
        "latitude": "double",
        "longitude": "double",
        "ingestion_lag_seconds": "bigint",
        "status": "string",
        "cdc_operation": "string",
    }
)

SUMMARY_LAYOUT = Layout(
    {
        ROW_INDEX: "bigint",
        "device_id": "string",
        "readings": "bigint",
        "avg_lag_s": "double",
        "on_time_pct": "double",
        "last_seen": "timestamp_ntz",
    }
)

GOLD_LAYOUT = Layout(
    gold.COLUMNS, time_separator=" ", required=(*gold.KEYS, "reading_count")
)


def get_latest_export_folder(warehouse: Warehouse, name: str) -> str | None:
    """Return the folder of the latest ``gold``, ``events`` or ``device_summary`` export, if any."""
    return next(iter(warehouse.folders(Table(LAYER, name, {}))), None)


def _export(
    warehouse: Warehouse, name: str, df: DataFrame, layout: Layout
) -> DataFrame:
    with warehouse.replacing(Table(LAYER, name, layout.columns)) as folder:
        csv_files.write(df, layout, folder)
    return csv_files.read(warehouse.spark, layout, folder)


def export_gold(
    warehouse: Warehouse, days: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Export Gold, sorted by device and date."""
    return _export(
        warehouse,
        "gold",
        gold.select_public_columns(selection.of(days)).orderBy(*gold.KEYS),
        GOLD_LAYOUT,
    )


def export_events(
    warehouse: Warehouse, readings: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Export Silver readings in the event explorer's layout, unsorted to avoid a shuffle."""
    return _export(
        warehouse,
        "events",
        selection.of(readings).select(*dashboard.event_columns()),
        EVENTS_LAYOUT,
    )


def export_device_summary(
    warehouse: Warehouse, days: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Export the dashboard's device summary, sorted by descending reading count, with a zero-based row index."""
    summary_df = materialize(
        dashboard.compute_device_metrics(selection.of(days)), "summary"
    )
    indexed_df = with_row_number(
        summary_df.withColumn("idleness", -F.col("readings")),
        ["idleness", "device_id"],
        ROW_INDEX,
        0,
    )
    return _export(
        warehouse, "device_summary", indexed_df.orderBy(ROW_INDEX), SUMMARY_LAYOUT
    )
