"""Export warehouse data to CSV and import saved exports."""

from pyspark.sql import DataFrame, SparkSession

from beaconlake.analytics.dashboard import SELECT_ALL, Selection
from beaconlake.jobs import exports, imports
from beaconlake.plans import inputs
from beaconlake.sources import tables
from beaconlake.sources.warehouse import Warehouse


def export_gold_csv(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Export Gold as CSV, ordered by device and date, and read it back."""
    return exports.export_gold(
        Warehouse.at(spark, root), inputs.load_device_days(spark, data_dir), selection
    )


def export_events_csv(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Export the readings as CSV in the event explorer's layout, and read them back."""
    return exports.export_events(
        Warehouse.at(spark, root), inputs.readings(spark, data_dir), selection
    )


def export_device_summary_csv(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Export the device summary as CSV with a row index, ordered by descending reading count, and read it back."""
    return exports.export_device_summary(
        Warehouse.at(spark, root), inputs.load_device_days(spark, data_dir), selection
    )


def import_event_exports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import saved event explorer exports, mapping their status labels back to severities."""
    return imports.import_events(
        Warehouse.at(spark, root), tables.export_files(spark, data_dir)
    )


def import_summary_exports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import saved device summary exports."""
    return imports.import_summaries(
        Warehouse.at(spark, root), tables.export_files(spark, data_dir)
    )


def import_gold_exports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Restore Gold history from overlapping exports, keeping the latest record for each device and day."""
    return imports.import_gold_history(
        Warehouse.at(spark, root), tables.export_files(spark, data_dir)
    )
