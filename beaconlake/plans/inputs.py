"""Shared plan inputs, derived from the input tables."""

from pyspark.sql import DataFrame, SparkSession

from beaconlake.jobs import rebuild
from beaconlake.layers import changes, fixes, gold, silver
from beaconlake.sources import tables
from beaconlake.sources.topics import FolderTopic
from beaconlake.sources.warehouse import Warehouse


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver readings from the CDC topic."""
    return silver.from_topic(tables.read_change_topic(spark, data_dir))


def load_device_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold daily device metrics from the Silver readings."""
    return gold.from_silver(readings(spark, data_dir))


def build_warehouse(spark: SparkSession, data_dir: str, root: str | None) -> Warehouse:
    """Write Silver, rebuild Gold from it, and return the warehouse."""
    warehouse = Warehouse.at(spark, root)
    warehouse.replace(silver.TABLE, readings(spark, data_dir))
    rebuild.rebuild_gold(warehouse)
    return warehouse


def load_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.from_topic(tables.read_change_topic(spark, data_dir))


def load_position_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixes.from_rows(tables.read_operational_table(spark, data_dir))


def change_stream(data_dir: str) -> FolderTopic:
    return FolderTopic(tables.table_path(data_dir, "cdc_topic"))


def raw_stream(data_dir: str) -> FolderTopic:
    return FolderTopic(tables.table_path(data_dir, "raw_topic"))
