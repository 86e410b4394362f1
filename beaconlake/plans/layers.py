"""Build, update and test the Silver and Gold layers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import clock, quality
from beaconlake.jobs import rebuild
from beaconlake.layers import changes, envelopes, gold, silver
from beaconlake.plans import inputs
from beaconlake.sources import tables
from beaconlake.sources.warehouse import Warehouse

BATCH_START = datetime(2026, 3, 28)


def silver_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild Silver from Bronze and return the complete, typed readings with their lag and severity."""
    warehouse = Warehouse.at(spark, root)
    rebuild.load_bronze(warehouse, tables.read_change_topic(spark, data_dir))
    return rebuild.rebuild_silver(warehouse).select(*silver.COLUMNS)


def gold_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild Gold from Silver: counts, position ranges, lag and on-time rate per device and day."""
    return gold.select_public_columns(
        inputs.build_warehouse(spark, data_dir, root).read(gold.TABLE)
    )


def warehouse_tests(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Run all declared data tests on the Silver and Gold tables. If ``strict``, raise afterwards on any failure."""
    test_results = rebuild.run_data_tests(inputs.build_warehouse(spark, data_dir, root))
    if strict:
        test_results.raise_if_failed()
    return test_results.report


def warehouse_run(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Load Bronze, rebuild and test Silver and Gold, and report on each layer. If ``strict``, raise on test failure."""
    warehouse = Warehouse.at(spark, root)
    test_results = rebuild.run_all(warehouse, tables.read_change_topic(spark, data_dir))
    if strict:
        test_results.raise_if_failed()
    return rebuild.build_layer_report(warehouse)


def flatten_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each CDC envelope that contains a row into typed columns, without validation."""
    return silver.flatten(
        envelopes.from_topic(tables.read_change_topic(spark, data_dir))
    )


def silver_rejects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine the CDC records excluded from Silver, each with its rejection reason."""
    rejects_df = Warehouse.at(spark, root).replace(
        silver.REJECTS,
        silver.get_rejected_records(tables.read_change_topic(spark, data_dir)),
    )
    return rejects_df.select("topic_partition", "topic_offset", "reason", "event_id")


def severity_with_invalid_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per device and day, keeping readings without coordinates and counting them as invalid."""
    envelopes_df = envelopes.from_topic(tables.read_change_topic(spark, data_dir))
    device_days_df = gold.from_silver(
        silver.readings(envelopes_df, keep_invalid_locations=True)
    )
    return device_days_df.select(
        *gold.KEYS,
        "reading_count",
        *(f"{severity}_readings" for severity in quality.SEVERITIES),
        "on_time_pct",
    )


def gold_from_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from the current rows, deduplicating updates and redeliveries and excluding deleted rows."""
    current_df = changes.get_current_rows(inputs.load_change_log(spark, data_dir))
    return gold.select_public_columns(gold.from_silver(silver.readings(current_df)))


def gold_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    batch_start: datetime = BATCH_START,
) -> DataFrame:
    """Load the readings that arrived before ``batch_start``, merge in the rest, and flag the changed device-days."""
    warehouse = Warehouse.at(spark, root)
    records_df = tables.read_change_topic(spark, data_dir)
    is_before_batch = F.col("appended_at") < clock.at(batch_start)
    rebuild.append_batch(
        warehouse, silver.from_topic(records_df.where(is_before_batch)), "earlier"
    )
    batch_df = rebuild.append_batch(
        warehouse, silver.from_topic(records_df.where(~is_before_batch)), "batch"
    )
    return gold.with_merge_action(warehouse.read(gold.TABLE), batch_df)
