"""CDC plans for the operational table: current state, point-in-time state, history and audits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import clock
from beaconlake.jobs import replica
from beaconlake.layers import changes
from beaconlake.plans import inputs
from beaconlake.sources import tables
from beaconlake.sources.warehouse import Warehouse

COPIED_AT = datetime(2026, 3, 29)
DEFAULT_AS_OF = datetime(2026, 3, 16)


def cdc_merge_into_table(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    copied_at: datetime = COPIED_AT,
) -> DataFrame:
    """Seed the replica from the table snapshot and merge in the changes made since ``copied_at``."""
    warehouse = Warehouse.at(spark, root)
    replica.seed(warehouse, tables.read_operational_table(spark, data_dir))
    new_changes_df = inputs.load_change_log(spark, data_dir).where(
        F.col("changed_at") >= clock.at(copied_at)
    )
    replica.apply_changes(warehouse, new_changes_df)
    return replica.read_current_rows(warehouse).drop("changed_at")


def cdc_state_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Reconstruct the table as of ``moment`` from the change log alone."""
    return changes.get_state_as_of(inputs.load_change_log(spark, data_dir), moment)


def cdc_row_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write every version of every row with its validity period (SCD Type 2)."""
    return Warehouse.at(spark, root).replace(
        changes.HISTORY, changes.build_history(inputs.load_change_log(spark, data_dir))
    )


def cdc_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that each update changed, and whether it moves a reading to another Gold row."""
    return changes.audit_updates(tables.read_change_topic(spark, data_dir))


def cdc_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the change events that the topic delivered more than once."""
    return changes.find_redeliveries(inputs.load_change_log(spark, data_dir))


def source_reconciliation(
    spark: SparkSession, data_dir: str, copied_at: datetime = COPIED_AT
) -> DataFrame:
    """Return the rows that differ between the table snapshot and the state rebuilt from the change log."""
    return changes.reconcile(
        tables.read_operational_table(spark, data_dir),
        inputs.load_change_log(spark, data_dir),
        copied_at,
    )
