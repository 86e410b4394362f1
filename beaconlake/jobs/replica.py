"""Maintain a replica of the operational table by merging in CDC changes.

Each row stores the position of its latest change, and deleted rows are kept as soft deletes. Merges are
therefore idempotent and order-independent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake import schemas
from beaconlake.layers import changes, envelopes
from beaconlake.sources.warehouse import Table, Warehouse


def _keep_latest_change(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("id").agg(
        changes.last_change(), F.max("was_copied").alias("was_copied")
    )
    return latest.select("id", "change.*", "was_copied")


TABLE = Table(
    "operational",
    "iot_events_replica",
    changes.COLUMNS | {"was_copied": "boolean"},
    fold=_keep_latest_change,
)


def seed(warehouse: Warehouse, source: DataFrame) -> None:
    """Initialize the replica from a snapshot. Seeded rows have null positions, so any change supersedes them."""
    null_order_columns = {name: F.lit(None) for name in changes.ORDER_COLUMNS}
    snapshot_columns = {
        "cdc_operation": F.lit(envelopes.SNAPSHOT),
        "was_copied": F.lit(True),
    }
    warehouse.replace(TABLE, source.withColumns(null_order_columns | snapshot_columns))


def apply_changes(
    warehouse: Warehouse, new_changes: DataFrame, load: str | None = None
) -> None:
    """Upsert changes, writing one row per changed id. Passing ``load`` only avoids storing the same batch twice."""
    warehouse.append(
        TABLE,
        _keep_latest_change(new_changes.withColumn("was_copied", F.lit(False))),
        load,
    )


def read_current_rows(warehouse: Warehouse) -> DataFrame:
    """Return the non-deleted rows with their last change time and their merge action relative to the seed snapshot."""
    action = F.when(F.col("changed_at").isNull(), "unchanged").when(
        F.col("was_copied"), "updated"
    )
    active_rows = warehouse.read(TABLE).where(~changes.is_delete())
    return active_rows.select(
        *schemas.OPERATIONAL_ROW,
        "changed_at",
        action.otherwise("inserted").alias("merge_action")
    )
