"""Derive the state and history of each operational row from the CDC log.

A row's changes are ordered by source database timestamp, then by topic position. Arrival order is ignored,
so a late redelivery can't overwrite a newer change. The change for each row is selected with an aggregate, so
partial aggregation reduces hot keys before the shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake import schemas
from beaconlake.functions import clock, json_values
from beaconlake.layers import bronze, envelopes
from beaconlake.operators import measures
from beaconlake.operators.fence import optimizer_barrier
from beaconlake.operators.timeline import Timeline
from beaconlake.sources.scratch import materialize
from beaconlake.sources.warehouse import Table

ORDER_COLUMNS = ("changed_at", *schemas.TOPIC_POSITION)

COLUMNS = {
    **schemas.OPERATIONAL_ROW,
    "changed_at": "timestamp_ntz",
    "cdc_operation": "string",
    **schemas.TOPIC_POSITION,
}

HISTORY = Table(
    "clean",
    "row_history",
    {
        "id": "bigint",
        "version_number": "int",
        **schemas.ROW_VALUES,
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
)

# Records that match on these columns are duplicate deliveries of the same change.
DEDUP_KEYS = ("id", "cdc_operation", "changed_at")


def is_delete() -> Column:
    return F.col("cdc_operation") == envelopes.DELETE


def from_topic(records: DataFrame) -> DataFrame:
    """Return the changes that have a row id, operation and change time, with their capture and delivery times."""
    is_upsert = F.col("cdc_operation").isin(
        envelopes.SNAPSHOT, envelopes.INSERT, envelopes.UPDATE
    )
    row_id = F.when(is_upsert, F.col("event_id")).when(is_delete(), F.col("before_id"))
    return (
        envelopes.from_topic(records)
        .withColumns({"id": row_id, "changed_at": F.col("source_captured_at")})
        .dropna(subset=["id", "changed_at"])
        .select(*COLUMNS, "cdc_processed_at", "appended_at")
    )


def last_change() -> Column:
    """Return an aggregate that selects an id's latest change as a ``change`` struct of the non-id columns."""
    value_columns = [name for name in COLUMNS if name not in ("id", *ORDER_COLUMNS)]
    return F.max(F.struct(*ORDER_COLUMNS, *value_columns)).alias("change")


def get_current_rows(changes: DataFrame) -> DataFrame:
    """Return the current table state: the latest change for each id, unless it is a delete."""
    latest = changes.groupBy("id").agg(last_change()).select("id", "change.*")
    return latest.where(~is_delete()).select(
        *schemas.OPERATIONAL_ROW, "changed_at", "cdc_operation"
    )


def get_state_as_of(changes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the table state at ``as_of``, including changes made by then but delivered later."""
    return get_current_rows(changes.where(F.col("changed_at") <= clock.at(as_of)))


def build_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid until the row's next change. Redeliveries are deduplicated."""
    first_delivery = F.min(
        F.struct(*schemas.TOPIC_POSITION, *schemas.ROW_VALUES)
    ).alias("first")
    deduplicated = (
        changes.groupBy(*DEDUP_KEYS).agg(first_delivery).select(*DEDUP_KEYS, "first.*")
    )
    versions = (
        Timeline.of(materialize(deduplicated, "changes"), ["id"], ORDER_COLUMNS)
        .with_preceding(earlier_versions=measures.count(~is_delete()))
        .with_following(valid_to=measures.least(F.col("changed_at")))
        .rows.where(~is_delete())
    )
    version_columns = {
        "version_number": (F.coalesce("earlier_versions", F.lit(0)) + 1).cast("int"),
        "valid_from": F.col("changed_at"),
        "is_current": F.col("valid_to").isNull(),
    }
    return versions.withColumns(version_columns).select(*HISTORY.columns)


def find_redeliveries(changes: DataFrame) -> DataFrame:
    """Return the changes that were delivered more than once and are therefore overcounted in Silver and Gold."""
    first_position = F.min(F.struct(*schemas.TOPIC_POSITION))
    deliveries = changes.groupBy(*DEDUP_KEYS).agg(
        F.count("*").alias("deliveries"),
        F.min("appended_at").alias("first_appended_at"),
        F.max("appended_at").alias("last_appended_at"),
        first_position["topic_partition"].alias("first_partition"),
        first_position["topic_offset"].alias("first_offset"),
    )
    return deliveries.where(F.col("deliveries") > 1).withColumnRenamed(
        "changed_at", "source_captured_at"
    )


def _differing_columns(left: Column, right: Column) -> Column:
    names = (
        F.when(~left[name].eqNullSafe(right[name]), name) for name in schemas.ROW_VALUES
    )
    return F.array_compact(F.array(*names))


def audit_updates(records: DataFrame) -> DataFrame:
    """Report the columns each update changed and whether it moves the reading to another device-day."""
    updates = envelopes.from_topic(records).where(
        (F.col("cdc_operation") == envelopes.UPDATE) & F.col("has_after")
    )
    envelope = F.col("envelope")
    before = F.col("before")
    after = F.struct(*schemas.ROW_VALUES)
    row_images = optimizer_barrier(
        bronze.parse(updates)
        .withColumn("envelope", envelopes.unwrap(F.col("record_content")))
        .where(json_values.is_object(envelope, "$.before"))
        .withColumn("before", envelopes.before_row(envelope))
    )
    same_device = before["device_id"].eqNullSafe(after["device_id"])
    same_day = (
        before["event_timestamp"]
        .cast("date")
        .eqNullSafe(after["event_timestamp"].cast("date"))
    )
    return row_images.select(
        *schemas.TOPIC_POSITION,
        "event_id",
        _differing_columns(before, after).alias("changed_columns"),
        (~(same_device & same_day)).alias("moves_gold_row"),
    )


def reconcile(
    source: DataFrame, changes: DataFrame, snapshot_at: datetime
) -> DataFrame:
    """Return the ids that differ between a source snapshot and the state rebuilt from changes before ``snapshot_at``."""
    replica = get_current_rows(
        changes.where(F.col("changed_at") < clock.at(snapshot_at))
    )
    values = F.struct(*schemas.ROW_VALUES)
    joined = source.select("id", values.alias("source")).join(
        replica.select("id", values.alias("replica")), "id", "full"
    )
    source_values = F.col("source")
    replica_values = F.col("replica")
    finding = (
        F.when(replica_values.isNull(), "missing_in_replica")
        .when(source_values.isNull(), "extra_in_replica")
        .otherwise("different")
    )
    diff_columns = F.when(
        finding == "different", _differing_columns(source_values, replica_values)
    ).otherwise(F.array())
    mismatches = joined.where(~source_values.eqNullSafe(replica_values))
    return mismatches.select(
        "id", finding.alias("finding"), diff_columns.alias("differing_columns")
    )
