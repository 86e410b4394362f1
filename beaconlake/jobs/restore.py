"""Replay the raw topic's archive to restore messages that never reached the operational table.

Messages whose rows were deleted or corrected are also missing from the table, but must not be restored. The CDC topic
distinguishes the two cases: every such row appears in the before or after image of a change.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake import schemas
from beaconlake.functions import clock
from beaconlake.jobs.rebuild import DataQualityError
from beaconlake.layers import bronze, envelopes, messages
from beaconlake.operators.timeline import with_row_number
from beaconlake.sources.scratch import materialize, materialize_with_metrics
from beaconlake.sources.tables import spread
from beaconlake.sources.warehouse import Table, Warehouse

# Holds the original operational rows, which have a null topic position, and the restored rows.
REPAIRED = Table("operational", "iot_events_repaired", messages.LANDED.columns)

_READING_KEYS = ["device_id", "event_timestamp"]
# Used ids are bucketed by their high-order bits into at most 4,096 ranges.
_RANGE_SHIFT = 52


def replay(
    warehouse: Warehouse,
    archived_records: DataFrame,
    operational_df: DataFrame,
    cdc_records: DataFrame,
) -> DataFrame:
    """Add missing archived messages to a stored copy of ``operational_df``, and return all rows restored so far.

    Messages are matched on device and event timestamp, and missing ones are deduplicated by earliest arrival. The
    first replay creates the copy and later replays check against it, so replaying is idempotent.
    """
    if not warehouse.exists(REPAIRED):
        warehouse.replace(
            REPAIRED,
            operational_df.withColumns(
                dict.fromkeys(schemas.TOPIC_POSITION, F.lit(None))
            ),
        )
    is_restored = F.col("topic_offset").isNotNull()
    stored_keys = operational_df.select("id", *_READING_KEYS).union(
        warehouse.read(REPAIRED).where(is_restored).select("id", *_READING_KEYS)
    )
    known_keys = stored_keys.union(
        materialize(_extract_before_after_keys(cdc_records), "changed-rows")
    )

    first_arrival = F.min(
        F.struct("appended_at", *schemas.TOPIC_POSITION, "latitude", "longitude")
    ).alias("first")
    deduplicated = (
        messages.decode_identified(spread(archived_records))
        .groupBy(*_READING_KEYS)
        .agg(first_arrival)
        .select(*_READING_KEYS, "first.*")
    )
    unmatched = deduplicated.join(
        known_keys.select(*_READING_KEYS).distinct(), _READING_KEYS, "left_anti"
    )
    missing, metrics = materialize_with_metrics(
        unmatched, "missing", count=F.count("*")
    )
    if metrics["count"]:
        numbered = with_row_number(
            missing,
            _READING_KEYS,
            "id",
            _find_unused_id_range_start(known_keys, metrics["count"]),
        )
        warehouse.append(REPAIRED, numbered.withColumn("ingested_at", clock.now()))
    output_columns = (
        *_READING_KEYS,
        "latitude",
        "longitude",
        *schemas.TOPIC_POSITION,
        "id",
        "ingested_at",
    )
    return warehouse.read(REPAIRED).where(is_restored).select(*output_columns)


def _extract_before_after_keys(cdc_records: DataFrame) -> DataFrame:
    """Return the id, device and event timestamp from the before and after images of every change."""
    decoded = envelopes.from_bronze(bronze.from_topic(cdc_records))
    row_images = decoded.withColumn(
        "before", envelopes.before_row(envelopes.unwrap(F.col("record_content")))
    )
    before = F.struct(
        F.col("before_id").alias("id"),
        *(F.col("before")[name].alias(name) for name in _READING_KEYS),
    )
    after = F.struct(F.col("event_id").alias("id"), *_READING_KEYS)
    return row_images.select(F.inline(F.array(before, after))).dropna("all")


def _find_unused_id_range_start(known_keys: DataFrame, count: int) -> int:
    """Return the first of ``count`` consecutive unused ids at the end of the widest gap, which a sequence reaches last."""
    used_ranges = (
        known_keys.dropna(subset="id")
        .groupBy(F.shiftright("id", _RANGE_SHIFT))
        .agg(F.min("id"), F.max("id"))
        .collect()
    )
    gap_starts = [-(2**63), *sorted(max_id + 1 for _, _, max_id in used_ranges)]
    gap_ends = [*sorted(min_id for _, min_id, _ in used_ranges), 2**63]
    width, end = max(
        (end - start, end) for start, end in zip(gap_starts, gap_ends, strict=True)
    )
    if width < count:
        raise DataQualityError(
            f"there are no {count} consecutive ids left to give to the restored rows"
        )
    return end - count
