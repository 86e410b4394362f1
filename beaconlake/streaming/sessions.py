"""Sessionize messages per device, starting a new session after an inactivity gap of more than five minutes.

Stored sessions are split at midnight, so each date partition can be merged independently regardless of session
length. A load contains at most 288 rows per device-day regardless of how many messages the device sends.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beaconlake.functions import clock
from beaconlake.layers import messages
from beaconlake.operators import measures
from beaconlake.operators.spans import merge_spans
from beaconlake.sources.topics import CONTINUOUS, TriggerConfig, Topic
from beaconlake.sources.warehouse import Table, Warehouse
from beaconlake.streaming.batches import consume

GAP_SECONDS = 5 * clock.MINUTE


def _merge_session_spans(
    spans: DataFrame, keys: Sequence[str] = ("device_id", "event_date")
) -> DataFrame:
    return merge_spans(
        spans, keys, GAP_SECONDS, message_count=measures.total(F.col("message_count"))
    )


TABLE = Table(
    "live",
    "device_sessions",
    {
        "device_id": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "message_count": "bigint",
        "event_date": "date",
    },
    partition_by="event_date",
    sort_by=("device_id", "started_at"),
    fold=_merge_session_spans,
)


def track(
    topic: Topic, warehouse: Warehouse, batching: TriggerConfig = CONTINUOUS
) -> StreamingQuery:
    """Update the stored sessions from the raw topic. A late-arriving message may extend a session or merge two."""

    def process_batch(records: DataFrame, load_id: str) -> None:
        # Messages in the same GAP_SECONDS time bucket always share a session, so they can be pre-aggregated.
        event_time = F.col("event_timestamp")
        buckets = messages.decode_identified(records).groupBy(
            "device_id",
            event_time.cast("date").alias("event_date"),
            F.floor(clock.epoch_seconds(event_time) / GAP_SECONDS),
        )
        spans = buckets.agg(
            F.min(event_time).alias("started_at"),
            F.max(event_time).alias("ended_at"),
            F.count("*").alias("message_count"),
        )
        warehouse.append(TABLE, _merge_session_spans(spans), load_id)

    return consume(topic, warehouse, "sessions", batching, process_batch)


def read_device_sessions(warehouse: Warehouse) -> DataFrame:
    """Return sessions merged across days. Only spans near midnight (at most two per device-day) are shuffled."""
    gap = clock.seconds(GAP_SECONDS)
    event_date = F.col("event_date")
    near_midnight = ((F.col("started_at") - gap).cast("date") < event_date) | (
        (F.col("ended_at") + gap).cast("date") > event_date
    )
    spans = warehouse.read(TABLE)
    merged = _merge_session_spans(spans.where(near_midnight), ["device_id"])
    return merged.unionByName(spans.where(~near_midnight).drop("event_date"))
