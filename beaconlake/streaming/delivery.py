"""Deduplicate raw messages and trace them to the change topic to check for exactly-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beaconlake import schemas
from beaconlake.functions import clock
from beaconlake.layers import envelopes, messages
from beaconlake.operators import measures
from beaconlake.operators.timeline import Timeline
from beaconlake.sources.tables import spread
from beaconlake.sources.topics import CONTINUOUS, TriggerConfig, Topic
from beaconlake.sources.warehouse import Table, Warehouse, cached
from beaconlake.streaming.batches import consume, build_batch_writer, start

DELIVERY_SECONDS = clock.HOUR

_READING_COLUMNS = {"device_id": "string", "event_timestamp": "timestamp_ntz"}
_MESSAGE_COLUMNS = _READING_COLUMNS | {"latitude": "double", "longitude": "double"}

DISTINCT_MESSAGES = Table(
    "clean",
    "distinct_messages",
    _MESSAGE_COLUMNS | {"period": "bigint"},
    partition_by="period",
)

# One row per observed raw message or CDC insert.
DELIVERY_EVENTS = Table(
    "live",
    "delivery_sightings",
    schemas.TOPIC_POSITION
    | _READING_COLUMNS
    | {"appended_at": "timestamp_ntz", "is_insert": "boolean", "period": "bigint"},
    partition_by="period",
    sort_by=("is_insert",),
)

_OUTCOME_COLUMNS = {"delivered": "boolean", "transit_ms": "bigint"}
TRACE = Table(
    "live",
    "delivery_trace",
    schemas.TOPIC_POSITION | _READING_COLUMNS | _OUTCOME_COLUMNS,
)


def deduplicate(
    topic: Topic, warehouse: Warehouse, batching: TriggerConfig = CONTINUOUS
) -> StreamingQuery:
    """Append each distinct raw message once, no matter how late its duplicates arrive.

    Duplicates share an event time, so the table's partitions for those times are the only state needed. They are
    first semi-joined to the batch's messages, which for a small batch requires a scan but no shuffle.
    """

    def process_batch(records: DataFrame, load: str) -> None:
        if warehouse.has_load(DISTINCT_MESSAGES, load):
            return
        distinct_df = (
            messages.decode_identified(records).select(*_MESSAGE_COLUMNS).distinct()
        )
        # A struct join key makes the comparison of coordinates null-safe.
        join_key = F.struct(*_MESSAGE_COLUMNS).alias("message")
        with cached(
            distinct_df.select(
                join_key, warehouse.period(F.col("event_timestamp")).alias("period")
            )
        ) as batch_df:
            existing_df = (
                warehouse.read_touched(DISTINCT_MESSAGES, batch_df)
                .select(join_key)
                .join(batch_df, "message", "left_semi")
            )
            new_df = batch_df.join(existing_df, "message", "left_anti")
            warehouse.append(
                DISTINCT_MESSAGES, new_df.select("message.*", "period"), load
            )

    return consume(topic, warehouse, "deduplicate", batching, process_batch)


def read_distinct_messages(warehouse: Warehouse) -> DataFrame:
    """Return one row per distinct message received so far."""
    return warehouse.read(DISTINCT_MESSAGES).drop("period")


def _match_inserts(events_df: DataFrame) -> DataFrame:
    """As-of match each message to its next insert. A plain join would pair every duplicate with all their inserts."""
    order_by = ["appended_at", "is_insert", *schemas.TOPIC_POSITION]
    next_insert = measures.least(F.when(F.col("is_insert"), F.col("appended_at")))
    return (
        Timeline.of(events_df, [*_READING_COLUMNS, "period"], order_by)
        .with_following(inserted_at=next_insert)
        .rows
    )


def start_delivery_trace(
    raw_topic: Topic,
    change_topic: Topic,
    warehouse: Warehouse,
    batching: TriggerConfig = CONTINUOUS,
) -> StreamingQuery:
    """Record raw messages and inserts for ``store_trace`` to match. Either topic may run ahead of the other."""

    def process_batch(records: DataFrame, load: str) -> None:
        is_insert = F.col("is_insert")
        messages_df = messages.decode_identified(spread(records.where(~is_insert)))
        changes_df = envelopes.from_topic(spread(records.where(is_insert)))
        inserts_df = changes_df.where(
            F.col("cdc_operation") == envelopes.INSERT
        ).dropna(subset=list(_READING_COLUMNS))
        columns = [
            *schemas.TOPIC_POSITION,
            *_READING_COLUMNS,
            "appended_at",
            "is_insert",
        ]
        events_df = messages_df.select(*columns).unionByName(
            inserts_df.select(*columns)
        )
        warehouse.append(
            DELIVERY_EVENTS,
            events_df.withColumn("period", warehouse.period(F.col("event_timestamp"))),
            load,
        )

    raw_df, cdc_df = (
        topic.read_stream(warehouse.spark, batching)
        for topic in (raw_topic, change_topic)
    )
    stream_df = raw_df.withColumn("is_insert", F.lit(False)).unionByName(
        cdc_df.withColumn("is_insert", F.lit(True))
    )
    return start(
        build_batch_writer(stream_df, "trace", process_batch),
        warehouse,
        "trace",
        batching,
    )


def store_trace(warehouse: Warehouse) -> DataFrame:
    """Store and return each raw message's delivery status (whether its insert appeared within an hour) and latency.

    Matching reads all delivery events, so it runs on its own schedule rather than in every micro-batch.
    """
    sent_at = F.col("appended_at")
    inserted_at = F.col("inserted_at")
    latency_ms = F.when(
        inserted_at - sent_at <= clock.seconds(DELIVERY_SECONDS),
        clock.millis_between(sent_at, inserted_at),
    )
    messages_df = _match_inserts(warehouse.read(DELIVERY_EVENTS)).where(
        ~F.col("is_insert")
    )
    outcome_columns = {"delivered": latency_ms.isNotNull(), "transit_ms": latency_ms}
    return warehouse.replace(TRACE, messages_df.withColumns(outcome_columns))
