"""Streaming pipeline stages from devices to Gold. Each stream resumes from its last checkpoint."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beaconlake import schemas
from beaconlake.functions import clock
from beaconlake.jobs import rebuild, replica
from beaconlake.layers import bronze, changes, envelopes, gold, messages, silver
from beaconlake.sources.database import DatabaseTable
from beaconlake.sources.topics import CONTINUOUS, TriggerConfig, Topic
from beaconlake.sources.warehouse import Warehouse, cached
from beaconlake.streaming.batches import consume, start

_ARCHIVE_COLUMNS = schemas.TOPIC_POSITION | {
    "appended_at": "timestamp_ntz",
    "msg_value": "string",
    "archive_date": "date",
}


def forward(
    messages_df: DataFrame,
    topic: Topic,
    warehouse: Warehouse,
    batching: TriggerConfig = CONTINUOUS,
) -> StreamingQuery:
    """Publish a stream of device messages to the raw topic as JSON."""
    return start(
        topic.writer(messages.encode(messages_df)), warehouse, "forward", batching
    )


def archive(
    topic: Topic, warehouse: Warehouse, batching: TriggerConfig = CONTINUOUS
) -> StreamingQuery:
    """Archive every raw record, partitioned by date. The archive can be replayed as a ``FolderTopic``."""
    records = topic.read_stream(warehouse.spark, batching)
    archive_df = records.withColumn(
        "archive_date", F.col("appended_at").cast("date")
    ).select(*_ARCHIVE_COLUMNS)
    writer = (
        archive_df.writeStream.format("parquet")
        .partitionBy("archive_date")
        .option("path", archive_folder(warehouse))
    )
    return start(writer, warehouse, "archive", batching)


def archive_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/raw/message_archive"


def read_archive(warehouse: Warehouse) -> DataFrame:
    """Read the archived raw records."""
    return warehouse.spark.read.schema(schemas.to_ddl(_ARCHIVE_COLUMNS)).parquet(
        archive_folder(warehouse)
    )


def _land_batch(
    warehouse: Warehouse, records: DataFrame, ingested_at: Column, load: str
) -> DataFrame:
    is_malformed = ~F.col("is_readable")
    # Only quarantined records need the raw payload, so null it out for the others before caching.
    with cached(
        messages.decode(records).withColumn(
            "msg_value", F.when(is_malformed, F.col("msg_value"))
        )
    ) as decoded_df:
        warehouse.append(messages.QUARANTINE, decoded_df.where(is_malformed), load)
        return warehouse.append(
            messages.LANDED, messages.to_rows(decoded_df, ingested_at), load
        )


def land(
    topic: Topic,
    warehouse: Warehouse,
    batching: TriggerConfig = CONTINUOUS,
    database: DatabaseTable | None = None,
) -> StreamingQuery:
    """Land raw messages as operational rows, also writing to ``database`` if given, and quarantine malformed ones."""

    def process_batch(records: DataFrame, load: str) -> None:
        landed_df = _land_batch(warehouse, records, clock.now(), load)
        if database is not None:
            database.append_new(landed_df)

    return consume(topic, warehouse, "land", batching, process_batch)


def ingest_batch(warehouse: Warehouse, records: DataFrame, load: str) -> DataFrame:
    """Parse change records once, quarantine malformed ones, and return the rest as stored in Bronze."""
    parsed_df = bronze.from_topic_with_quarantine(records)
    is_malformed = F.col("record_content").isNull()
    return warehouse.append_split(
        bronze.TABLE, bronze.QUARANTINE, parsed_df, is_malformed, load
    )


def ingest_bronze(
    topic: Topic, warehouse: Warehouse, batching: TriggerConfig = CONTINUOUS
) -> StreamingQuery:
    """Append parseable change records to Bronze, and quarantine malformed ones."""
    return consume(
        topic, warehouse, "bronze", batching, partial(ingest_batch, warehouse)
    )


def changes_to_gold(
    topic: Topic, warehouse: Warehouse, batching: TriggerConfig = CONTINUOUS
) -> StreamingQuery:
    """Incrementally update Bronze, Silver and Gold from a single read of the change topic."""

    def process_batch(records: DataFrame, load: str) -> None:
        rebuild.append_batch(
            warehouse, silver.from_bronze(ingest_batch(warehouse, records, load)), load
        )

    return consume(topic, warehouse, "changes_to_gold", batching, process_batch)


def append_silver(
    topic: Topic, warehouse: Warehouse, batching: TriggerConfig = CONTINUOUS
) -> StreamingQuery:
    """Append the change topic's readings to Silver, as an alternative to rebuilding it."""

    def process_batch(records: DataFrame, load: str) -> None:
        warehouse.append(silver.TABLE, silver.from_topic(records), load)

    return consume(topic, warehouse, "silver", batching, process_batch)


def refresh_gold(
    topic: Topic, warehouse: Warehouse, batching: TriggerConfig = CONTINUOUS
) -> StreamingQuery:
    """Aggregate the change topic's readings into Gold. A late-arriving reading updates only its own event date."""

    def process_batch(records: DataFrame, load: str) -> None:
        warehouse.append(gold.TABLE, gold.from_silver(silver.from_topic(records)), load)

    return consume(topic, warehouse, "gold", batching, process_batch)


def replicate(
    topic: Topic, warehouse: Warehouse, batching: TriggerConfig = CONTINUOUS
) -> StreamingQuery:
    """Maintain a replica of the operational table by applying its CDC inserts, updates and deletes."""

    def process_batch(records: DataFrame, load: str) -> None:
        replica.apply_changes(warehouse, changes.from_topic(records), load)

    return consume(topic, warehouse, "replica", batching, process_batch)


def messages_to_gold(
    topic: Topic, warehouse: Warehouse, batching: TriggerConfig = CONTINUOUS
) -> StreamingQuery:
    """Process raw messages through every layer, bypassing the database and change data capture.

    The broker's append time is used as the ingestion time, so a replay produces the same lag values.
    """

    def process_batch(records: DataFrame, load: str) -> None:
        landed_df = _land_batch(warehouse, records, F.col("appended_at"), load)
        inserts_df = bronze.from_rows(landed_df, envelopes.INSERT, F.col("ingested_at"))
        rebuild.append_batch(
            warehouse,
            silver.from_bronze(warehouse.append(bronze.TABLE, inserts_df, load)),
            load,
        )

    return consume(topic, warehouse, "messages_to_gold", batching, process_batch)
