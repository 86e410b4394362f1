"""Ingestion job for the first two hops: forward device messages to the raw topic, then land them in a table."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from beaconlake import schemas
from beaconlake.functions import clock
from beaconlake.jobs.rebuild import DataQualityError
from beaconlake.layers import messages
from beaconlake.sources.database import DatabaseTable
from beaconlake.sources.topics import DRAIN, TriggerConfig, FolderTopic, Topic
from beaconlake.sources.warehouse import Warehouse
from beaconlake.streaming import hops

FORWARD, LAND = BOTH_HOPS = ("forward", "land")

_POLL_SECONDS = 5


def get_local_topic(warehouse: Warehouse) -> FolderTopic:
    """Return a folder-backed substitute for the raw topic, stored in the warehouse."""
    return FolderTopic(f"{warehouse.root}/topics/{messages.TOPIC}", messages.TOPIC)


def run(
    warehouse: Warehouse,
    input_folder: str,
    topic: Topic,
    database: DatabaseTable | None = None,
    steps: Collection[str] = BOTH_HOPS,
    trigger_config: TriggerConfig = DRAIN,
) -> DataFrame:
    """Run the hops in ``steps``, resuming each from its checkpoint, and return the operational table.

    Messages are read from Parquet files and written to the warehouse and to ``database``, if given. In drain mode the
    hops run sequentially and landing ends with a completeness check. Otherwise they run concurrently until one stops.
    """
    queries = []
    try:
        if FORWARD in steps:
            input_stream = FolderTopic(
                input_folder, columns=schemas.DEVICE_MESSAGE
            ).read_stream(warehouse.spark, trigger_config)
            queries.append(hops.forward(input_stream, topic, warehouse, trigger_config))
            if trigger_config.drain:
                queries.pop().awaitTermination()
        if LAND in steps:
            queries.append(hops.land(topic, warehouse, trigger_config, database))
        _await_any(queries)
    finally:
        for query in queries:
            query.stop()

    operational_df = (
        database.read(warehouse.spark) if database else warehouse.read(messages.LANDED)
    )
    if LAND in steps and trigger_config.drain:
        require_landed(topic.read(warehouse.spark), operational_df)
    return operational_df.select(*schemas.OPERATIONAL_ROW)


def require_landed(records: DataFrame, operational_df: DataFrame) -> None:
    """Raise ``DataQualityError`` if any readable raw topic record is missing from the operational table."""
    expected_ids = messages.to_rows(messages.decode(records), clock.now()).select("id")
    if missing_count := expected_ids.join(
        operational_df.select("id"), "id", "left_anti"
    ).count():
        raise DataQualityError(
            f"{missing_count} messages on the topic haven't reached the table"
        )


def _await_any(queries: list[StreamingQuery]) -> None:
    while queries and not any(
        query.awaitTermination(_POLL_SECONDS) for query in queries
    ):
        pass
