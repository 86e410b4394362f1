"""Helpers for processing each micro-batch of a stream as one warehouse load."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from beaconlake.sources.tables import spread
from beaconlake.sources.topics import TriggerConfig, Topic
from beaconlake.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, str], object]


def start(
    writer: DataStreamWriter, warehouse: Warehouse, job: str, batching: TriggerConfig
) -> StreamingQuery:
    """Start a streaming query, resuming from the warehouse's checkpoint for ``job`` if there is one."""
    return (
        writer.option("checkpointLocation", warehouse.checkpoint(job))
        .trigger(**batching.trigger())
        .start()
    )


def build_batch_writer(
    stream_df: DataFrame, job: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that calls ``handler(batch_df, load)`` per micro-batch. Retries get the same rows and load name."""
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, f"{job}-{batch_id:010d}")
    )


def consume(
    topic: Topic,
    warehouse: Warehouse,
    job: str,
    batching: TriggerConfig,
    handler: BatchHandler,
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` on each micro-batch of a topic's records."""
    stream_df = topic.read_stream(warehouse.spark, batching)
    return start(
        build_batch_writer(stream_df, job, lambda df, load: handler(spread(df), load)),
        warehouse,
        job,
        batching,
    )
