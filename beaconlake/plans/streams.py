"""Streaming plans that process a topic's available records, stop, and return their output table.

When rerun with the same ``root``, each resumes from its checkpoint and processes only newly added files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from beaconlake import schemas
from beaconlake.jobs import replica
from beaconlake.layers import gold, silver
from beaconlake.plans import inputs
from beaconlake.sources.topics import DRAIN, FolderTopic
from beaconlake.sources.warehouse import Warehouse
from beaconlake.streaming import delivery, hops, monitors, sessions

NOW = datetime(2026, 3, 31)
REPLAY_BATCHES = 3


def _get_replay_topic(
    spark: SparkSession, data_dir: str, root: str | None
) -> FolderTopic:
    """Return the CDC topic, split into micro-batches for one-off runs. Resumable runs must read the original files."""
    topic = inputs.change_stream(data_dir)
    return topic.in_batches(spark, REPLAY_BATCHES) if root is None else topic


def stream_silver(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append readings to Silver as their CDC envelopes arrive."""
    warehouse = Warehouse.at(spark, root)
    hops.append_silver(
        inputs.change_stream(data_dir), warehouse, DRAIN
    ).awaitTermination()
    return warehouse.read(silver.TABLE).select(*schemas.TOPIC_POSITION, *silver.COLUMNS)


def stream_gold_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh Gold on each micro-batch, updating earlier days for late-arriving readings."""
    warehouse = Warehouse.at(spark, root)
    hops.refresh_gold(
        _get_replay_topic(spark, data_dir, root), warehouse, DRAIN
    ).awaitTermination()
    return gold.select_public_columns(warehouse.read(gold.TABLE))


def stream_cdc_replica(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain a live replica of the operational table by applying CDC inserts, updates and deletes."""
    warehouse = Warehouse.at(spark, root)
    hops.replicate(
        _get_replay_topic(spark, data_dir, root), warehouse, DRAIN
    ).awaitTermination()
    return replica.read_current_rows(warehouse).drop("merge_action")


def stream_device_timeseries(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write position and lag metrics per device and five-minute window to a time-series table."""
    warehouse = Warehouse.at(spark, root)
    monitors.feed_series(
        inputs.change_stream(data_dir), warehouse, DRAIN
    ).awaitTermination()
    return monitors.read_device_series(warehouse)


def stream_live_activity(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count readings and devices over a five-minute window that slides every 30 seconds."""
    warehouse = Warehouse.at(spark, root)
    monitors.count_activity(
        inputs.change_stream(data_dir), warehouse, DRAIN
    ).awaitTermination()
    return warehouse.replace(
        monitors.ACTIVITY, monitors.compute_live_activity(warehouse)
    )


def stream_last_position(
    spark: SparkSession, data_dir: str, root: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Track each device's last position, and flag devices that have stopped reporting as of ``now``."""
    warehouse = Warehouse.at(spark, root)
    monitors.track_positions(
        inputs.change_stream(data_dir), warehouse, DRAIN
    ).awaitTermination()
    return monitors.read_last_positions(warehouse, now)


def stream_delay_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit an alert for each hour in which most of a device's readings were delayed."""
    warehouse = Warehouse.at(spark, root)
    monitors.watch_delays(
        inputs.change_stream(data_dir), warehouse, DRAIN
    ).awaitTermination()
    return monitors.read_delay_alerts(warehouse)


def stream_dedup_messages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate messages that devices sent more than once."""
    warehouse = Warehouse.at(spark, root)
    delivery.deduplicate(
        inputs.raw_stream(data_dir), warehouse, DRAIN
    ).awaitTermination()
    return delivery.read_distinct_messages(warehouse)


def stream_device_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize each device's messages as they arrive."""
    warehouse = Warehouse.at(spark, root)
    sessions.track(inputs.raw_stream(data_dir), warehouse, DRAIN).awaitTermination()
    return sessions.read_device_sessions(warehouse)


def stream_delivery_trace(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Match each raw message to its insert on the CDC topic to detect lost and slow messages."""
    warehouse = Warehouse.at(spark, root)
    delivery.start_delivery_trace(
        inputs.raw_stream(data_dir), inputs.change_stream(data_dir), warehouse, DRAIN
    ).awaitTermination()
    return delivery.store_trace(warehouse)
