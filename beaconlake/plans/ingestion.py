"""Ingestion plans: from the forwarder to the raw topic, the operational table and Bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake import schemas
from beaconlake.jobs import compaction, intake, rebuild, restore
from beaconlake.layers import bronze, gold, messages, silver
from beaconlake.plans import inputs
from beaconlake.sources import tables
from beaconlake.sources.topics import DRAIN, TriggerConfig
from beaconlake.sources.warehouse import Warehouse
from beaconlake.streaming import buffer, hops


def forward_messages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish pending device messages as JSON, and return the topic records with their parsed fields."""
    warehouse = Warehouse.at(spark, root)
    topic = intake.get_local_topic(warehouse)
    intake.run(
        warehouse,
        tables.table_path(data_dir, "device_messages"),
        topic,
        steps=[intake.FORWARD],
    )
    return messages.with_message_fields(
        topic.read(spark).select(F.lit(topic.name).alias("topic"), "msg_value")
    )


def land_messages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land the raw topic's messages as typed operational rows, and quarantine malformed ones."""
    warehouse = Warehouse.at(spark, root)
    hops.land(inputs.raw_stream(data_dir), warehouse, DRAIN).awaitTermination()
    return warehouse.read(messages.LANDED)


def ingestion_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Forward pending messages, land them from the topic, check for data loss, and return the table."""
    warehouse = Warehouse.at(spark, root)
    return intake.run(
        warehouse,
        tables.table_path(data_dir, "device_messages"),
        intake.get_local_topic(warehouse),
    )


def archive_raw_topic(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Archive every raw record, partitioned by day, so that the topic can be replayed."""
    warehouse = Warehouse.at(spark, root)
    hops.archive(inputs.raw_stream(data_dir), warehouse, DRAIN).awaitTermination()
    return hops.read_archive(warehouse)


def replay_raw_archive(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Restore archived messages that the database never stored, excluding those deleted or corrected."""
    warehouse = Warehouse.at(spark, root)
    archived_df = archive_raw_topic(spark, data_dir, warehouse.root)
    source_df = tables.read_operational_table(spark, data_dir)
    cdc_df = tables.read_change_topic(spark, data_dir)
    return restore.replay(warehouse, archived_df, source_df, cdc_df)


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    batching: TriggerConfig = DRAIN,
) -> DataFrame:
    """Append the CDC topic's envelopes to Bronze unmodified, and quarantine malformed records."""
    warehouse = Warehouse.at(spark, root)
    hops.ingest_bronze(
        inputs.change_stream(data_dir), warehouse, batching
    ).awaitTermination()
    return bronze.to_json_view(warehouse.read(bronze.TABLE))


def buffered_sink_loads(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    limits: buffer.FlushLimits = buffer.DEFAULT_FLUSH_LIMITS,
) -> DataFrame:
    """Buffer the CDC topic for Bronze, flushing by record count, size or time, and list the loads."""
    warehouse = Warehouse.at(spark, root)
    buffer.buffer_bronze(
        inputs.change_stream(data_dir), warehouse, DRAIN, limits
    ).awaitTermination()
    return warehouse.read(buffer.LOADS)


def compact_bronze(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    target_bytes: int = compaction.TARGET_BYTES,
) -> DataFrame:
    """Compact Bronze's small files and report the results per date. Load Bronze first if it doesn't exist."""
    warehouse = Warehouse.at(spark, root)
    if not warehouse.exists(bronze.TABLE):
        cdc_df = tables.topic(spark, data_dir, "cdc_topic")
        num_partitions = max(
            2, spark.sparkContext.defaultParallelism, cdc_df.rdd.getNumPartitions()
        )
        rebuild.load_bronze(
            warehouse, cdc_df.repartition(num_partitions, *schemas.TOPIC_POSITION)
        )
    return compaction.compact_bronze(warehouse, target_bytes)


def messages_to_gold(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Process raw messages through every layer, run data tests and return Gold. If ``strict``, raise on test failure."""
    warehouse = Warehouse.at(spark, root)
    hops.messages_to_gold(
        inputs.raw_stream(data_dir), warehouse, DRAIN
    ).awaitTermination()
    test_results = rebuild.run_data_tests(warehouse)
    if strict:
        test_results.raise_if_failed()
    return gold.select_public_columns(warehouse.read(gold.TABLE))


def snapshot_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Migrate the operational table into Bronze as snapshot envelopes, and return the resulting Silver table."""
    source_df = tables.spread(tables.read_operational_table(spark, data_dir), ["id"])
    return rebuild.backfill_snapshot(Warehouse.at(spark, root), source_df).select(
        *silver.COLUMNS
    )
