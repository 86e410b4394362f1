"""Streaming sources and sinks for topics, backed by Kafka or by Parquet files that emulate it."""

import math
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from beaconlake import schemas
from beaconlake.functions import clock
from beaconlake.sources import scratch
from beaconlake.sources.files import StorePath

# The stride of monotonically_increasing_id() between consecutive partitions.
_ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings and micro-batch size limits for a stream.

    Kafka is read once ``min_records`` are available or ``flush_seconds`` have elapsed, up to ``max_records`` per
    batch. A directory is polled every ``flush_seconds`` and read in whole files, up to ``max_bytes`` and roughly
    ``max_records`` (based on mean record size) per batch. With ``drain``, the stream processes all available data
    and stops. ``streaming.buffer`` splits either type of topic into loads using exact limits.
    """

    min_records: int = 100
    flush_seconds: int = 10
    max_records: int | None = None
    max_bytes: int = 2 << 40
    drain: bool = False

    def trigger(self) -> dict[str, object]:
        return (
            {"availableNow": True}
            if self.drain
            else {"processingTime": f"{self.flush_seconds} seconds"}
        )


CONTINUOUS = TriggerConfig()
DRAIN = TriggerConfig(drain=True)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Pass credentials and other client settings in ``options``."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, trigger_config: TriggerConfig) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minOffsetsPerTrigger": str(trigger_config.min_records),
            "maxTriggerDelay": f"{trigger_config.flush_seconds}s",
            **(
                {"maxOffsetsPerTrigger": str(trigger_config.max_records)}
                if trigger_config.max_records
                else {}
            ),
            **self.options,
        }

    def read_stream(
        self, spark: SparkSession, trigger_config: TriggerConfig = CONTINUOUS
    ) -> DataFrame:
        """Stream the topic's records from the earliest offsets, or resume from the stream's checkpoint."""
        return from_kafka_columns(
            spark.readStream.format("kafka")
            .options(**self.read_options(trigger_config))
            .load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic as a batch."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **self.options,
        }
        return from_kafka_columns(spark.read.format("kafka").options(**options).load())

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes ``msg_value`` with at-least-once delivery."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        return (
            df.select(F.col("msg_value").alias("value"))
            .writeStream.format("kafka")
            .options(**options)
        )


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic record schema."""
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        clock.from_epoch_micros(F.unix_micros("timestamp")).alias("appended_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or an append-only directory. ``files_per_batch`` overrides the byte limit."""

    path: str
    name: str = ""
    columns: schemas.Columns = field(default_factory=lambda: schemas.TOPIC_RECORD)
    files_per_batch: int | None = None

    def read_stream(
        self, spark: SparkSession, trigger_config: TriggerConfig = CONTINUOUS
    ) -> DataFrame:
        """Stream each file's records once, using the schema declared in ``columns``."""
        reader = spark.readStream.schema(schemas.to_ddl(self.columns)).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch is None:
            reader = reader.option(
                "maxBytesPerTrigger", self._bytes_per_batch(spark, trigger_config)
            )
        else:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file stream source rejects a single file's path, but accepts a glob that matches only that file.
        is_file = StorePath(spark, self.path).is_file()
        return reader.parquet(
            re.sub(r"([^/]+)$", r"{\1}", self.path) if is_file else self.path
        ).select(*self.columns)

    def _bytes_per_batch(
        self, spark: SparkSession, trigger_config: TriggerConfig
    ) -> int:
        num_records = trigger_config.max_records and self.read(spark).count()
        if not num_records:
            return trigger_config.max_bytes
        avg_record_bytes = StorePath(spark, self.path).size_bytes() / num_records
        return min(
            trigger_config.max_bytes,
            math.ceil(trigger_config.max_records * avg_record_bytes),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic as a batch."""
        reader = spark.read.schema(schemas.to_ddl(self.columns)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.path).select(*self.columns)

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes ``msg_value`` with exactly-once delivery.

        Each record is assigned a partition, offset and timestamp, as in Kafka. Only one stream may write to the topic.
        """
        StorePath(df.sparkSession, self.path).make_folder()
        return df.writeStream.foreachBatch(self._publish)

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch atomically and idempotently by writing to a hidden staging directory and renaming it."""
        spark = batch_df.sparkSession
        batch_dir, previous_batch_dir = (
            f"{self.path}/batch-{i:010d}" for i in (batch_id, batch_id - 1)
        )
        if StorePath(spark, batch_dir).exists():
            return
        first_offset = (
            int(StorePath(spark, f"{previous_batch_dir}/_next_offset").read_text())
            if batch_id
            else 0
        )
        records_df = batch_df.select(
            F.spark_partition_id().cast("bigint").alias("topic_partition"),
            (first_offset + F.monotonically_increasing_id() % _ROWS_PER_TASK).alias(
                "topic_offset"
            ),
            clock.now().alias("appended_at"),
            "msg_value",
        )
        staging_dir = f"{self.path}/_draft-{uuid.uuid4().hex}"
        records_df.write.parquet(f"{staging_dir}/records")
        staged_df = FolderTopic(f"{staging_dir}/records").read(spark)
        next_offset = (
            staged_df.agg(F.max("topic_offset") + 1).first()[0] or first_offset
        )
        StorePath(spark, f"{staging_dir}/_next_offset").write_once(str(next_offset))
        StorePath(spark, staging_dir).move_to(StorePath(spark, batch_dir))

    def in_batches(self, spark: SparkSession, num_batches: int) -> "FolderTopic":
        """Return a topic that streams the same records in roughly ``num_batches`` micro-batches.

        Batches consist of whole files, so a dump with too few is first copied and range-partitioned by arrival time.
        """
        records_df = self.read(spark)
        num_files = len(records_df.inputFiles())
        if num_files >= num_batches:
            return replace(self, files_per_batch=math.ceil(num_files / num_batches))
        files_per_batch = (
            math.ceil(records_df.rdd.getNumPartitions() / num_batches) or 1
        )
        scratch_path = scratch.new_scratch_path(spark, "segments")
        records_df.repartitionByRange(
            files_per_batch * num_batches, "appended_at", *schemas.TOPIC_POSITION
        ).write.parquet(scratch_path)
        return replace(self, path=scratch_path, files_per_batch=files_per_batch)


Topic = KafkaTopic | FolderTopic
