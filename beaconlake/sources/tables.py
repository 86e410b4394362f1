"""Readers for the input tables, each a Parquet file or directory named ``<name>.parquet`` in one data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beaconlake import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, columns: schemas.Columns
) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(columns)).parquet(
        table_path(data_dir, name)
    )


def spread(
    df: DataFrame, key_columns: Sequence[str] = tuple(schemas.TOPIC_POSITION)
) -> DataFrame:
    """Repartition ``df`` across all cores by its unique key if it has fewer partitions than cores.

    Processing JSON costs far more than reading it. Large inputs already have enough partitions and aren't shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *key_columns)


def topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the records in a topic dump. ``msg_key`` is null if the dump has no keys."""
    return _read_table(spark, data_dir, name, schemas.TOPIC_RECORD)


def read_change_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the operational table's CDC envelopes, partitioned for parallel decoding."""
    return spread(topic(spark, data_dir, "cdc_topic"))


def raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw device messages, partitioned for parallel decoding."""
    return spread(topic(spark, data_dir, "raw_topic"))


def read_operational_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a snapshot of the database table that messages are ingested into."""
    return _read_table(spark, data_dir, "iot_events", schemas.OPERATIONAL_ROW)


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved CSV exports, one row per file."""
    return _read_table(spark, data_dir, "export_files", schemas.EXPORT_FILE)


def read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard viewers' filter selections."""
    return _read_table(spark, data_dir, "dashboard_selections", schemas.SELECTION)
