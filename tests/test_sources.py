"""Test connectors and scratch storage. No broker or database is started; addresses and credentials are fake."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from beaconlake import schemas
from beaconlake.cli import main
from beaconlake.layers import messages
from beaconlake.plans import inputs
from beaconlake.sources import scratch, tables
from beaconlake.sources.database import DatabaseTable
from beaconlake.sources.topics import CONTINUOUS, DRAIN, KafkaTopic, from_kafka_columns
from beaconlake.streaming import hops
from tests.support import assert_matches_sql, assert_same_rows, tuples


def test_kafka_triggers_at_100_records_or_10_seconds():
    topic = KafkaTopic(
        "broker.example:9092", "changes", {"kafka.sasl.jaas.config": "made-up secret"}
    )
    options = topic.read_options(CONTINUOUS)
    assert (
        options["subscribe"],
        options["minOffsetsPerTrigger"],
        options["maxTriggerDelay"],
    ) == ("changes", "100", "10s")
    assert "secret" in str(options) and "secret" not in repr(topic)


def test_kafka_rows_convert_to_topic_records_in_utc(strained):
    kafka_df = strained.sql(
        "SELECT 3 partition, 9L offset, TIMESTAMP '2026-03-08 02:30:00Z' timestamp, binary('é') key, binary(NULL) value"
    )
    converted_df = from_kafka_columns(kafka_df)
    assert dict(converted_df.dtypes) == schemas.TOPIC_RECORD
    assert tuples(converted_df) == [(3, 9, datetime(2026, 3, 8, 2, 30), "é", None)]


@pytest.fixture
def database_rows(spark, monkeypatch) -> list:
    """Mock Spark's JDBC reads and writes with an in-memory ``events`` table and return its backing list of rows."""
    stored_rows = []

    def fake_jdbc_read(
        _reader, _url, table, *_partitioning, predicates=("true",), properties=None
    ):
        spark.createDataFrame(
            stored_rows, schemas.to_ddl(schemas.OPERATIONAL_ROW)
        ).createOrReplaceTempView("events")
        return spark.sql(f"SELECT * FROM {table} WHERE {' OR '.join(predicates)}")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, *_: stored_rows.extend(tuples(writer._df)),
    )
    return stored_rows


def test_database_append_completes_partially_written_batch(
    spark, small_tables, warehouse, database_rows
):
    database = DatabaseTable("jdbc:postgresql://db.example/fleet", "events")
    hops.land(
        inputs.raw_stream(small_tables), warehouse, DRAIN, database
    ).awaitTermination()
    landed_df = warehouse.read(messages.LANDED)
    del database_rows[::2]
    database.append_new(landed_df)
    assert_same_rows(
        tuples(database.read(spark)), tuples(landed_df.select(*schemas.OPERATIONAL_ROW))
    )


def test_cli_ingests_messages_into_database(
    spark, small_tables, tmp_path, database_rows
):
    url = "jdbc:postgresql://db.example/fleet"
    source_path = tables.table_path(small_tables, "device_messages")
    args_file = tmp_path / "target.txt"
    args_file.write_text(
        f"--database={url}\n--database-table=events\n--database-option=password=made=up"
    )
    for _ in range(2):
        assert (
            main(
                [
                    "ingest",
                    f"{tmp_path}/lake",
                    source_path,
                    f"{tmp_path}/topic",
                    "--drain",
                    f"@{args_file}",
                ],
                spark,
            )
            == 0
        )
    assert_matches_sql(
        DatabaseTable(url, "events").read(spark), "ingestion_run", small_tables
    )


def test_cli_forwards_kafka_options_and_limits(spark, tmp_path, monkeypatch):
    def failing_read_stream(topic, _spark, batching):
        raise ConnectionError(topic.read_options(batching))

    monkeypatch.setattr(KafkaTopic, "read_stream", failing_read_stream)
    options = [
        "--servers=broker.example:9092",
        "--kafka-option=kafka.security.protocol=SSL",
        "--max-records=500",
    ]
    with pytest.raises(ConnectionError) as exc_info:
        main(
            [
                "follow",
                str(tmp_path),
                "buffer",
                "changes",
                *options,
                "--flush-records=7",
            ],
            spark,
        )
    expected = {
        "kafka.security.protocol": "SSL",
        "maxOffsetsPerTrigger": "500",
        "minOffsetsPerTrigger": "7",
    }
    assert exc_info.value.args[0].items() >= expected.items()


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_shared_checkpoint_dir_on_cluster():
    folder = scratch.new_scratch_path(
        make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "edges"
    )
    assert folder.startswith("hdfs:///shared/beaconlake-app/edges-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_fake_cluster_session({}), "edges")
