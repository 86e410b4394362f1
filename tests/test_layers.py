"""Tests for the Silver and Gold transformation rules, using synthetic CDC envelopes, some of them malformed."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from beaconlake.layers import bronze, envelopes, gold, silver, usual_layout
from beaconlake.plans import ingestion, inputs
from beaconlake.sources import tables
from tests import made_up
from tests.made_up import compact, make_cdc_envelope, make_row
from tests.support import run_sql, assert_same_rows, records, tuples

NOON = datetime(2026, 3, 8, 12)


def write_cdc_topic(directory, messages) -> str:
    payloads = (
        message if isinstance(message, str) else compact(message)
        for message in messages
    )
    return made_up.write_tables(
        directory,
        cdc_topic=made_up.make_topic_records([(NOON, text) for text in payloads]),
    )


def test_lag_counts_second_boundaries_and_30_seconds_is_on_time(spark, tmp_path):
    fractional_ts = NOON + timedelta(seconds=0.9)
    cases = [(NOON, 30.9), (fractional_ts, 30.2), (NOON, 31), (NOON, None), (NOON, -99)]
    inserts = [
        make_cdc_envelope("c", None, make_row(row_id, "a", 1.0, 2.0, *case), NOON)
        for row_id, case in enumerate(cases)
    ]
    readings_df = inputs.readings(spark, write_cdc_topic(tmp_path, inserts)).orderBy(
        "event_id"
    )
    assert tuples(
        readings_df.select("ingestion_lag_seconds", "data_quality_severity")
    ) == [
        (30, "on_time"),
        (31, "delayed"),
        (31, "delayed"),
        (None, "on_time"),
        (-99, "on_time"),
    ]


def test_gold_counts_updates_as_readings_and_ignores_deletes(spark, tmp_path):
    original = make_row(1, "a", 48.000001, 0.0, NOON, 1)
    updated = make_row(1, "a", 48.000002, 6.0, NOON + timedelta(hours=1), 40)
    messages = [
        make_cdc_envelope("c", None, original, NOON),
        {"payload": make_cdc_envelope("u", original, updated, NOON)},
        make_cdc_envelope("d", updated, None, NOON),
        make_cdc_envelope("c", None, make_row(2, "a", None, 6.0, NOON), NOON),
    ]
    assert records(
        gold.select_public_columns(
            inputs.load_device_days(spark, write_cdc_topic(tmp_path, messages))
        )
    ) == [
        {
            "device_id": "a",
            "event_date": date(2026, 3, 8),
            "reading_count": 2,
            "avg_latitude": 48.000002,
            "avg_longitude": 3.0,
            "min_latitude": 48.000001,
            "max_latitude": 48.000002,
            "min_longitude": 0.0,
            "max_longitude": 6.0,
            "first_reading_at": NOON,
            "last_reading_at": NOON + timedelta(hours=1),
            "avg_ingestion_lag_seconds": 20.5,
            "max_ingestion_lag_seconds": 40,
            "on_time_readings": 1,
            "delayed_readings": 1,
            "invalid_location_readings": 0,
            "on_time_pct": 50.0,
        }
    ]


def test_regex_and_json_parser_agree_on_corrupted_envelopes(spark, tmp_path):
    rng = random.Random(0)
    base_row = make_row(12, "unit", -47.25, 0.5, NOON)
    update = make_cdc_envelope(
        "u", base_row | {"id": 11}, base_row | {"firmware": "1.2"}, NOON
    )
    originals = [
        compact(update),
        compact({"payload": update}),
        compact(make_cdc_envelope("d", base_row, None, NOON)),
    ]
    source = {
        "version": "2.7",
        "ts_ms": 5,
        "snapshot": "false",
        "sequence": '["1","2"]',
        "table": "t",
        "xmin": None,
    }
    originals.append(
        compact(
            {"payload": update | {"source": source, "ts_us": 7, "transaction": None}}
        )
    )
    matches_layout = (
        usual_layout.is_match(usual_layout.extract_fields(F.lit(text)))
        for text in originals
    )
    assert all(spark.range(1).select(*matches_layout).first())
    corrupted = [
        text.replace("firmware", name)
        for text in originals
        for name in ("id", "latitude", "\\u0069d", "op")
    ]
    corrupted += [
        text.replace('},"op"', ',"table":"again"},"op"') for text in originals
    ]
    for _ in range(8_000):
        text = rng.choice(originals)
        pos = rng.randrange(len(text) + 1)
        corrupted.append(
            text[:pos]
            + rng.choice(['"', "", "9" * 9, *"{}[],:.-0 e\\\n$é"])
            + text[pos + rng.randrange(2) :]
        )
    topic_df = tables.read_change_topic(
        spark, write_cdc_topic(tmp_path, originals + corrupted)
    )

    parsed_df = envelopes.from_bronze(bronze.parse(topic_df)).drop("record_content")
    assert_same_rows(
        tuples(envelopes.from_topic(topic_df).select(*parsed_df.columns)),
        tuples(parsed_df),
    )
    assert all(
        row["is_readable"] == is_single_json_object(row["msg_value"])
        for row in records(parsed_df)
    )


def is_single_json_object(text: str) -> bool:
    def reject_duplicate_keys(pairs: list) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("a name is repeated")
        return dict(pairs)

    try:
        return isinstance(
            json.loads(text, object_pairs_hook=reject_duplicate_keys), dict
        )
    except ValueError:
        return False


def test_silver_and_rejects_account_for_every_record(spark, odd_tables):
    topic_df = tables.read_change_topic(spark, odd_tables)
    offset_dfs = (
        df.select("topic_partition", "topic_offset")
        for df in (silver.from_topic(topic_df), silver.get_rejected_records(topic_df))
    )
    assert_same_rows(
        sum(map(tuples, offset_dfs), []),
        tuples(topic_df.select("topic_partition", "topic_offset")),
    )


def test_bronze_preserves_full_json_payload(spark, odd_tables):
    payloads = dict(
        run_sql(
            odd_tables,
            "SELECT (topic_partition, topic_offset), msg_value FROM cdc_topic",
        )
    )
    for row in records(ingestion.bronze_ingest(spark, odd_tables)):
        assert json.loads(row["record_content"]) == json.loads(
            payloads[row["topic_partition"], row["topic_offset"]]
        )


def test_bronze_preserves_values_that_variant_would_alter(spark, tmp_path):
    values = ["1e999", "-1E-999", "1234567890" * 5, " 0." + "123" * 20, "9" * 37]
    values += ["[0,1.0000000000000000001e0]", '"\\ud800"']
    payloads = [f'{{"n":{i},"latitude":{value}}}' for i, value in enumerate(values)]
    stored = [
        row["record_content"]
        for row in records(
            ingestion.bronze_ingest(spark, write_cdc_topic(tmp_path, payloads))
        )
    ]
    actual, expected = (
        [json.loads(text, parse_float=Decimal) for text in texts]
        for texts in (stored, payloads)
    )
    assert sorted(actual, key=lambda value: value["n"]) == expected


def test_forwarded_json_has_exactly_the_expected_fields(spark, odd_tables):
    for row in records(ingestion.forward_messages(spark, odd_tables)):
        field_map = {
            "deviceId": "device_id",
            "latitude": "latitude",
            "longitude": "longitude",
            "timestamp": "sent_at",
        }
        assert json.loads(row["msg_value"]) == {
            field: row[column] for field, column in field_map.items()
        }
