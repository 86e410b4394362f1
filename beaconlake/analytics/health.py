"""Pipeline health reports: completeness, latency and schema drift of the topics and the source table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake import schemas
from beaconlake.functions import clock, json_values, quality
from beaconlake.functions.numbers import percentage
from beaconlake.layers import bronze, changes, envelopes, silver
from beaconlake.operators import measures
from beaconlake.operators.fence import optimizer_barrier
from beaconlake.operators.ranking import percentiles
from beaconlake.operators.spans import merge_spans
from beaconlake.operators.timeline import Timeline
from beaconlake.sources.scratch import materialize_with_metrics

STALL_THRESHOLD_SECONDS = clock.MINUTE

_OPERATION_NAMES = {
    envelopes.SNAPSHOT: "snapshot",
    envelopes.INSERT: "insert",
    envelopes.UPDATE: "update",
    envelopes.DELETE: "delete",
}

_LEVELS_PER_PASS = 3


def count_operations(records: DataFrame) -> DataFrame:
    """Count records, distinct row ids and records that reach Silver, per day and CDC operation."""
    operation = F.when(F.col("msg_value").isNull(), "tombstone").when(
        ~F.col("is_readable"), "unreadable"
    )
    for code, name in _OPERATION_NAMES.items():
        operation = operation.when(F.col("cdc_operation") == code, name)
    return (
        envelopes.from_topic(records)
        .groupBy(_append_date(), operation.otherwise("other").alias("operation"))
        .agg(
            F.count("*").alias("record_count"),
            F.countDistinct(F.coalesce("event_id", "before_id")).alias("id_count"),
            F.count_if(silver.is_reading()).alias("silver_count"),
        )
    )


def _append_date() -> Column:
    return F.col("appended_at").cast("date").alias("append_date")


def detect_schema_drift(bronze_df: DataFrame) -> DataFrame:
    """List every JSON path and type in the envelopes, with its record count and first- and last-seen times.

    There are few distinct schemas, so records are grouped by schema and only one sample of each is traversed.
    """
    stats_columns = ("record_count", "first_seen_at", "last_seen_at")
    envelope = F.col("envelope")
    fields_df = (
        bronze_df.withColumn("envelope", envelopes.unwrap(F.col("record_content")))
        .groupBy(F.md5(F.schema_of_variant(envelope)).alias("shape"))
        .agg(
            F.count("*").alias("record_count"),
            F.min("appended_at").alias("first_seen_at"),
            F.max("appended_at").alias("last_seen_at"),
            F.any_value(envelope).alias("unopened"),
        )
        .withColumns(
            {
                "json_path": F.lit(None).cast("string"),
                "json_type": F.lit(None).cast("string"),
            }
        )
    )
    has_nested_objects = True
    while has_nested_objects:
        for _ in range(_LEVELS_PER_PASS):
            fields_df = _expand_nested_objects(fields_df, ["shape", *stats_columns])
        fields_df, metrics = materialize_with_metrics(
            fields_df, "members", objects=F.count("unopened")
        )
        has_nested_objects = metrics["objects"] > 0

    # Field names containing dots can produce the same path twice, so deduplicate to count each record once.
    schema_paths_df = (
        fields_df.where(F.col("json_path").isNotNull()).drop("unopened").distinct()
    )
    return schema_paths_df.groupBy("json_path", "json_type").agg(
        F.sum("record_count").alias("record_count"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )


def _expand_nested_objects(
    fields_df: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    """Flatten one nesting level, keeping existing rows and adding one per field of each ``unopened`` object."""

    def build_row(path: Column, json_type: Column, nested_object: Column) -> Column:
        return F.struct(
            path.alias("json_path"),
            json_type.alias("json_type"),
            nested_object.alias("unopened"),
        )

    def build_child_row(entry: Column) -> Column:
        json_type = json_values.type_name(entry["value"])
        return build_row(
            F.concat_ws(".", "json_path", entry["key"]),
            json_type,
            F.when(json_type == "object", entry["value"]),
        )

    parent = F.array(
        build_row(F.col("json_path"), F.col("json_type"), F.lit(None).cast("variant"))
    )
    children = F.transform(
        F.map_entries(F.col("unopened").cast("map<string, variant>")), build_child_row
    )
    return fields_df.select(
        *passthrough_columns, F.inline(F.coalesce(F.concat(parent, children), parent))
    )


def find_binary_coordinates(records: DataFrame) -> DataFrame:
    """Find CDC records with a coordinate encoded as a binary decimal, and return both coordinates decoded."""
    envelope = F.col("envelope")

    def is_binary(name: str) -> Column:
        return json_values.is_object(envelope, f"$.after.{name}")

    def decode_coordinate(name: str) -> Column:
        scale = json_values.to_long(
            json_values.raw_text_at(envelope, f"$.after.{name}.scale")
        )
        decoded = json_values.decode_binary_decimal(
            scale, json_values.text_at(envelope, f"$.after.{name}.value")
        )
        return F.coalesce(name, decoded).alias(name)

    missing_location_df = envelopes.from_topic(records).where(
        F.col("has_after") & quality.is_missing_location()
    )
    parsed_df = optimizer_barrier(
        bronze.parse(missing_location_df).withColumn(
            "envelope", envelopes.unwrap(F.col("record_content"))
        )
    )
    return parsed_df.where(is_binary("latitude") | is_binary("longitude")).select(
        *schemas.TOPIC_POSITION,
        "event_id",
        "device_id",
        decode_coordinate("latitude"),
        decode_coordinate("longitude"),
    )


def run_source_checks(df: DataFrame) -> DataFrame:
    """Check the operational table for nulls, invalid values and duplicate readings, returning one row per check."""
    value_checks = {
        f"{name}_null": F.col(name).isNull() for name in schemas.ROW_VALUES
    } | {
        "latitude_range": ~F.col("latitude").between(-90, 90),
        "longitude_range": ~F.col("longitude").between(-180, 180),
        "ingested_before_event": F.col("ingested_at") < F.col("event_timestamp"),
    }
    # Timeline keys can't be null. Rows without a device get an empty key and a null time, so are never duplicates.
    readings_df = df.select(
        "id",
        F.coalesce("device_id", F.lit("")).alias("device"),
        F.when(F.col("device_id").isNotNull(), F.col("event_timestamp")).alias("time"),
    )
    with_previous_df = (
        Timeline.of(readings_df, ["device"], ["time", "id"]).with_previous().rows
    )
    duplicate_checks = {"duplicate_reading": F.col("time") == F.col("previous.time")}
    return _count_violations(df, value_checks).unionByName(
        _count_violations(with_previous_df, duplicate_checks)
    )


def _count_violations(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    check_results = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.count("*").alias("rows_tested"),
            F.count_if(condition).alias("failures"),
            F.min(F.when(condition, F.col("id"))).alias("first_failing_id"),
        )
        for name, condition in failure_conditions.items()
    )
    report_df = df.agg(F.array(*check_results).alias("outcomes")).select(
        F.inline("outcomes")
    )
    return report_df.withColumn("passed", F.col("failures") == 0)


def audit_offsets(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Report the offset range and offset gaps, which indicate lost records, per topic and partition.

    Offsets are first packed into 64-bit bitmaps. A gap is a run of zeros between set bits, or lies between bitmaps.
    """
    topic_dfs = (
        df.select(F.lit(topic).alias("topic"), *schemas.TOPIC_POSITION)
        for topic, df in topics.items()
    )
    keys = ["topic", "topic_partition"]
    offset = F.col("topic_offset")
    range_measures = {
        "record_count": measures.count(),
        "first_offset": measures.least(offset),
        "last_offset": measures.greatest(offset),
    }
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), offset.bitwiseAND(63).cast("int")
    )
    offsets_df = reduce(DataFrame.unionByName, topic_dfs).withColumn(
        "word", F.shiftright(offset, 6)
    )
    bitmaps_df = measures.summarize(
        offsets_df,
        [*keys, "word"],
        range_measures | {"bits": measures.bit_or(bit_mask)},
    )

    inner_gaps = F.transform(
        F.regexp_extract_all(F.bin("bits"), F.lit("(0+)1")),
        lambda zeros: F.length(zeros),
    )
    leading_gap = F.coalesce(
        F.col("first_offset") - F.col("previous.last_offset") - 1, F.lit(0)
    )
    gap_measures = {
        "gap_count": measures.total(F.size(inner_gaps) + (leading_gap > 0).cast("int")),
        "missing_offsets": measures.total(
            F.aggregate(inner_gaps, leading_gap, lambda acc, gap: acc + gap)
        ),
        "largest_gap": measures.greatest(
            F.greatest(F.array_max(inner_gaps), leading_gap)
        ),
    }
    with_previous_df = Timeline.of(bitmaps_df, keys, ["word"]).with_previous().rows
    return measures.merge(
        with_previous_df.withColumns(
            {name: measure.value for name, measure in gap_measures.items()}
        ),
        keys,
        range_measures | gap_measures,
    )


def compute_partition_load(records: DataFrame) -> DataFrame:
    """Count records, bytes and keys per topic partition, with the hottest key's share (skew rebalancing can't fix)."""
    key = F.col("msg_key")
    record_count = F.col("records")
    per_key_df = records.groupBy("topic_partition", key).agg(
        F.count("*").alias("records"),
        F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias("bytes"),
    )
    hot_key = F.min(
        F.when(
            key.isNotNull(), F.struct((-record_count).alias("rank"), key, record_count)
        )
    )
    return per_key_df.groupBy("topic_partition").agg(
        F.sum(record_count).alias("record_count"),
        F.sum("bytes").alias("value_bytes"),
        F.count(key).alias("key_count"),
        hot_key["msg_key"].alias("busiest_key"),
        percentage(hot_key["records"], F.sum(record_count)).alias("busiest_key_pct"),
    )


def compute_stage_latency(records: DataFrame) -> DataFrame:
    """Compute exact daily insert latency percentiles, in milliseconds, for the landing, capture and publish stages."""
    stages = {
        "landing": ("event_timestamp", "ingested_at"),
        "capture": ("source_captured_at", "cdc_processed_at"),
        "publish": ("cdc_processed_at", "appended_at"),
    }
    latencies = (
        (clock.epoch_millis(F.col(end)) - clock.epoch_millis(F.col(start))).alias(stage)
        for stage, (start, end) in stages.items()
    )
    inserts_df = envelopes.from_topic(records).where(
        F.col("cdc_operation") == envelopes.INSERT
    )
    samples_df = inserts_df.select(_append_date(), *latencies).unpivot(
        "append_date", list(stages), "hop", "latency"
    )
    percentile_levels = {"p50_ms": 50, "p95_ms": 95, "max_ms": 100}
    return percentiles(
        samples_df, ["append_date", "hop"], "latency", "sample_count", percentile_levels
    )


def summarize_late_arrivals(readings: DataFrame) -> DataFrame:
    """Count readings by event date and days taken to reach the CDC topic, with cumulative completeness."""
    days_late = F.datediff(F.col("appended_at").cast("date"), "event_date").alias(
        "days_late"
    )
    arrivals_df = readings.groupBy("event_date", days_late).agg(
        F.count("*").alias("reading_count"),
        F.countDistinct("device_id").alias("device_count"),
    )
    date_window = Window.partitionBy("event_date")
    running_total = F.sum("reading_count").over(date_window.orderBy("days_late"))
    daily_total = F.sum("reading_count").over(date_window)
    return arrivals_df.withColumn(
        "complete_pct", percentage(running_total, daily_total)
    )


def detect_capture_stalls(
    change_log: DataFrame, threshold_seconds: int = STALL_THRESHOLD_SECONDS
) -> DataFrame:
    """Find periods in which CDC lag exceeded ``threshold_seconds``, ignoring snapshots and redeliveries.

    A stall with a single delayed change may instead be a redelivery whose original delivery was lost.
    """
    changed_at = F.col("changed_at")
    captured_at = F.col("captured_at")
    delayed_df = (
        change_log.where(F.col("cdc_operation") != envelopes.SNAPSHOT)
        .groupBy(*changes.DEDUP_KEYS)
        .agg(F.min("cdc_processed_at").alias("captured_at"))
        .where(captured_at - changed_at > clock.seconds(threshold_seconds))
    )
    # Delays that start in the same time bucket always overlap, so pre-aggregate and sort only one row per bucket.
    buckets_df = delayed_df.groupBy(
        F.floor(clock.epoch_seconds(changed_at) / threshold_seconds)
    ).agg(
        F.min(changed_at).alias("started_at"),
        F.max(captured_at).alias("ended_at"),
        F.count("*").alias("changes"),
        F.max(clock.millis_between(changed_at, captured_at)).alias("wait_ms"),
    )
    stall_measures = {
        "delayed_changes": measures.total(F.col("changes")),
        "longest_wait_ms": measures.greatest(F.col("wait_ms")),
    }
    return merge_spans(buckets_df, [], 0, **stall_measures)
