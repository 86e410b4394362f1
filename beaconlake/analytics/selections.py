"""Compute dashboard panels for a table of selections in one batch instead of one query per viewer.

Rows are matched to selections with an equi-join. A selection that lists devices is exploded into one join key
per device. A fleet-wide selection is exploded into the date buckets that cover its range: single days near the
boundaries and larger buckets in between, so even very long ranges need few keys. Each data row is exploded into
its device key and one date bucket key per level, so it only joins to selections that share one of those keys.
"""

from datetime import date, datetime
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake import schemas
from beaconlake.analytics import dashboard
from beaconlake.functions import clock
from beaconlake.operators.joins import Lookup
from beaconlake.operators.ranking import top_n_per_group
from beaconlake.sources.scratch import materialize

# Buckets span 1, 256 or 65,536 days. The full supported date range fits in fewer than 256 of the largest.
_LEVELS = range(3)
_FAN_OUT = 256


def _device_key(device: Column) -> Column:
    return F.struct(
        device.alias("_device"),
        F.lit(-1).alias("_level"),
        F.lit(0).cast("bigint").alias("_block"),
    )


def _block_key(bucket: Column, level: int) -> Column:
    return F.struct(
        F.lit("").alias("_device"), F.lit(level).alias("_level"), bucket.alias("_block")
    )


def _block_index(date_col: Column | str, level: int) -> Column:
    return F.floor(F.unix_date(date_col) / _FAN_OUT**level)


def _range_keys(level: int) -> Column:
    """Return keys for buckets at ``level`` that fit in ``first_day..last_day`` but whose parent bucket does not."""

    def is_within_range(bucket: Column, bucket_days: int) -> Column:
        return (bucket * bucket_days >= F.unix_date("first_day")) & (
            (bucket + 1) * bucket_days - 1 <= F.unix_date("last_day")
        )

    def is_maximal_bucket(bucket: Column) -> Column:
        return is_within_range(bucket, _FAN_OUT**level) & ~is_within_range(
            F.floor(bucket / _FAN_OUT), _FAN_OUT ** (level + 1)
        )

    first_bucket = _block_index("first_day", level)
    last_bucket = _block_index("last_day", level)
    boundary_buckets = F.array_union(
        F.sequence(first_bucket, first_bucket + _FAN_OUT),
        F.sequence(last_bucket - _FAN_OUT, last_bucket),
    )
    return F.transform(
        F.filter(boundary_buckets, is_maximal_bucket),
        lambda bucket: _block_key(bucket, level),
    )


@cache
def _selection_join_keys() -> Column:
    device_keys = F.transform(
        F.array_distinct(F.array_compact("device_ids")), _device_key
    )
    return F.coalesce(device_keys, F.concat(*map(_range_keys, _LEVELS)))


def _join_selections(
    df: DataFrame, date_col: Column, selections_df: DataFrame
) -> DataFrame:
    """Join each row to every selection that includes its device and has ``date_col`` in ``first_day..last_day``."""
    selection_lookup = Lookup.of(
        selections_df.select("*", F.inline(_selection_join_keys())).drop("device_ids"),
        "rules",
    )
    join_keys = F.array(
        _device_key(F.col("device_id")),
        *(_block_key(_block_index(date_col, level), level) for level in _LEVELS)
    )
    joined_df = selection_lookup.attach_to(
        df.select("*", F.inline(join_keys)), ["_device", "_level", "_block"]
    )
    return joined_df.where(date_col.between(F.col("first_day"), F.col("last_day")))


def _join_selections_by_event_date(
    df: DataFrame, selections_df: DataFrame
) -> DataFrame:
    last_day = F.coalesce("end_date", "start_date").alias("last_day")
    ranges_df = selections_df.select(
        "selection_id", "device_ids", F.col("start_date").alias("first_day"), last_day
    )
    return _join_selections(df, F.col("event_date"), ranges_df)


def _count_live_readings(silver_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    ingested_at = F.col("ingested_at")
    window_start = F.col("as_of") - clock.seconds(dashboard.LIVE_WINDOW_SECONDS)
    open_ranges_df = selections_df.select(
        "selection_id",
        "device_ids",
        window_start.alias("since"),
        window_start.cast("date").alias("first_day"),
        clock.date_literal(date.max).alias("last_day"),
    )
    min_as_of = clock.at(selections_df.agg(F.min("as_of")).first()[0] or datetime.max)
    readings_df = silver_df.select("device_id", ingested_at, *schemas.TOPIC_POSITION)
    recent_df = readings_df.where(
        ingested_at >= min_as_of - clock.seconds(dashboard.LIVE_WINDOW_SECONDS)
    )
    live_df = _join_selections(
        recent_df, ingested_at.cast("date"), open_ranges_df
    ).where(ingested_at >= F.col("since"))
    return live_df.groupBy("selection_id").agg(F.count("*").alias("live_count"))


def compute_kpis(
    silver_df: DataFrame, gold_df: DataFrame, selections_df: DataFrame
) -> DataFrame:
    """Return one row of KPIs and the live reading count per selection, including selections with no matches."""
    device_days_df = gold_df.select(
        "device_id",
        "event_date",
        "reading_count",
        "on_time_readings",
        "avg_ingestion_lag_seconds",
    )
    kpis_df = (
        _join_selections_by_event_date(device_days_df, selections_df)
        .groupBy("selection_id")
        .agg(*dashboard.kpi_aggregates())
    )
    return (
        selections_df.select("selection_id")
        .join(kpis_df, "selection_id", "left")
        .join(_count_live_readings(silver_df, selections_df), "selection_id", "left")
        .fillna(0, ["total_devices", "live_count"])
    )


def build_gold_panels(gold_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Return the union of five panels for each selection. ``item`` holds the panel's date, severity or device.

    Gold is scanned once, filtered to the overall date range of the selections.
    """
    last_day = F.coalesce("end_date", "start_date")
    date_bounds = selections_df.agg(
        F.unix_date(F.min("start_date")), F.unix_date(F.max(last_day))
    ).first()
    in_date_range = F.col("event_date").between(
        *(F.date_from_unix_date(F.lit(day).cast("int")) for day in date_bounds)
    )
    device_days_df = materialize(
        _join_selections_by_event_date(gold_df.where(in_date_range), selections_df),
        "selected-days",
    )
    key = "selection_id"

    trend_df = device_days_df.groupBy(key, "event_date").agg(
        F.sum("reading_count").alias("readings")
    )
    most_delayed_df = top_n_per_group(
        dashboard.find_devices_with_issues(device_days_df, key),
        [key],
        dashboard.order_by_measure_desc("delayed"),
        dashboard.TOP_DEVICES_LIMIT,
        "device_rank",
    )
    metric_cols = ("avg_lag_s", "on_time_pct", "last_seen")
    panels = {
        "reading_trend": (trend_df, "event_date", "readings"),
        "quality_breakdown": (
            dashboard.compute_severity_shares(device_days_df, key),
            "status",
            "reading_count",
        ),
        "device_positions": (
            dashboard.compute_mean_positions(device_days_df, key),
            "device_id",
            "total_readings",
            "lat",
            "lon",
        ),
        "device_summary": (
            dashboard.compute_device_metrics(device_days_df, key),
            "device_id",
            "readings",
            *metric_cols,
        ),
        "worst_offenders": (most_delayed_df, "device_id", "delayed", "on_time_pct"),
    }
    panel_dfs = []
    for name, (panel_df, item_col, count_col, *extra_cols) in panels.items():
        common_cols = {
            "panel": F.lit(name),
            "item": F.col(item_col).cast("string"),
            "readings": F.col(count_col),
        }
        panel_dfs.append(
            panel_df.withColumns(common_cols).select(key, *common_cols, *extra_cols)
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), panel_dfs)


def get_top_devices(
    gold_df: DataFrame,
    selections_df: DataFrame,
    limit: int = dashboard.TOP_DEVICES_LIMIT,
) -> DataFrame:
    """Return the top devices by reading count for each selection."""
    matched_df = _join_selections_by_event_date(
        gold_df.select("device_id", "event_date", "reading_count"), selections_df
    )
    totals_df = matched_df.groupBy("selection_id", "device_id").agg(
        F.sum("reading_count").alias("total_readings")
    )
    ranked_df = top_n_per_group(
        totals_df,
        ["selection_id"],
        dashboard.order_by_measure_desc("total_readings"),
        limit,
        "device_rank",
    )
    return ranked_df.select(
        "selection_id", "device_rank", "device_id", "total_readings"
    )


def latest_events(
    silver_df: DataFrame,
    selections_df: DataFrame,
    limit: int = dashboard.LATEST_EVENTS_LIMIT,
) -> DataFrame:
    """Return the latest readings for each selection."""
    output_cols = [
        "event_id",
        "device_id",
        "event_timestamp",
        "latitude",
        "longitude",
        "cdc_operation",
    ]
    matched_df = _join_selections_by_event_date(
        silver_df.select(
            *dict.fromkeys([*output_cols, *dashboard.RECENCY_COLUMNS, "event_date"])
        ),
        selections_df,
    )
    latest_df = top_n_per_group(
        matched_df,
        ["selection_id"],
        dashboard.order_by_recency(),
        limit,
        "list_position",
    )
    return latest_df.select("selection_id", "list_position", *output_cols)
