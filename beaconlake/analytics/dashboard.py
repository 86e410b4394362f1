"""Dashboard panel queries. Two read Silver; all the others read the much smaller Gold table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake import schemas
from beaconlake.functions import clock, quality
from beaconlake.functions.numbers import percentage, rounded_ratio
from beaconlake.operators.ranking import top_n
from beaconlake.operators.timeline import with_row_number
from beaconlake.sources.scratch import materialize

LIVE_WINDOW_SECONDS = 5 * clock.MINUTE
TOP_DEVICES_LIMIT = 10
LATEST_EVENTS_LIMIT = 300

# Sort keys for ordering readings by recency. The topic position is only a deterministic tiebreaker.
RECENCY_COLUMNS = (
    "event_timestamp",
    "event_id",
    "cdc_processed_at",
    *schemas.TOPIC_POSITION,
)

# Maps each status in the health chart to the Gold column summed for it.
_HEALTH_COUNT_COLUMNS = {
    "On-Time": "on_time_readings",
    "Delayed": "delayed_readings",
    "Invalid Location": "invalid_location_readings",
}

_MAX_IN_LIST_SIZE = 200


@dataclass(frozen=True)
class Selection:
    """Dashboard device and date filters. ``devices=None`` selects all devices; an empty list selects none.

    Both dates are inclusive. A ``start`` without an ``end`` (a partially picked range) selects that single day.
    """

    devices: Sequence[str] | None = None
    start: date | None = None
    end: date | None = None

    def of_devices(self, df: DataFrame) -> DataFrame:
        """Filter to the selected devices, using predicate pushdown for short lists and a semi-join for long ones."""
        if self.devices is None:
            return df
        if len(self.devices) <= _MAX_IN_LIST_SIZE:
            return df.where(F.col("device_id").isin(list(self.devices)))
        devices_df = df.sparkSession.createDataFrame(
            pa.table({"device_id": pa.array(self.devices, pa.string())})
        )
        return df.join(devices_df, "device_id", "left_semi").select(*df.columns)

    def of(self, df: DataFrame) -> DataFrame:
        """Apply the filters to Silver or Gold. The date filter enables partition pruning on stored tables."""
        if self.start is not None:
            df = df.where(
                F.col("event_date").between(
                    clock.date_literal(self.start),
                    clock.date_literal(self.end or self.start),
                )
            )
        elif self.end is not None:
            df = df.where(F.col("event_date") <= clock.date_literal(self.end))
        return self.of_devices(df)


SELECT_ALL = Selection()


def order_by_recency() -> list[Column]:
    return [F.desc_nulls_last(name) for name in RECENCY_COLUMNS]


def order_by_measure_desc(measure: str) -> list[Column]:
    """Return a descending sort order on ``measure``, with device id as a deterministic tiebreaker."""
    return [F.desc(measure), F.asc("device_id")]


def _mean_of_daily_lags() -> Column:
    daily_lag = F.col("avg_ingestion_lag_seconds")
    return rounded_ratio(F.sum(daily_lag.cast("decimal(18,2)")), F.count(daily_lag), 2)


def _on_time_pct(decimal_places: int) -> Column:
    return percentage(
        F.sum("on_time_readings"), F.sum("reading_count"), decimal_places
    ).alias("on_time_pct")


def _total_readings() -> Column:
    return F.sum("reading_count").alias("total_readings")


def kpi_aggregates() -> list[Column]:
    """Return KPI aggregates for Gold. Lag is averaged over device-days, and the on-time rate over readings."""
    return [
        F.countDistinct("device_id").alias("total_devices"),
        _total_readings(),
        _mean_of_daily_lags().alias("avg_lag_seconds"),
        _on_time_pct(2),
    ]


def get_device_options(gold: DataFrame) -> DataFrame:
    """Return each distinct device with its position in the sorted filter list."""
    devices_df = materialize(gold.select("device_id").distinct(), "devices")
    return with_row_number(devices_df, ["device_id"], "list_position", first=1)


def get_date_bounds(gold: DataFrame) -> DataFrame:
    """Return the minimum and maximum dates for the date filter, or nulls if there is no data."""
    return gold.agg(
        F.min("event_date").alias("min_date"), F.max("event_date").alias("max_date")
    )


def kpi_row(gold: DataFrame, selection: Selection = SELECT_ALL) -> DataFrame:
    """Return one row with the device count, reading count, mean lag and on-time rate."""
    return selection.of(gold).agg(*kpi_aggregates())


def _live_window_start(now: datetime | None) -> Column:
    return (clock.now() if now is None else clock.at(now)) - clock.seconds(
        LIVE_WINDOW_SECONDS
    )


def live_count(
    silver: DataFrame, now: datetime | None = None, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count the selected devices' readings ingested since five minutes before ``now``, regardless of event date."""
    live_df = selection.of_devices(silver).where(
        F.col("ingested_at") >= _live_window_start(now)
    )
    return live_df.agg(F.count("*").alias("live_count"))


def get_live_event_dates(
    gold: DataFrame, now: datetime | None = None, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the event dates of the Silver partitions that ``live_count`` needs to scan."""
    return (
        selection.of_devices(gold)
        .where(F.col("last_ingested_at") >= _live_window_start(now))
        .select("event_date")
    )


def reading_trend(gold: DataFrame, selection: Selection = SELECT_ALL) -> DataFrame:
    """Return daily reading counts, oldest first. The unpartitioned window only processes one row per day."""
    daily_df = selection.of(gold).groupBy("event_date").agg(_total_readings())
    return daily_df.withColumn(
        "day_position", F.row_number().over(Window.orderBy("event_date"))
    )


def top_devices(
    gold: DataFrame, selection: Selection = SELECT_ALL, limit: int = TOP_DEVICES_LIMIT
) -> DataFrame:
    """Return the top devices by reading count. ``chart_position`` reverses ``device_rank`` for the bar chart."""
    totals_df = selection.of(gold).groupBy("device_id").agg(_total_readings())
    ranked_df = top_n(
        totals_df, order_by_measure_desc("total_readings"), limit, "device_rank"
    )
    max_rank = F.max("device_rank").over(Window.partitionBy())
    return ranked_df.withColumn("chart_position", max_rank + 1 - F.col("device_rank"))


def compute_mean_positions(gold: DataFrame, *keys: str) -> DataFrame:
    """Compute the reading count and the mean of the daily mean positions, grouped by ``keys`` and device."""
    position_aggs = F.avg("avg_latitude").alias("lat"), F.avg("avg_longitude").alias(
        "lon"
    )
    return gold.groupBy(*keys, "device_id").agg(*position_aggs, _total_readings())


def device_positions(gold: DataFrame, selection: Selection = SELECT_ALL) -> DataFrame:
    """Return the mean positions of the selected devices, ordered by descending reading count."""
    return compute_mean_positions(selection.of(gold)).orderBy(
        *order_by_measure_desc("total_readings")
    )


def compute_device_metrics(gold: DataFrame, *keys: str) -> DataFrame:
    """Compute the reading count, mean lag, on-time rate and last-seen time, grouped by ``keys`` and device."""
    return gold.groupBy(*keys, "device_id").agg(
        F.sum("reading_count").alias("readings"),
        _mean_of_daily_lags().alias("avg_lag_s"),
        _on_time_pct(1),
        F.max("last_reading_at").alias("last_seen"),
    )


def device_summary(gold: DataFrame, selection: Selection = SELECT_ALL) -> DataFrame:
    """Return metrics for the selected devices, ordered by descending reading count."""
    return compute_device_metrics(selection.of(gold)).orderBy(
        *order_by_measure_desc("readings")
    )


def compute_severity_shares(gold: DataFrame, *keys: str) -> DataFrame:
    """Compute the reading count and percentage per severity within ``keys``, omitting groups with no readings."""
    status_counts = (
        F.sum(column).alias(status) for status, column in _HEALTH_COUNT_COLUMNS.items()
    )
    totals_df = (
        gold.groupBy(*keys)
        .agg(_total_readings(), *status_counts)
        .where(F.col("total_readings") > 0)
    )
    share = percentage(F.col("reading_count"), F.col("total_readings")).alias(
        "share_pct"
    )
    unpivoted_df = totals_df.unpivot(
        [*keys, "total_readings"],
        list(_HEALTH_COUNT_COLUMNS),
        "status",
        "reading_count",
    )
    return unpivoted_df.select(*keys, "status", "reading_count", share)


def quality_breakdown(gold: DataFrame, selection: Selection = SELECT_ALL) -> DataFrame:
    """Return the severity distribution of the selected readings."""
    return compute_severity_shares(selection.of(gold))


def find_devices_with_issues(gold: DataFrame, *keys: str) -> DataFrame:
    """Find devices with at least one delayed or invalid-location reading, grouped by ``keys``."""
    devices_df = gold.groupBy(*keys, "device_id").agg(
        F.sum("delayed_readings").alias("delayed"),
        F.sum("invalid_location_readings").alias("invalid_location"),
        _on_time_pct(1),
    )
    return devices_df.where(F.col("delayed") + F.col("invalid_location") > 0)


def worst_offenders(
    gold: DataFrame, selection: Selection = SELECT_ALL, limit: int = TOP_DEVICES_LIMIT
) -> DataFrame:
    """Return the top selected devices with data quality issues, ranked by delayed reading count."""
    return top_n(
        find_devices_with_issues(selection.of(gold)),
        order_by_measure_desc("delayed"),
        limit,
        "device_rank",
    )


def event_columns() -> list[Column | str]:
    """Return the Silver projection used by the event explorer and its CSV export."""
    status = quality.status_label(F.col("data_quality_severity")).alias("status")
    return [
        "device_id",
        "event_timestamp",
        "latitude",
        "longitude",
        "ingestion_lag_seconds",
        status,
        "cdc_operation",
    ]


def latest_events(
    silver: DataFrame,
    selection: Selection = SELECT_ALL,
    limit: int = LATEST_EVENTS_LIMIT,
) -> DataFrame:
    """Return the latest readings with status labels for the event explorer."""
    latest_df = top_n(selection.of(silver), order_by_recency(), limit, "list_position")
    return latest_df.select("list_position", *event_columns())


def get_latest_event_dates(
    gold: DataFrame, selection: Selection = SELECT_ALL, limit: int = LATEST_EVENTS_LIMIT
) -> DataFrame:
    """Return the event dates of the Silver partitions that ``latest_events`` needs to scan."""
    newer_count = F.sum("total_readings").over(
        Window.orderBy(F.desc("event_date"))
    ) - F.col("total_readings")
    return (
        reading_trend(gold, selection)
        .withColumn("newer", newer_count)
        .where(F.col("newer") < limit)
        .select("event_date")
    )
