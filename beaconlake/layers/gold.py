"""Gold layer: counts, coordinate ranges, ingestion lag and on-time rate per device and UTC day.

The stored table also keeps the sums behind its rounded means, so a day can be updated incrementally without
rescanning Silver, and each day's latest ingestion time, so readers can prune Silver partitions.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import quality
from beaconlake.functions.numbers import percentage, rounded_ratio
from beaconlake.operators import measures
from beaconlake.sources.warehouse import Table

KEYS = ("device_id", "event_date")

COLUMNS = {
    "device_id": "string",
    "event_date": "date",
    "reading_count": "bigint",
    "avg_latitude": "double",
    "avg_longitude": "double",
    "min_latitude": "double",
    "max_latitude": "double",
    "min_longitude": "double",
    "max_longitude": "double",
    "first_reading_at": "timestamp_ntz",
    "last_reading_at": "timestamp_ntz",
    "avg_ingestion_lag_seconds": "double",
    "max_ingestion_lag_seconds": "bigint",
    "on_time_readings": "bigint",
    "delayed_readings": "bigint",
    "invalid_location_readings": "bigint",
    "on_time_pct": "double",
}

_AGGREGATE_STATE_COLUMNS = {
    "latitude_micros": "double",
    "latitude_rest": "double",
    "longitude_micros": "double",
    "longitude_rest": "double",
    "lag_sum": "decimal(28,0)",
    "lag_count": "bigint",
    "last_ingested_at": "timestamp_ntz",
}


def lag_measures() -> measures.Measures:
    """Return the sum and count of non-null lags.

    The sum is a decimal because clocks reset to 1970 would overflow a 64-bit sum in a large fleet.
    """
    lag = F.col("ingestion_lag_seconds")
    return {
        "lag_sum": measures.total(lag.cast("decimal(18,0)")),
        "lag_count": measures.count(lag.isNotNull()),
    }


def mean_lag() -> Column:
    """Return the unrounded mean lag from ``lag_sum`` and ``lag_count``, or null if all lags are null."""
    return F.try_divide(F.col("lag_sum").cast("double"), "lag_count")


def _coordinate_measures(name: str) -> measures.Measures:
    """Return the sum, min and max measures for a coordinate column.

    Devices report whole microdegrees, which sum exactly in any order. Higher-precision values are summed separately.
    """
    degrees = F.col(name)
    micros = F.rint(degrees * 1e6)
    is_whole = (micros / 1e6 == degrees) & (F.abs(degrees) < 1e6)
    return {
        f"{name}_micros": measures.total(F.when(is_whole, micros).otherwise(0.0)),
        f"{name}_rest": measures.total(F.when(is_whole, 0.0).otherwise(degrees)),
        f"min_{name}": measures.least(degrees),
        f"max_{name}": measures.greatest(degrees),
    }


@cache
def _measures() -> measures.Measures:
    severity = F.col("data_quality_severity")
    return {
        "reading_count": measures.count(),
        **_coordinate_measures("latitude"),
        **_coordinate_measures("longitude"),
        "first_reading_at": measures.least(F.col("event_timestamp")),
        "last_reading_at": measures.greatest(F.col("event_timestamp")),
        "last_ingested_at": measures.greatest(F.col("ingested_at")),
        **lag_measures(),
        "max_ingestion_lag_seconds": measures.greatest(F.col("ingestion_lag_seconds")),
        **{
            f"{name}_readings": measures.count(severity == name)
            for name in quality.SEVERITIES
        },
    }


def _coordinate_mean(name: str) -> Column:
    micros = F.col(f"{name}_micros")
    remainder = F.col(f"{name}_rest")
    count = F.col("reading_count")
    return F.when(remainder == 0, F.round(micros / count) / 1e6).otherwise(
        F.round((micros / 1e6 + remainder) / count, 6)
    )


@cache
def _means() -> dict[str, Column]:
    return {
        "avg_latitude": _coordinate_mean("latitude"),
        "avg_longitude": _coordinate_mean("longitude"),
        "avg_ingestion_lag_seconds": rounded_ratio(
            F.col("lag_sum"), F.col("lag_count"), 2
        ),
        "on_time_pct": percentage(F.col("on_time_readings"), F.col("reading_count"), 2),
    }


def _with_means(aggregates: DataFrame) -> DataFrame:
    return aggregates.withColumns(_means()).select(*TABLE.columns)


def from_silver(silver: DataFrame) -> DataFrame:
    """Aggregate Silver into the stored Gold schema, with one shuffle after map-side partial aggregation."""
    return _with_means(measures.summarize(silver, KEYS, _measures()))


def _merge_aggregates(days: DataFrame) -> DataFrame:
    """Merge partial Gold aggregates into one row per device and day."""
    return _with_means(measures.merge(days, KEYS, _measures()))


TABLE = Table(
    "analytics",
    "gold_daily_device_metrics",
    COLUMNS | _AGGREGATE_STATE_COLUMNS,
    partition_by="event_date",
    sort_by=("device_id",),
    fold=_merge_aggregates,
)


def select_public_columns(gold: DataFrame) -> DataFrame:
    """Select the public Gold columns, dropping the internal aggregate state."""
    return gold.select(*COLUMNS)


def with_merge_action(gold: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the public Gold columns plus the ``merge_action`` the Silver ``batch`` caused for each device-day."""
    added_count = F.col("added")
    action = (
        F.when(added_count.isNull(), "unchanged")
        .when(added_count == F.col("reading_count"), "inserted")
        .otherwise("updated")
    )
    batch_counts = batch.groupBy(*KEYS).agg(F.count("*").alias("added"))
    return gold.join(batch_counts, list(KEYS), "left").select(
        *COLUMNS, action.alias("merge_action")
    )
