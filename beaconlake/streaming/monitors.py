"""Live fleet views built from the change topic. Each has a streaming query that maintains a table, and a reader.

Each reading is first mapped to a single-reading row in the table's schema. The table's ``fold`` function can then
both pre-aggregate a micro-batch before it is written and merge the stored batches.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beaconlake import schemas
from beaconlake.analytics.dashboard import LIVE_WINDOW_SECONDS
from beaconlake.functions import clock, quality
from beaconlake.layers import gold, silver
from beaconlake.sources.topics import CONTINUOUS, TriggerConfig, Topic
from beaconlake.sources.warehouse import Table, Warehouse, cached
from beaconlake.streaming.batches import consume

SERIES_SECONDS = 5 * clock.MINUTE
ALERT_MIN_READINGS = 5
SILENT_AFTER_SECONDS = 72 * clock.HOUR

_STEP_SECONDS = 30
_STEPS_PER_WINDOW = LIVE_WINDOW_SECONDS // _STEP_SECONDS
_WINDOWS_PER_BLOCK = 40

_SERIES_COLUMNS = {
    "device_id": "string",
    "window_start": "timestamp_ntz",
    "reading_count": "bigint",
    "avg_latitude": "double",
    "avg_longitude": "double",
    "avg_lag_seconds": "double",
    "delayed_readings": "bigint",
}
_SERIES_SUM_COLUMNS = {
    "latitude_sum": "double",
    "longitude_sum": "double",
    "lag_sum": "decimal(28,0)",
    "lag_count": "bigint",
}


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _aggregate_series(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("device_id", "window_start", "period")
    avg_columns = {
        f"avg_{name}": F.col(f"{name}_sum") / F.col("reading_count")
        for name in ("latitude", "longitude")
    }
    totals = grouped.agg(
        *_sum_columns("reading_count", "delayed_readings", *_SERIES_SUM_COLUMNS)
    )
    return totals.withColumns(avg_columns | {"avg_lag_seconds": gold.mean_lag()})


def _aggregate_device_hours(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("device_id", "hour_start", "period")
    reading_count = F.col("reading_count")
    totals = grouped.agg(
        *_sum_columns("reading_count", "delayed_readings"),
        F.max("max_lag_seconds").alias("max_lag_seconds"),
    )
    return totals.withColumn(
        "is_alert",
        (reading_count >= ALERT_MIN_READINGS)
        & (2 * F.col("delayed_readings") > reading_count),
    )


def _aggregate_presence(rows: DataFrame) -> DataFrame:
    return rows.groupBy("device_id", "block", "period").agg(
        F.bit_or("windows").alias("windows")
    )


def _aggregate_arrivals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("first_window").agg(*_sum_columns("live_count"))


def _aggregate_last_positions(rows: DataFrame) -> DataFrame:
    latest_position = F.max(
        F.struct("last_seen", *schemas.TOPIC_POSITION, "latitude", "longitude")
    ).alias("newest")
    devices = rows.groupBy("device_id").agg(
        latest_position, *_sum_columns("reading_count")
    )
    return devices.select("device_id", "newest.*", "reading_count")


SERIES = Table(
    "live",
    "device_series",
    _SERIES_COLUMNS | _SERIES_SUM_COLUMNS | {"period": "bigint"},
    partition_by="period",
    sort_by=("device_id", "window_start"),
    fold=_aggregate_series,
)

DEVICE_HOURS = Table(
    "live",
    "device_hours",
    {
        "device_id": "string",
        "hour_start": "timestamp_ntz",
        "reading_count": "bigint",
        "delayed_readings": "bigint",
        "max_lag_seconds": "bigint",
        "is_alert": "boolean",
        "period": "bigint",
    },
    partition_by="period",
    sort_by=("is_alert",),
    fold=_aggregate_device_hours,
)

PRESENCE = Table(
    "live",
    "device_presence",
    {"device_id": "string", "block": "bigint", "windows": "bigint", "period": "bigint"},
    partition_by="period",
    fold=_aggregate_presence,
)

ARRIVALS = Table(
    "live",
    "arrivals",
    {"first_window": "bigint", "live_count": "bigint"},
    fold=_aggregate_arrivals,
)

# Stores the output of ``compute_live_activity`` for viewers to query.
ACTIVITY = Table(
    "live",
    "activity",
    {"window_end": "timestamp_ntz", "live_count": "bigint", "active_devices": "bigint"},
)

LAST_POSITIONS = Table(
    "live",
    "last_positions",
    {
        "device_id": "string",
        "last_seen": "timestamp_ntz",
        "latitude": "double",
        "longitude": "double",
        "reading_count": "bigint",
        **schemas.TOPIC_POSITION,
    },
    fold=_aggregate_last_positions,
)


def _count_columns() -> dict[str, Column]:
    is_delayed = F.col("data_quality_severity") == quality.DELAYED
    return {"reading_count": F.lit(1), "delayed_readings": is_delayed.cast("int")}


def _parse_ingested_readings(records: DataFrame) -> DataFrame:
    return silver.from_topic(records).where(F.col("ingested_at").isNotNull())


def feed_series(
    topic: Topic, warehouse: Warehouse, batching: TriggerConfig = CONTINUOUS
) -> StreamingQuery:
    """Maintain averages and their underlying sums per device and five-minute event-time window."""

    def process_batch(records: DataFrame, load_id: str) -> None:
        window_start = clock.floor_to(F.col("event_timestamp"), SERIES_SECONDS)
        reading_columns = {
            "window_start": window_start,
            "period": warehouse.period(window_start),
            "latitude_sum": F.col("latitude"),
            "longitude_sum": F.col("longitude"),
            **{name: measure.value for name, measure in gold.lag_measures().items()},
        }
        warehouse.append(
            SERIES,
            _aggregate_series(
                silver.from_topic(records).withColumns(
                    reading_columns | _count_columns()
                )
            ),
            load_id,
        )

    return consume(topic, warehouse, "series", batching, process_batch)


def read_device_series(warehouse: Warehouse) -> DataFrame:
    """Return the average position and lag per device and five-minute window."""
    return warehouse.read(SERIES).select(*_SERIES_COLUMNS)


def watch_delays(
    topic: Topic, warehouse: Warehouse, batching: TriggerConfig = CONTINUOUS
) -> StreamingQuery:
    """Flag each ingestion hour in which a device had at least five readings and more than half were delayed.

    Hours without an alert are also stored, because a late-arriving reading can either raise or clear an alert.
    """

    def process_batch(records: DataFrame, load_id: str) -> None:
        hour_start = clock.floor_to(F.col("ingested_at"), clock.HOUR)
        reading_columns = {
            "hour_start": hour_start,
            "period": warehouse.period(hour_start),
            "max_lag_seconds": F.col("ingestion_lag_seconds"),
        }
        warehouse.append(
            DEVICE_HOURS,
            _aggregate_device_hours(
                _parse_ingested_readings(records).withColumns(
                    reading_columns | _count_columns()
                )
            ),
            load_id,
        )

    return consume(topic, warehouse, "delays", batching, process_batch)


def read_delay_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the device-hours that are currently flagged with a delay alert."""
    return warehouse.read(DEVICE_HOURS).where("is_alert").drop("is_alert", "period")


def count_activity(
    topic: Topic, warehouse: Warehouse, batching: TriggerConfig = CONTINUOUS
) -> StreamingQuery:
    """Maintain exact reading and device counts over a five-minute window that slides every 30 seconds.

    Windows are indexed by end time. Distinct device counts are not additive across batches, so a presence table
    stores a bitmask of the windows in which each device was seen. This takes one row per device per 20 minutes,
    whereas exploding readings into their windows would take ten rows per reading.
    """

    def process_batch(records: DataFrame, load_id: str) -> None:
        first_window = (
            F.floor(clock.epoch_seconds(F.col("ingested_at")) / _STEP_SECONDS) + 1
        )
        with cached(
            _parse_ingested_readings(records).select(
                "device_id", first_window.alias("first_window")
            )
        ) as arrivals:
            warehouse.append(
                PRESENCE,
                _aggregate_presence(_build_window_bitmasks(arrivals, warehouse)),
                load_id,
            )
            warehouse.append(
                ARRIVALS,
                _aggregate_arrivals(arrivals.withColumn("live_count", F.lit(1))),
                load_id,
            )

    return consume(topic, warehouse, "activity", batching, process_batch)


def _build_window_bitmasks(arrivals: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Encode each arrival's windows as a bitmask for its block, carrying any overflow into the next block."""
    block = F.floor(F.col("first_window") / _WINDOWS_PER_BLOCK)
    offset = F.pmod("first_window", F.lit(_WINDOWS_PER_BLOCK)).cast("int")
    bitmask = F.call_function(
        "shiftleft", F.lit(2**_STEPS_PER_WINDOW - 1).cast("bigint"), offset
    )
    current_block = F.struct(
        block.alias("block"),
        bitmask.bitwiseAND(2**_WINDOWS_PER_BLOCK - 1).alias("windows"),
    )
    next_block = F.struct(
        (block + 1).alias("block"),
        F.shiftright(bitmask, _WINDOWS_PER_BLOCK).alias("windows"),
    )
    period = F.floor(
        F.col("block") * _WINDOWS_PER_BLOCK * _STEP_SECONDS / warehouse.period_seconds
    )
    blocks = arrivals.select("device_id", F.inline(F.array(current_block, next_block)))
    return blocks.where(F.col("windows") != 0).withColumn("period", period)


def _count_readings_per_window(arrivals: DataFrame) -> DataFrame:
    first_window = F.col("first_window")
    return arrivals.select(
        F.explode(F.sequence(first_window, first_window + _STEPS_PER_WINDOW - 1)).alias(
            "window"
        ),
        "live_count",
    )


def _count_devices_per_window(presence: DataFrame) -> DataFrame:
    exploded = presence.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(_WINDOWS_PER_BLOCK - 1)))
    )
    window_index = (F.col("block") * _WINDOWS_PER_BLOCK + F.col("bit")).alias("window")
    return (
        exploded.where(F.getbit("windows", "bit") == 1)
        .groupBy(window_index)
        .agg(F.count("*").alias("active_devices"))
    )


def compute_live_activity(
    warehouse: Warehouse, since: datetime | None = None
) -> DataFrame:
    """Count readings and distinct devices ingested in the five minutes before each ``window_end``, from ``since`` on."""
    presence = warehouse.read(PRESENCE)
    window_end = clock.from_epoch_seconds(F.col("window") * _STEP_SECONDS)
    window_filter = window_end.isNotNull()
    if since is not None:
        first_block_start = clock.floor_to(
            clock.at(since), _WINDOWS_PER_BLOCK * _STEP_SECONDS
        )
        presence = presence.where(
            F.col("period") >= warehouse.period(first_block_start)
        )
        window_filter = window_end >= clock.at(since)
    reading_counts = _count_readings_per_window(warehouse.read(ARRIVALS))
    counts = reading_counts.unionByName(
        _count_devices_per_window(presence), allowMissingColumns=True
    ).where(window_filter)
    return counts.groupBy(window_end.alias("window_end")).agg(
        *_sum_columns("live_count", "active_devices")
    )


def track_positions(
    topic: Topic, warehouse: Warehouse, batching: TriggerConfig = CONTINUOUS
) -> StreamingQuery:
    """Maintain each device's latest position, writing one row per device in each micro-batch."""

    def process_batch(records: DataFrame, load_id: str) -> None:
        reading_columns = {
            "last_seen": F.col("event_timestamp"),
            "reading_count": F.lit(1),
        }
        warehouse.append(
            LAST_POSITIONS,
            _aggregate_last_positions(
                silver.from_topic(records).withColumns(reading_columns)
            ),
            load_id,
        )

    return consume(topic, warehouse, "positions", batching, process_batch)


def read_last_positions(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Return each device's latest position, flagging devices last seen more than 72 hours before ``now``."""
    inactivity_cutoff = (clock.now() if now is None else clock.at(now)) - clock.seconds(
        SILENT_AFTER_SECONDS
    )
    positions = warehouse.read(LAST_POSITIONS).drop(*schemas.TOPIC_POSITION)
    return positions.withColumn("is_silent", F.col("last_seen") < inactivity_cutoff)
