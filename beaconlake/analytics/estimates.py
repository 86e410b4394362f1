"""Approximate fleet-wide analytics: sketches, heavy hitters and samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.functions import clock
from beaconlake.operators.ranking import top_n_per_group
from beaconlake.sources.warehouse import Table

HEAVY_HITTER_ONE_IN = 1_000
SAMPLE_ROWS = 50

# 2^14 registers give a standard error of 0.8% in 8 kB.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}

DAILY_SKETCHES = Table(
    "analytics",
    "daily_device_sketches",
    {"event_date": "date", "reading_count": "bigint", "devices": "binary"},
)


def build_daily_sketches(readings: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of each day's devices. Ids are hashed because HLL ignores empty strings."""
    device_sketch = F.hll_sketch_agg(F.xxhash64("device_id"), _SKETCH_BITS).alias(
        "devices"
    )
    return readings.groupBy("event_date").agg(
        F.count("*").alias("reading_count"), device_sketch
    )


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into reading counts and approximate distinct device counts per day, week and overall."""
    event_date = F.col("event_date")
    period_starts = {
        "day": event_date,
        "week": clock.week_start(event_date),
        "all": F.lit(None).cast("date"),
    }
    periods_df = sketches.withColumns(period_starts).unpivot(
        sketches.columns, list(period_starts), "period", "start"
    )
    estimates_df = periods_df.groupBy("period", "start").agg(
        F.coalesce("start", F.min(event_date)).alias("period_start"),
        F.sum("reading_count").alias("reading_count"),
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("device_estimate"),
    )
    return estimates_df.drop("start")


def estimate_lag_quantiles(readings: DataFrame) -> DataFrame:
    """Compute the daily count and approximate p50, p95 and p99 of non-null ingestion lags."""
    lag = F.col("ingestion_lag_seconds")
    estimates = F.percentile_approx(
        lag.cast("double"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = (estimates[index].alias(name) for index, name in enumerate(_QUANTILES))
    return (
        readings.where(lag.isNotNull())
        .groupBy("event_date")
        .agg(F.count("*").alias("lag_count"), *quantiles)
    )


def find_heavy_hitters(
    decoded_messages: DataFrame, k: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Find devices that sent at least ``1 / k`` of all messages.

    Map-side aggregation shuffles no more data than sketches would, so exact counts are used. At most ``k``
    devices can qualify and the grand total ranks above them, so the top ``k + 1`` rows are sufficient.
    """
    message_count = F.col("message_estimate")
    messages_df = decoded_messages.where(F.col("device_id").isNotNull())
    counts_df = messages_df.rollup("device_id").agg(
        F.count("*").alias("message_estimate")
    )
    top_df = counts_df.orderBy(message_count.desc()).limit(k + 1)
    with_total_df = top_df.withColumn(
        "total_messages", F.max(message_count).over(Window.partitionBy())
    )
    return with_total_df.where(
        F.col("device_id").isNotNull() & (message_count * k >= F.col("total_messages"))
    )


def draw_stratified_sample(
    readings: DataFrame, rows_per_stratum: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Sample up to ``rows_per_stratum`` operational rows per day and severity, using a seeded hash of the id."""
    stratum_keys = ["event_date", "data_quality_severity"]
    hashed_df = readings.select(
        "id", "device_id", *stratum_keys, F.xxhash64("id", F.lit(seed)).alias("lot")
    )
    sample_df = top_n_per_group(
        hashed_df, stratum_keys, [F.col("lot"), F.col("id")], rows_per_stratum, "place"
    )
    sizes_df = readings.groupBy(*stratum_keys).agg(F.count("*").alias("stratum_size"))
    return sample_df.join(sizes_df, stratum_keys).select(
        "id", "device_id", *stratum_keys, "stratum_size"
    )
