"""Reports on fleet size, link quality and device health."""

from pyspark.sql import DataFrame, SparkSession

from beaconlake.analytics import estimates, hardware, links, trends
from beaconlake.layers import bronze, messages, silver
from beaconlake.plans import inputs
from beaconlake.sources import tables
from beaconlake.sources.warehouse import Warehouse


def gold_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily metrics to week, device and fleet level, with correctly weighted means."""
    return trends.compute_weekly_rollup(inputs.load_device_days(spark, data_dir))


def rolling_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's rolling seven-day on-time rate with the previous week's, to detect degrading links."""
    return trends.compute_rolling_on_time_rate(inputs.load_device_days(spark, data_dir))


def fleet_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, returning, lapsed and known devices per day."""
    return trends.compute_fleet_growth(inputs.load_device_days(spark, data_dir))


def device_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail ingestion lag of each device."""
    return links.compute_lag_percentiles(inputs.readings(spark, data_dir))


def delay_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive delayed readings, which indicate a failing link."""
    return links.find_delay_streaks(tables.read_operational_table(spark, data_dir))


def out_of_order_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and by how much each device's readings arrive out of order."""
    return links.summarize_out_of_order(tables.read_operational_table(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in which a device reported nothing for over an hour."""
    return links.find_reporting_gaps(tables.read_operational_table(spark, data_dir))


def approx_active_devices(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write daily cardinality sketches and use them to estimate distinct devices per day, per week and overall."""
    sketches_df = estimates.build_daily_sketches(inputs.readings(spark, data_dir))
    return estimates.estimate_active_devices(
        Warehouse.at(spark, root).replace(estimates.DAILY_SKETCHES, sketches_df)
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's median and tail ingestion lag per day."""
    return estimates.estimate_lag_quantiles(inputs.readings(spark, data_dir))


def approx_chatty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: devices that each send at least 0.1% of the raw topic's messages."""
    return estimates.find_heavy_hitters(
        messages.decode(tables.raw_topic(spark, data_dir))
    )


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of readings, stratified by day and severity, for manual checks."""
    return estimates.draw_stratified_sample(
        silver.readings(tables.read_operational_table(spark, data_dir))
    )


def device_id_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate ids that differ from a more frequent id only in case or leading and trailing spaces."""
    return hardware.find_near_duplicate_ids(
        tables.read_operational_table(spark, data_dir)
    )


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a device's clock was reset or ran ahead, with the required correction."""
    return hardware.detect_clock_faults(tables.read_operational_table(spark, data_dir))


def firmware_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report devices, readings and on-time rate per day and firmware version, to detect regressions."""
    return hardware.summarize_firmware_rollout(
        bronze.from_topic(tables.read_change_topic(spark, data_dir))
    )
