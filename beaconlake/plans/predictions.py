"""Fleet ML models. Those with a ``cutoff`` train on earlier data and return the later actuals for evaluation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from beaconlake.learning import (
    anomalies,
    delay_risk,
    dropout,
    next_position,
    segments,
    volume,
)
from beaconlake.plans import inputs
from beaconlake.sources import tables

CUTOFF = datetime(2026, 3, 22)


def delay_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    hour_weight: int = delay_risk.HOUR_WEIGHT,
) -> DataFrame:
    """Predict each reading's delay risk from its device, location and hour."""
    return delay_risk.predict(
        tables.read_operational_table(spark, data_dir), cutoff, hour_weight
    )


def reading_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast the fleet's hourly reading volume one week ahead for capacity planning."""
    return volume.forecast(tables.read_operational_table(spark, data_dir), cutoff)


def next_position_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each device's position at its next reading, to keep the map current while readings are delayed."""
    return next_position.predict(inputs.load_position_fixes(spark, data_dir), cutoff)


def device_dropout_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the risk that each known device sends no readings in the following week."""
    return dropout.predict(tables.read_operational_table(spark, data_dir), cutoff)


def device_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into five segments by activity and link quality."""
    return segments.segment_devices(tables.read_operational_table(spark, data_dir))


def anomalous_device_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each device-day for volume, lag or movement anomalies relative to that device's baseline."""
    return anomalies.score(inputs.readings(spark, data_dir))
