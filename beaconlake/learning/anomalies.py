"""Which days were unusual for a device?

A day's volume, lag and movement are each compared with the device's own median, in units of its median
deviation, so the odd days themselves don't blur what is normal. Lag is averaged on a logarithmic scale and
movement is counted in map cells, so that one late reading or one stray fix doesn't make a day unusual.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.functions import geo
from beaconlake.sources.scratch import materialize_with_metrics

DEVICE_BASELINE_DAYS = 5
ANOMALY_THRESHOLD = 3.5

_CELLS_PER_DEGREE = 256
# Turns a median deviation into the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Signals are logarithms. Without a least spread, any change in a perfectly steady device would be alarming.
_MIN_SIGMA = 0.5


def score(readings: DataFrame, own_norm_days: int = DEVICE_BASELINE_DAYS) -> DataFrame:
    """Each device-day with a signed score per signal, the largest in size as ``anomaly_score``, and its cause.

    A device with one day is judged by the fleet's mean and spread. Its own take over as days accrue, and wholly so
    at ``own_norm_days``. Only a day without any known lag lacks a score, and only that for its lag.
    """
    days = readings.groupBy("device_id", "event_date").agg(
        F.count("*").alias("reading_count"),
        F.sinh(F.avg(F.asinh("ingestion_lag_seconds"))).alias("typical_lag_seconds"),
        F.countDistinct(geo.cell_hash(geo.row_position(), _CELLS_PER_DEGREE)).alias(
            "cells_visited"
        ),
    )
    signals = {
        "volume_score": F.log("reading_count"),
        "lag_score": F.asinh("typical_lag_seconds"),
        "movement_score": F.log("cells_visited"),
    }
    fleet_norms = {
        f"{name}_{norm.__name__}": norm(name)
        for name in signals
        for norm in (F.avg, F.stddev_pop)
    }
    days, fleet = materialize_with_metrics(
        days.withColumns(signals), "device-days", **fleet_norms
    )
    # One row per calendar day, however busy the device.
    device = Window.partitionBy("device_id")

    def in_sigmas(name: str) -> Column:
        own_weight = F.least(
            (F.count(name).over(device) - 1) / max(own_norm_days - 1, 1), F.lit(1)
        )
        own_centre = F.col(f"{name}_median")
        own_sigma = (
            F.median(F.abs(F.col(name) - own_centre)).over(device) * _MAD_TO_SIGMA
        )
        centre = own_weight * own_centre + (1 - own_weight) * F.lit(
            fleet[f"{name}_avg"]
        )
        sigma = own_weight * own_sigma + (1 - own_weight) * F.lit(
            fleet[f"{name}_stddev_pop"]
        )
        return (F.col(name) - centre) / F.greatest(sigma, F.lit(_MIN_SIGMA))

    def finding(name: str) -> Column:
        return F.struct(
            F.abs(name).alias("size"), F.lit(name.removesuffix("_score")).alias("cause")
        )

    medians = {f"{name}_median": F.median(name).over(device) for name in signals}
    scored = (
        days.withColumns(medians)
        .withColumns({name: in_sigmas(name) for name in signals})
        .drop(*medians)
    )
    worst = F.greatest(*map(finding, signals))
    is_anomalous = F.coalesce(worst["size"] > ANOMALY_THRESHOLD, F.lit(False))
    return scored.withColumns(
        {
            "anomaly_score": worst["size"],
            "is_anomalous": is_anomalous,
            "cause": F.when(is_anomalous, worst["cause"]),
        }
    )
