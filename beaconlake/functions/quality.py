"""Ingestion lag, severity classification and status labels for readings."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from beaconlake.functions import clock

ON_TIME_SECONDS = 30

ON_TIME = "on_time"
DELAYED = "delayed"
INVALID_LOCATION = "invalid_location"
SEVERITIES = (ON_TIME, DELAYED, INVALID_LOCATION)

# Display labels for the dashboard and CSV exports, with a fallback for unknown severities.
STATUS_LABELS = {
    ON_TIME: "🟢 On-time",
    DELAYED: "🟡 Delayed",
    INVALID_LOCATION: "🔴 Invalid",
}
UNKNOWN_STATUS = "⚪ Unknown"


@cache
def lag_seconds() -> Column:
    """Count second boundaries crossed from ``event_timestamp`` to ``ingested_at``, e.g. 31 for 0.9 s to 31.1 s."""
    return clock.epoch_seconds(F.col("ingested_at")) - clock.epoch_seconds(
        F.col("event_timestamp")
    )


def is_delayed(lag: Column) -> Column:
    """Check whether ``lag`` exceeds the on-time threshold. Null and negative lags are not considered delayed."""
    return F.coalesce(lag > ON_TIME_SECONDS, F.lit(False))


def is_missing_location() -> Column:
    return F.col("latitude").isNull() | F.col("longitude").isNull()


def classify_severity(lag: Column) -> Column:
    return (
        F.when(is_missing_location(), INVALID_LOCATION)
        .when(is_delayed(lag), DELAYED)
        .otherwise(ON_TIME)
    )


def status_label(severity_name: Column) -> Column:
    labels = F.map_from_arrays(
        F.lit(list(STATUS_LABELS)), F.lit(list(STATUS_LABELS.values()))
    )
    return F.coalesce(labels[severity_name], F.lit(UNKNOWN_STATUS))


def severity_of_label(label: Column) -> Column:
    """Map a label from ``status_label`` back to its severity, or null if no severity matches."""
    return F.map_from_arrays(
        F.lit(list(STATUS_LABELS.values())), F.lit(list(STATUS_LABELS))
    )[label]
