"""Merge time intervals that overlap or are separated by a small gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.functions import clock
from beaconlake.operators import measures


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    **aggregates: measures.Measure
) -> DataFrame:
    """Merge each key's intervals (``started_at`` to ``ended_at``) that are at most ``gap_seconds`` apart.

    A key's intervals are sorted in one task, so pre-aggregate them to one per time bucket.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "_after_pause",
        F.col("started_at") - max_previous_end > clock.seconds(gap_seconds),
    )
    numbered_df = flagged_df.withColumn(
        "_span", F.count_if("_after_pause").over(window)
    )
    bounds = {
        "started_at": measures.least(F.col("started_at")),
        "ended_at": measures.greatest(F.col("ended_at")),
    }
    return measures.summarize(numbered_df, [*keys, "_span"], bounds | aggregates).drop(
        "_span"
    )
