"""Top-N rankings and exact percentiles that avoid sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.operators import measures
from beaconlake.operators.timeline import Timeline
from beaconlake.sources.scratch import materialize


def top_n(
    df: DataFrame, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Each task emits only its local top ``limit``."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Groups are pruned before the shuffle by key. Spark does this automatically for small limits; for larger
    ones, the limit is first applied to each group within each input partition.
    """

    def rank_and_limit(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        ranked_df = input_df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked_df.where(F.col(rank_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_share", F.spark_partition_id()), [*keys, "_share"]
        ).drop("_share")
    return rank_and_limit(df, keys)


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute each group's non-null count n and, for each p in ``percents``, the value at rank ceil(p * n / 100).

    Values are first reduced to a histogram. It is usually small, but its size is unbounded, so its running
    totals are computed with a ``Timeline``.
    """
    histogram_df = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_here"))
    )
    frequency = F.col("_here")
    ranked_df = (
        Timeline.of(materialize(histogram_df, "histogram"), keys, [value_col])
        .with_preceding(_below=measures.total(frequency))
        .with_following(_above=measures.total(frequency))
        .rows
    )
    running_count = frequency + F.coalesce("_below", F.lit(0))
    total_count = running_count + F.coalesce("_above", F.lit(0))
    aggregates = (
        F.min(F.when(100 * running_count >= p * total_count, F.col(value_col))).alias(
            name
        )
        for name, p in percents.items()
    )
    return ranked_df.groupBy(*keys).agg(F.sum(frequency).alias(count_col), *aggregates)
