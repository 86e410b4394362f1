"""Materialize intermediate results to shared storage so that they survive executor loss."""

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from beaconlake.session import get_checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused location under ``spark.checkpoint.dir``, grouped by application for easy expiry."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/beaconlake-{app_id}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, to truncate lineage or reuse an expensive result.

    Unlike a checkpoint, Parquet gives the optimizer accurate size statistics and lets each reader prune columns.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, label)
    rows.write.parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the global aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get
