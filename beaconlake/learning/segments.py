"""Cluster devices with k-means by reading volume, active days and delay rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.analytics.links import filter_known_lag
from beaconlake.sources.scratch import materialize_with_metrics

NUM_SEGMENTS = 5

# A standard deviation below this is floating-point noise on a constant feature.
_MIN_STDDEV = 1e-9


def segment_devices(
    df: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each device's activity metrics and ``segment``. Segments are numbered by ascending reading volume."""
    profiles = (
        filter_known_lag(df)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.countDistinct(F.col("event_timestamp").cast("date")).alias("active_days"),
            (F.count_if("is_delayed") / F.count("*")).alias("delayed_share"),
        )
    )
    features = {
        "volume": F.log("reading_count"),
        "days": F.log("active_days"),
        "delays": F.col("delayed_share"),
    }
    devices, stats = materialize_with_metrics(
        profiles,
        "profiles",
        **{f"mean_{name}": F.avg(feature) for name, feature in features.items()},
        **{
            f"spread_{name}": F.stddev_pop(feature)
            for name, feature in features.items()
        },
    )
    if stats["mean_volume"] is None:
        return devices.withColumn("segment", F.lit(0))

    z_scores = [
        _standardize(f, stats[f"mean_{name}"], stats[f"spread_{name}"])
        for name, f in features.items()
    ]
    vectors = devices.select(array_to_vector(F.array(*z_scores)).alias("features"))
    model = KMeans(k=num_segments, seed=seed, initSteps=5, maxIter=40, tol=0.001).fit(
        vectors
    )
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = F.array(
        *(
            sum(
                F.pow(z - coord, 2) for z, coord in zip(z_scores, centroid, strict=True)
            )
            for centroid in centroids
        )
    )
    return devices.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _standardize(feature: Column, mean: float, stddev: float) -> Column:
    return F.lit(0.0) if stddev < _MIN_STDDEV else (feature - mean) / stddev
