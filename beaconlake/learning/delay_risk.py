"""Predict the probability that a reading is delayed.

A logistic regression combines the historical delay rates of a reading's device, location and hour of day. Delays
come in bursts, so training on the same days the rates were computed from would leak the target. The rates are
therefore target-encoded out of fold: odd days use the rates of even days, and vice versa.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.analytics.links import filter_known_lag
from beaconlake.functions import clock, geo
from beaconlake.layers.fixes import REPORTING_INTERVAL_SECONDS
from beaconlake.learning import logistic
from beaconlake.operators.joins import Lookup
from beaconlake.sources.scratch import materialize_with_metrics

_PLACE_CELLS_PER_DEGREE = 64
# The maximum number of readings one physical device can send in an hour.
HOUR_WEIGHT = clock.HOUR // REPORTING_INTERVAL_SECONDS

# Pseudo-counts that shrink each factor's delay rate towards the fleet rate.
_SMOOTHING = {"device_id": 5, "place": 50, "hour": 200}
# Strong regularization, because readings from the same device and period are highly correlated.
_REGULARIZATION = 40_000


def predict(
    df: DataFrame, cutoff: datetime, hour_weight: int | None = HOUR_WEIGHT
) -> DataFrame:
    """Train on readings before ``cutoff`` and return the predicted ``risk`` and actual outcome for the rest.

    All readings for a device, location and hour count towards its delay rate, but their training weight is capped
    at ``hour_weight`` so that a burst of duplicates can't dominate the fit. Pass None to weight all readings equally.
    """
    event_time = F.col("event_timestamp")
    grid_cell = geo.cell_hash(geo.row_position(), _PLACE_CELLS_PER_DEGREE)
    readings = filter_known_lag(df).withColumns(
        {"place": grid_cell, "hour": F.hour(event_time)}
    )
    history_counts = _aggregate_history(
        readings.where(event_time < clock.at(cutoff)), hour_weight
    )
    history, totals = materialize_with_metrics(
        history_counts, "delay-history", trials=F.sum("trials"), hits=F.sum("hits")
    )
    fleet_rate = ((totals["hits"] or 0) + 1) / ((totals["trials"] or 0) + 2)
    lookups = {
        factor: _build_fold_counts_lookup(history, factor) for factor in _SMOOTHING
    }

    def with_effects(examples: DataFrame, folds: list[Column]) -> DataFrame:
        for factor, lookup in lookups.items():
            effect = _log_odds_effect(factor, folds, fleet_rate)
            examples = (
                lookup.attach_to(examples, [factor], "left")
                .withColumn(f"{factor}_effect", effect)
                .drop("record")
            )
        return examples.withColumn(
            logistic.PRIOR_COLUMN,
            logistic.log_odds(F.lit(fleet_rate)) + F.col("device_id_effect"),
        )

    train_df = with_effects(history, [1 - F.col("fold")])
    model = logistic.fit(
        train_df, [f"{factor}_effect" for factor in _SMOOTHING], _REGULARIZATION
    )
    test_df = readings.where(event_time >= clock.at(cutoff)).select(
        "id", "is_delayed", *_SMOOTHING
    )
    return with_effects(test_df, [F.lit(0), F.lit(1)]).select(
        "id", "device_id", "is_delayed", model.risk().alias("risk")
    )


def _aggregate_history(readings: DataFrame, hour_weight: int | None) -> DataFrame:
    """Compute weighted counts of all (``trials``) and delayed (``hits``) readings per factor combination and fold."""
    day = F.unix_date(F.col("event_timestamp").cast("date")).alias("day")
    trials = F.least(F.count("*"), F.lit(hour_weight))
    hourly_counts = readings.groupBy(*_SMOOTHING, day).agg(
        trials.alias("trials"),
        (trials * F.count_if("is_delayed") / F.count("*")).alias("hits"),
    )
    by_fold = hourly_counts.groupBy(*_SMOOTHING, F.pmod("day", F.lit(2)).alias("fold"))
    return by_fold.agg(F.sum("trials").alias("trials"), F.sum("hits").alias("hits"))


def _build_fold_counts_lookup(history: DataFrame, factor: str) -> Lookup:
    def fold_counts(fold: int) -> Column:
        return F.struct(
            *(
                F.sum(F.when(F.col("fold") == fold, F.col(name))).alias(name)
                for name in ("trials", "hits")
            )
        )

    return Lookup.of(
        history.groupBy(factor).agg(
            F.array(fold_counts(0), fold_counts(1)).alias("record")
        ),
        f"delays-by-{factor}",
    )


def _log_odds_effect(factor: str, folds: list[Column], fleet_rate: float) -> Column:
    """Return the log odds ratio of the factor's smoothed rate in ``folds`` to the fleet rate; 0 for unseen values."""
    trials, hits = (
        sum(F.coalesce(F.col("record")[fold][name], F.lit(0)) for fold in folds)
        for name in ("trials", "hits")
    )
    smoothed_rate = (hits + _SMOOTHING[factor] * fleet_rate) / (
        trials + _SMOOTHING[factor]
    )
    return logistic.log_odds(smoothed_rate) - logistic.log_odds(F.lit(fleet_rate))
