"""Logistic regression with a prior log-odds offset, which keeps predictions stable when training data is scarce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.sources.scratch import materialize_with_metrics

PRIOR_COLUMN = "prior"


@dataclass(frozen=True)
class RiskModel:
    """A linear correction to the log-odds in the ``prior`` column."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def risk(self) -> Column:
        """Return the predicted probability as a native expression, so scoring stays in whole-stage codegen."""
        logit = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.col(PRIOR_COLUMN) + self.intercept,
        )
        return 1 / (1 + F.exp(-logit))


def log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def fit(examples: DataFrame, features: Sequence[str], l2_penalty: float) -> RiskModel:
    """Fit a binomial model on rows with ``features``, a ``prior`` offset, and ``trials`` and ``hits`` counts.

    ``l2_penalty`` applies to the summed loss, so it keeps small fleets close to the prior and has little effect on
    large ones.
    """
    materialized, totals = materialize_with_metrics(
        examples.select(*features, PRIOR_COLUMN, "trials", "hits"),
        "examples",
        trials=F.sum("trials"),
        hits=F.sum("hits"),
    )
    if totals["hits"] in (None, 0, totals["trials"]):
        return RiskModel()
    vector = array_to_vector(F.array(*features))
    train_df = materialized.withColumns(
        {"features": vector, "label": F.col("hits") / F.col("trials")}
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="trials",
        offsetCol=PRIOR_COLUMN,
        regParam=l2_penalty / totals["trials"],
        tol=0.01,
    )
    model = regression.fit(train_df)
    return RiskModel(
        model.intercept, dict(zip(features, model.coefficients.tolist(), strict=True))
    )
