"""Generalised linear models whose predictions are plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillstar.scratch import checkpoint

# Minimal regularisation to keep the fit solvable with constant or collinear features.
_L2_PENALTY = 1e-4


def fit_glm(
    training: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str,
    prior: Column,
) -> Column:
    """Fit a "binomial" or "poisson" regression, and return its prediction as an expression over ``features``.

    Returns ``prior`` if there are no training rows, or the label value if it is constant.
    """
    label_stats = Observation()
    examples = checkpoint(
        training.select(
            array_to_vector(F.array(*features)).alias("features"),
            label.cast("double").alias("label"),
        ).observe(
            label_stats, F.expr("min(label) as lowest"), F.expr("max(label) as highest")
        )
    )
    if label_stats.get["lowest"] is None:
        return prior
    if label_stats.get["lowest"] == label_stats.get["highest"]:
        return F.lit(label_stats.get["lowest"])

    model = GeneralizedLinearRegression(
        family=family, regParam=_L2_PENALTY, tol=1e-2, maxIter=15
    ).fit(examples)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    linear_predictor = sum(terms, F.lit(model.intercept))
    return (
        1 / (1 + F.exp(-linear_predictor))
        if family == "binomial"
        else F.exp(linear_predictor)
    )
