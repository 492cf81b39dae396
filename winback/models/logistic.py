"""Logistic regression that scans its training data once and scores with a native column expression."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    rint,
)

from winback.plans.execution import materialize

REGULARISATION = 1e-4

# Weights are rounded for reproducibility: further digits depend on task completion order.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LogisticModel:
    """Named feature expressions and their fitted weights. Null features are treated as 0."""

    features: Mapping[str, Column]
    weights: Mapping[str, float]
    intercept: float

    def probability(self) -> Column:
        """Return the predicted probability, which is never null. Requires the features' input columns."""
        terms = (
            _to_double_or_zero(self.features[name]) * weight
            for name, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def fit(df: DataFrame, features: Mapping[str, Column], label: Column) -> LogisticModel:
    """Fit a logistic regression model to a boolean label.

    Rows with identical features are first aggregated into one weighted instance. With coarse features, the optimiser
    then iterates over a small table regardless of input size. Constant features are dropped. If no feature varies or
    only one class is present, the result is an intercept-only model that predicts the smoothed base rate.
    """
    feature_names = {f"x{index}": name for index, name in enumerate(features)}
    inputs = [
        _to_double_or_zero(features[name]).alias(column)
        for column, name in feature_names.items()
    ]
    instances = df.groupBy(*inputs).agg(
        count("*").alias("count"), count_if(label).alias("positives")
    )
    instances = materialize(instances, "cases")
    total, positives, *variance_flags = instances.agg(
        F.sum("count"),
        F.sum("positives"),
        *(F.min(column) < F.max(column) for column in feature_names),
    ).first()
    varying_columns = [
        column
        for column, has_variance in zip(feature_names, variance_flags)
        if has_variance
    ]
    if not varying_columns or positives in (0, total):
        return LogisticModel(
            features,
            {},
            math.log((positives + 0.5) / (total - positives + 0.5)) if total else 0.0,
        )

    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=REGULARISATION
    )
    training_columns = {
        "features": array_to_vector(array(*varying_columns)),
        "label": col("positives") / col("count"),
    }
    model = estimator.fit(instances.withColumns(training_columns))
    weights = {
        feature_names[column]: round(float(weight), _WEIGHT_DECIMALS)
        for column, weight in zip(varying_columns, model.coefficients)
    }
    return LogisticModel(features, weights, round(model.intercept, _WEIGHT_DECIMALS))


def log_bucket(amount: Column) -> Column:
    """Round ln(1 + amount) to the nearest 0.5 to get a low-cardinality feature. Negative or null amounts map to 0."""
    return rint(log1p(greatest(amount.cast("double"), lit(0.0))) * 2) / 2


def one_hot_encode(
    name: str, value: Column, levels: Iterable[str]
) -> dict[str, Column]:
    """Return one indicator feature per level. Values outside ``levels`` set none of them."""
    return {f"{name}={level}": value == level for level in levels}


def _to_double_or_zero(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))
