"""The probability of fraud, learned from known frauds by penalised logistic regression.

The model is kept as a table with one row per feature (its mean, standard deviation
and weight) and one row without a name for the bias, so that a stream can be
scored without learning again.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.stats import GROUP, moments

MODEL_SCHEMA = "name string, mean double, deviation double, weight double"
#: The mean loss grows by this times the sum of the squared weights.
PENALTY = 0.005


def _standardised(name: str, mean: float, deviation: float) -> Column:
    return (F.col(name) - mean) / deviation if deviation > 0 else F.lit(0.0)


def learn_fraud(rows: DataFrame, features: list[str], penalty: float = PENALTY) -> list[tuple]:
    """Rows of the model, learned from all ``rows``: those of class 1 are frauds, all others not.

    If all or none are frauds, the bias is infinite and the probability 1 or 0.
    Without rows there is no model.
    """
    found = moments(rows.withColumn(GROUP, F.lit(0)), features, [GROUP]).get((0,))
    if found is None:
        return []
    scale = [(f, float(m), float(s) if s > 0 else 0.0) for f, m, s in zip(features, found.mean, found.sd)]
    n_frauds = rows.where(F.col("class") == 1).count()
    if n_frauds in (0, found.n):
        weights, bias = [0.0] * len(features), math.inf if n_frauds else -math.inf
    else:
        label = F.when(F.col("class") == 1, 1.0).otherwise(0.0).alias("label")
        examples = rows.select(label, array_to_vector(F.array(*[_standardised(*s) for s in scale])).alias("features"))
        # the library halves the squares; features are on one scale already
        learner = LogisticRegression(regParam=2 * penalty, standardization=False, maxIter=500, tol=1e-12)
        fitted = learner.fit(examples)
        weights, bias = fitted.coefficients.toArray().tolist(), float(fitted.intercept)
    return [(*s, w) for s, w in zip(scale, weights)] + [(None, None, None, bias)]


def save_fraud_model(spark: SparkSession, model: list[tuple], path: str) -> None:
    spark.createDataFrame(model, MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_fraud_model(spark: SparkSession, path: str) -> list[tuple]:
    # in one order, so that sums are always rounded alike
    return [tuple(r) for r in spark.read.parquet(path).orderBy("name").collect()]


def fraud_probability(model: list[tuple]) -> Column:
    """The probability that a row is a fraud; null without a model."""
    if not model:
        return F.lit(None).cast("double")
    total = F.lit(next(weight for name, _, _, weight in model if name is None))
    for name, mean, deviation, weight in model:
        if name is not None and deviation > 0:
            total = total + weight * _standardised(name, mean, deviation)
    return 1 / (1 + F.exp(-total))
