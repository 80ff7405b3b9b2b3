"""Logistic regression of response on blood composition, one row per subject.

The loss is the sum of -log P(response) plus half the sum of squared weights,
over features centred and scaled on the fitted subjects; the intercept is not
penalised. Newton's method needs a few passes, each one aggregate over the
subjects, and only sums of a fixed number of terms reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.constants import RESPONSE_VALUES
from cohortlab.operators.sizing import materialize
from cohortlab.operators.stats import population_frame

SCALE = 10_000
MAX_PASSES = 100


@dataclass(frozen=True)
class ResponseModel:
    """Feature names with their scaling, and the fitted intercept and weights.

    intercept is None when the fitted subjects lack one of the two responses.
    """

    names: list[str]
    means: list[float]
    scales: list[float]
    weights: list[float]
    intercept: float | None


def composition_features(analysis: DataFrame, populations: DataFrame) -> DataFrame:
    """(subject, response, features): each subject's mean percentage of every population.

    features is a struct with one field per declared population, in id order;
    subjects that lack one are left out.
    """
    names = [name for _, name in population_frame(populations)]
    whole = F.round(F.col("percentage") * SCALE).cast("long")
    means = []
    for name in names:
        mine = F.when(F.col("population") == name, whole)
        means.append(F.try_divide(F.sum(mine), F.count(mine) * SCALE).alias(name))
    rows = analysis.groupBy("subject", "response").agg(F.struct(*means).alias("features"))
    complete = reduce(Column.__and__, [F.col("features")[n].isNotNull() for n in names], F.lit(True))
    return materialize(rows.where(complete))


def _linear(model_names, means, scales, weights, intercept) -> Column:
    z = F.lit(float(intercept))
    for name, m, s, w in zip(model_names, means, scales, weights, strict=True):
        z = z + F.lit(float(w)) * _scaled(name, m, s)
    return z


def _scaled(name: str, mean: float, scale: float) -> Column:
    return (F.col("features")[name] - F.lit(mean)) / F.lit(scale) if scale else F.lit(0.0)


def fit(subjects: DataFrame, tolerance: float = 1e-12) -> ResponseModel:
    """Fit on the subjects whose response is yes or no."""
    names = subjects.schema["features"].dataType.fieldNames()
    yes, no = RESPONSE_VALUES
    known = subjects.where(F.col("response").isin(yes, no))
    stats = [F.count_if(F.col("response") == yes), F.count_if(F.col("response") == no)]
    for n in names:
        x = F.col("features")[n]
        stats += [F.avg(x), F.when(F.min(x) < F.max(x), F.stddev_pop(x)).otherwise(0.0)]
    n_yes, n_no, *moments = known.agg(*[c.alias(f"s{i}") for i, c in enumerate(stats)]).first()
    means, scales = [m or 0.0 for m in moments[::2]], [s or 0.0 for s in moments[1::2]]
    if not (n_yes and n_no):
        return ResponseModel(names, means, scales, [0.0] * len(names), None)

    x = [F.lit(1.0)] + [_scaled(n, m, s) for n, m, s in zip(names, means, scales, strict=True)]
    size = len(x)
    y = F.when(F.col("response") == yes, 1.0).otherwise(0.0)
    penalty = np.array([0.0] + [1.0] * len(names))

    def evaluate(beta):
        """Loss, gradient and Hessian at beta, in one pass."""
        z = _linear(names, means, scales, beta[1:], beta[0])
        rows = known.select(y.alias("y"), z.alias("z"), *[c.alias(f"x{i}") for i, c in enumerate(x)])
        rows = rows.withColumn("p", 1.0 / (1.0 + F.exp(-F.col("z"))))
        spread = F.col("p") * (1.0 - F.col("p"))
        loss = (F.greatest(F.col("z"), F.lit(0.0)) + F.log1p(F.exp(-F.abs("z")))
                - F.col("y") * F.col("z"))
        pairs = [(i, j) for i in range(size) for j in range(i, size)]
        sums = rows.agg(F.sum(loss).alias("loss"), *[
            F.sum((F.col("p") - F.col("y")) * F.col(f"x{i}")).alias(f"g{i}") for i in range(size)], *[
            F.sum(spread * F.col(f"x{i}") * F.col(f"x{j}")).alias(f"h{i}_{j}") for i, j in pairs]).first()
        hessian = np.diag(penalty)
        for i, j in pairs:
            hessian[i, j] = hessian[j, i] = hessian[i, j] + sums[f"h{i}_{j}"]
        gradient = np.array([sums[f"g{i}"] for i in range(size)]) + penalty * beta
        return sums["loss"] + 0.5 * float(penalty @ beta ** 2), gradient, hessian

    beta = np.zeros(size)
    beta[0] = np.log(n_yes / n_no)
    loss, gradient, hessian = evaluate(beta)
    for _ in range(MAX_PASSES):
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() <= tolerance * (1.0 + np.abs(beta).max()):
            break
        new = evaluate(beta - step)
        while new[0] > loss * (1 + 1e-12) and np.abs(step).max() > tolerance:
            step = step / 2
            new = evaluate(beta - step)
        beta = beta - step
        loss, gradient, hessian = new
    return ResponseModel(names, means, scales, beta[1:].tolist(), float(beta[0]))


def score(subjects: DataFrame, model: ResponseModel) -> DataFrame:
    """(subject, response, probability) of every subject; NULL throughout without a fit."""
    if model.intercept is None:
        probability = F.lit(None).cast("double")
    else:
        z = _linear(model.names, model.means, model.scales, model.weights, model.intercept)
        probability = 1.0 / (1.0 + F.exp(-z))
    return subjects.select("subject", "response", probability.alias("probability"))


def save(spark: SparkSession, model: ResponseModel, path: str) -> None:
    """Store the model as Parquet, one row per feature with the intercept repeated."""
    rows = [(n, float(m), float(s), float(w), model.intercept) for n, m, s, w in
            zip(model.names, model.means, model.scales, model.weights, strict=True)]
    schema = "feature string, mean double, scale double, weight double, intercept double"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def load(spark: SparkSession, path: str) -> ResponseModel:
    """The model stored under path."""
    rows = spark.read.parquet(path).collect()
    return ResponseModel(*[[r[c] for r in rows] for c in ("feature", "mean", "scale", "weight")],
                         rows[0]["intercept"] if rows else None)
