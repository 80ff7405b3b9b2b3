"""The response effect on percentages with age, sex, timepoint and project held equal."""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.constants import RESPONSE_VALUES
from cohortlab.operators.inference import WIDTH_95, every_population
from cohortlab.operators.sizing import stored

TIME = "time_from_treatment_start"


def _centred(rows: DataFrame, names: list[str]) -> DataFrame:
    """The named columns less their mean within population and project.

    Least squares on such columns gives the fit with one constant per project,
    however many projects there are.
    """
    group = ["population", "project"]
    means = rows.groupBy(*group).agg(*(F.avg(c).alias(f"_{c}") for c in names))
    return rows.join(means, group).withColumns({c: F.col(c) - F.col(f"_{c}") for c in names}).drop(
        *(f"_{c}" for c in names))


def _weighted(names: list[str], weights: dict[str, np.ndarray]) -> Column:
    """Sum of the named columns, each times its population's weight."""
    def of(population: str) -> Column:
        return reduce(Column.__add__, (F.col(c) * float(w) for c, w in zip(names, weights[population], strict=True)),
                      F.lit(0.0))
    return F.coalesce(*(F.when(F.col("population") == p, of(p)) for p in weights), F.lit(0.0))


def adjusted_effect(cohort: DataFrame, ages: DataFrame, populations: DataFrame) -> DataFrame:
    """Per population: how far responders' percentages lie from the others', other things equal.

    A least-squares fit on response, age, sex, one constant per timepoint and one
    per project. The standard error sums up each subject's rows first, so that
    repeated samples don't pass for independent ones. ages: subject and age.
    NULL where the other terms leave nothing of the response to compare.
    """
    yes, no = RESPONSE_VALUES
    rows = (cohort.where(F.col("response").isin(yes, no) & F.col("percentage").isNotNull())
            .join(ages.select("subject", F.col("age").cast("double").alias("age")), "subject"))
    # One column per day of treatment on which samples are taken.
    times = [r[0] for r in rows.select(TIME).distinct().orderBy(TIME).collect()]
    dummies = [f"_t{i}" for i in range(1, len(times))]
    others = ["age", "male", *dummies]
    terms = rows.select("population", "project", "subject", F.col("percentage").alias("y"),
                        (F.col("response") == yes).cast("double").alias("responder"), "age",
                        (F.col("sex") == "M").cast("double").alias("male"),
                        *(F.col(TIME).eqNullSafe(t).cast("double").alias(d) for d, t in zip(dummies, times[1:], strict=True)))
    centred = stored(_centred(terms, ["y", "responder", *others]), "centred-terms")
    columns = ["responder", *others, "y"]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    products = centred.groupBy("population").agg(*(
        F.sum(F.col(columns[i]) * F.col(columns[j])).alias(f"p{i}_{j}") for i, j in pairs))
    effects, own = {}, {}
    for r in products.collect():  # one row per population
        m = np.zeros((len(columns), len(columns)))
        for i, j in pairs:
            m[i, j] = m[j, i] = r[f"p{i}_{j}"]
        # Terms on one scale; what others determine gets the least weights.
        scale = np.sqrt(np.where(np.diag(m) > 1e-9, np.diag(m), 1.0))
        m = m / np.outer(scale, scale)
        on_others = np.linalg.pinv(m[1:-1, 1:-1], rcond=1e-10, hermitian=True)
        response, value = on_others @ m[1:-1, 0], on_others @ m[1:-1, -1]
        left = m[0, 0] - m[0, 1:-1] @ response
        effects[r["population"]] = (float((m[0, -1] - m[0, 1:-1] @ value) / left * scale[-1] / scale[0])
                                    if left > 1e-9 else None)
        own[r["population"]] = response * scale[0] / scale[1:-1], value * scale[-1] / scale[1:-1]
    spark = cohort.sparkSession
    known = spark.createDataFrame(list(effects.items()), "population string, effect double")
    # What is left of response and percentage after the other terms.
    r = F.col("responder") - _weighted(others, {p: w[0] for p, w in own.items()})
    y = F.col("y") - _weighted(others, {p: w[1] for p, w in own.items()})
    subjects = (centred.select("population", "subject", r.alias("r"), y.alias("y")).join(known, "population")
                .groupBy("population", "subject", "effect").agg(
                    F.count(F.lit(1)).alias("n"), F.sum(F.col("r") * F.col("r")).alias("rr"),
                    F.sum(F.col("r") * (F.col("y") - F.col("effect") * F.col("r"))).alias("s")))
    found = subjects.groupBy("population", "effect").agg(
        F.sum("n").alias("n_samples"), F.count(F.lit(1)).alias("n_subjects"),
        (F.sqrt(F.sum(F.col("s") * F.col("s"))) / F.sum("rr")).alias("_error"))
    error = F.when(F.col("effect").isNotNull(), F.col("_error"))
    return every_population(found, populations, ["n_samples", "n_subjects"]).select(
        "population_id", "population", "n_samples", "n_subjects", "effect", error.alias("std_error"),
        (F.col("effect") - WIDTH_95 * error).alias("lower"), (F.col("effect") + WIDTH_95 * error).alias("upper"))
