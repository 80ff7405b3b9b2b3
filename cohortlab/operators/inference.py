"""How large a difference between two arms is, and how sure: shifts, relabelled subjects, false discoveries.

Percentages have 4 decimals and count as whole numbers here, so results don't
depend on the order of the rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.constants import ALPHA, RESPONSE_VALUES
from cohortlab.operators import stats
from cohortlab.operators.running import running
from cohortlab.operators.sizing import materialize

SCALE = 10_000
#: Standard errors on each side of a 95% confidence interval.
WIDTH_95 = 1.959964


def _whole(percentage: str = "percentage"):
    return F.round(F.col(percentage) * SCALE).cast("long")


def every_population(results: DataFrame, populations: DataFrame, counts: list[str]) -> DataFrame:
    """One row per declared population; those without a result have zero counts."""
    names = populations.select("population_id", F.col("population_name").alias("population"))
    return names.join(results, "population", "left").fillna(0, counts)


# ---------------------------------------------------------------- shift

def difference_at(x: np.ndarray, n_x: np.ndarray, y: np.ndarray, n_y: np.ndarray, rank: int) -> int:
    """The rank-th smallest (from 1) of all differences between an x and a y.

    x and y hold distinct whole values in ascending order, n_x and n_y how often
    each occurs. Differences up to a guess are counted from running totals, and
    the guess is narrowed down by halves; no pair is ever built.
    """
    upto = np.append(0, np.cumsum(n_y[::-1]))
    low, high = int(x[0] - y[-1]), int(x[-1] - y[0])
    while low < high:
        guess = (low + high) // 2
        partners = upto[len(y) - np.searchsorted(y, x - guess)]
        # In two parts, so that products of large counts stay exact.
        within = (int(n_x @ (partners >> 24)) << 24) + int(n_x @ (partners & 0xFFFFFF))
        low, high = (low, guess) if within >= rank else (guess + 1, high)
    return low


def shift_of(values: pd.DataFrame) -> pd.DataFrame:
    """One population's shift and interval from its histogram (population, value, n_a, n_b)."""
    values = values.sort_values("value")
    (x, n_x), (y, n_y) = (values.loc[values[n] > 0, ["value", n]].to_numpy(np.int64).T for n in ("n_a", "n_b"))
    n1, n2 = int(n_x.sum()), int(n_y.sum())
    found = [None, None, None]
    if n1 and n2:
        pairs = n1 * n2
        edge = max(1, int(np.floor(pairs / 2 - WIDTH_95 * np.sqrt(pairs * (n1 + n2 + 1) / 12))))
        middle = [difference_at(x, n_x, y, n_y, r) for r in ((pairs + 1) // 2, pairs // 2 + 1)]
        found = [sum(middle) / 2, difference_at(x, n_x, y, n_y, edge),
                 difference_at(x, n_x, y, n_y, pairs + 1 - edge)]
        found = [round(v / SCALE, 5) + 0.0 for v in found]
    return pd.DataFrame([[values["population"].iloc[0], n1, n2, *found]],
                        columns=["population", "n_responders", "n_non_responders", "shift", "lower", "upper"])


def arm_shift(cohort: DataFrame, populations: DataFrame) -> DataFrame:
    """Median of all differences between a responder's and a non-responder's percentage, with a 95% interval.

    Each population is worked out from its histogram, which has at most
    1,000,001 values however many rows there are. NULL when an arm is empty.
    """
    hist = stats.arm_histogram(cohort.where("percentage IS NOT NULL").withColumn("percentage", _whole()), ["population"])
    found = hist.groupBy("population").applyInPandas(
        shift_of, "population string, n_responders long, n_non_responders long, shift double, lower double, upper double")
    return every_population(found, populations, ["n_responders", "n_non_responders"])


# ---------------------------------------------------------------- relabelled subjects

#: Random relabellings: p is off by 0.0035 at most in two of three runs, and by 0.02 in none of a million.
RELABELLINGS = 20_000
#: Subjects that are dealt out together.
BLOCK = 4096


def labels_in_block(sizes: np.ndarray, labelled: int, block: int, seed: list[int], n: int) -> np.ndarray:
    """How many of a block's subjects get the label, for n relabellings.

    Halving the blocks again and again, the labels of each half are drawn; a
    half's draws depend on its place only, so all blocks agree on them and every
    relabelling deals out exactly `labelled` labels. sizes: subjects per block,
    a power of two of them.
    """
    first, width = 0, len(sizes)
    here = np.full(n, labelled)
    while width > 1:
        width //= 2
        left, right = (int(sizes[a:a + width].sum()) for a in (first, first + width))
        rng = np.random.default_rng([*seed, first, width])
        drawn = rng.hypergeometric(here, left + right - here, left) if left < left + right else here
        if block < first + width:
            here = drawn
        else:
            here, first = here - drawn, first + width
    return here


def relabelled_sums(subjects: pd.DataFrame, labels: np.ndarray, seed: list[int]) -> pd.DataFrame:
    """Sum (s) and rows (k) of the labelled subjects of one block, for every relabelling.

    labels: how many subjects each relabelling labels. One subject after the
    other is labelled with the chance that labels and subjects left give, in all
    relabellings at once.
    """
    rng, n = np.random.default_rng(seed), len(labels)
    s, k = np.zeros(n, np.int64), np.zeros(n, np.int64)
    rows = subjects.sort_values("subject")[["s", "k"]].to_numpy(np.int64)
    for left, (value, count) in zip(range(len(rows), 0, -1), rows, strict=True):
        chosen = rng.random(n) * left < labels
        labels = labels - chosen
        s += value * chosen
        k += count * chosen
    return pd.DataFrame({"run": np.arange(n), "s": s, "k": k})


def subject_permutation_test(cohort: DataFrame, populations: DataFrame, seed: int = 11,
                             relabellings: int = RELABELLINGS, alpha: float = ALPHA) -> DataFrame:
    """Difference of mean percentages between the arms, and how often relabelled subjects differ as much.

    Every relabelling deals the subjects' responses out anew among them, and a
    subject keeps all its rows. Subjects are spread over blocks by a hash, so the
    same rows give the same p however they are arranged, and tasks hold a block
    at a time. A subject belongs to one arm.
    """
    yes, no = RESPONSE_VALUES
    subjects = materialize(
        cohort.where(F.col("response").isin(yes, no) & F.col("percentage").isNotNull())
        .groupBy("population", "subject", "response").agg(F.sum(_whole()).alias("s"), F.count(F.lit(1)).alias("k")))

    def of_arm(arm: str, name: str, value):
        return F.coalesce(F.sum(F.when(F.col("response") == arm, value)), F.lit(0)).alias(name)

    # One row per population.
    arms = {r["population"]: r for r in subjects.groupBy("population").agg(*(
        of_arm(arm, f"{name}_{which}", value) for which, arm in (("a", yes), ("b", no))
        for name, value in (("n", F.lit(1)), ("s", F.col("s")), ("k", F.col("k"))))).collect()}
    tested = {p: r["n_a"] for p, r in arms.items() if r["n_a"] and r["n_b"]}
    largest = max((r["n_a"] + r["n_b"] for r in arms.values()), default=0)
    blocks = 1 << max(0, -(-largest // BLOCK) - 1).bit_length()
    placed = subjects.where(F.col("population").isin(*tested)).withColumn(
        "block", F.pmod(F.xxhash64("subject"), F.lit(blocks)).cast("int"))
    sizes = {p: np.zeros(blocks, np.int64) for p in tested}
    for r in placed.groupBy("population", "block").agg(F.count(F.lit(1)).alias("n")).collect():
        sizes[r["population"]][r["block"]] = r["n"]
    observed = {p: r["s_a"] / r["k_a"] - r["s_b"] / r["k_b"] for p, r in arms.items() if p in tested}
    numbers = {p: i for i, p in enumerate(sorted(tested))}

    def of_block(key: tuple[str, int], rows: pd.DataFrame) -> pd.DataFrame:
        population, block = key
        own = [seed, numbers[population]]
        labels = labels_in_block(sizes[population], tested[population], int(block), [*own, 0], relabellings)
        return relabelled_sums(rows, labels, [*own, 1, int(block)]).assign(population=population)

    drawn = (placed.select("population", "block", "subject", "s", "k").groupBy("population", "block")
             .applyInPandas(of_block, "population string, run long, s long, k long")
             .groupBy("population", "run").agg(F.sum("s").alias("s"), F.sum("k").alias("k")))
    known = populations.sparkSession.createDataFrame(
        [(p, r["n_a"], r["n_b"], r["s_a"] + r["s_b"], r["k_a"] + r["k_b"], observed.get(p)) for p, r in arms.items()],
        "population string, n_responders long, n_non_responders long, all_s long, all_k long, observed double")
    moved = F.abs(F.col("s") / F.col("k") - (F.col("all_s") - F.col("s")) / (F.col("all_k") - F.col("k")))
    as_far = (drawn.join(known, "population").groupBy("population")
              .agg(F.count_if(moved >= F.abs("observed") * (1 - 1e-9) - 1e-9).alias("hits")))
    out = known.join(as_far, "population", "left").select(
        "population", "n_responders", "n_non_responders", (F.col("observed") / SCALE).alias("difference"),
        ((F.col("hits") + 1) / (relabellings + 1)).alias("p_value"))
    return (every_population(out, populations, ["n_responders", "n_non_responders"])
            .withColumn("significant", F.coalesce(F.col("p_value") < alpha, F.lit(False))))


# ---------------------------------------------------------------- false discoveries

def with_discoveries(tests: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add q_value and discovery: the share of false discoveries among all tests up to this one's p.

    q is the least m * p / r over the tests with this or a greater p, where r
    counts the tests up to p and m all of them. Both run over the distinct
    p-values in ranges, so any number of tests can be judged at once.
    """
    tests = materialize(tests)
    m = tests.count()
    values = tests.groupBy("p_value").agg(F.count(F.lit(1)).alias("n"))
    ranked = running(values, [], ["p_value"], "n", "sum", "r").select(
        "p_value", (-F.col("p_value")).alias("_falling"), (F.lit(m) * F.col("p_value") / F.col("r")).alias("_q"))
    judged = running(ranked, [], ["_falling"], "_q", "min", "q_value").select("p_value", "q_value")
    # m * p / m can exceed p in the last digit.
    q = F.least(F.greatest("q_value", "p_value"), F.lit(1.0))
    return (tests.join(judged, "p_value").withColumn("q_value", q)
            .withColumn("discovery", F.col("q_value") < alpha))


# Ship this module's code with the job, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
