import random
import tracemalloc

import pytest

from cohortlab.functions.exact import arrangements_up_to, exact_p_value

from helpers import brute_u, exact_p_enumerated


@pytest.mark.parametrize("x,y,p", [
    (range(1, 4), range(4, 7), 0.1),
    (range(1, 5), range(5, 9), 0.028571),
    (range(1, 9), range(9, 18), 0.00008227),
    ([1], range(2, 42), 0.048780),
])
def test_published_vectors(x, y, p):
    x, y = list(x), list(y)
    assert exact_p_value(len(x), len(y), brute_u(x, y)) == pytest.approx(p, abs=5e-7)


def test_matches_enumeration_for_small_arms():
    rng = random.Random(7)
    for _ in range(40):
        m, big = rng.randint(1, 4), rng.randint(1, 7)
        values = rng.sample(range(100), m + big)
        x, y = values[:m], values[m:]
        assert exact_p_value(m, big, brute_u(x, y)) == pytest.approx(exact_p_enumerated(x, y),
                                                                     abs=1e-12)


def test_symmetric_in_arms():
    assert exact_p_value(3, 11, 7) == pytest.approx(exact_p_value(11, 3, 33 - 7))


def test_large_other_arm_stays_exact():
    # m = 8 arrangements overflow 64-bit integers for large M; Python integers do not.
    p = exact_p_value(8, 2000, 8000)
    assert 0.0 < p <= 1.0


@pytest.mark.parametrize("m,big", [(1, 9), (2, 31), (5, 12), (8, 40), (10, 11)])
def test_arrangement_counts_match_a_plain_table(m, big):
    """Either the largest value is in the smaller arm, above all of the other arm, or it isn't."""
    ways = {(i, 0): {0: 1} for i in range(m + 1)} | {(0, j): {0: 1} for j in range(big + 1)}
    for i in range(1, m + 1):
        for j in range(1, big + 1):
            here = dict(ways[i, j - 1])
            for u, n in ways[i - 1, j].items():
                here[u + j] = here.get(u + j, 0) + n
            ways[i, j] = here
    total = 0
    for u in range(m * big + 1):
        total += ways[m, big].get(u, 0)
        assert arrangements_up_to(m, big, u) == total


def test_memory_does_not_grow_with_the_larger_arm():
    tracemalloc.start()
    p = exact_p_value(8, 1_000_000, 2_000_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 0.0 < p < 0.1 and peak < 4_000_000
