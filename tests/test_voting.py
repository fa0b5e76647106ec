import random
from collections import defaultdict
from decimal import Decimal
from itertools import permutations

import numpy as np
import pytest

from holdnet.operators.voting import EXACT, UNIT, exact_power, in_line, voting_power

D = Decimal
GRAPH = "owner bigint, owned bigint, share decimal(28,12)"


def plain(shares):
    """Every order of joining, one by one."""
    tips, orders = [0] * len(shares), list(permutations(range(len(shares))))
    for order in orders:
        total = D(0)
        for i in order:
            total += shares[i]
            if total > D(".5"):
                tips[i] += 1
                break
    return [t / len(orders) for t in tips]


def powers(spark, companies, **kw):
    rows = [(i, c, s) for c, shares in enumerate(companies) for i, s in enumerate(shares)]
    found = defaultdict(dict)
    for r in voting_power(spark.createDataFrame(rows, GRAPH), **kw).collect():
        assert r.share == companies[r.company][r.owner]
        found[r.company][r.owner] = r.power
    return [[found[c][i] for i in range(len(shares))] for c, shares in enumerate(companies)]


def test_few_shareholders(spark):
    rng = random.Random(1)
    companies = [[D(".4"), D(".3"), D(".2")], [D(".5"), D(".1")], [D(".5")], [D(".6"), D(".6")], [D(".3")]]
    companies += [[D(rng.randint(1, 60)) / 100 for _ in range(rng.randint(1, 7))] for _ in range(40)]
    found = powers(spark, companies)
    assert found[0] == pytest.approx([2 / 3, 1 / 6, 1 / 6]) and found[1] == [0.5, 0.5] and found[2] == [0]
    for shares, power in zip(companies, found):
        assert power == pytest.approx(plain(shares), abs=1e-12)


def recursion(units):
    """Exact power of many shareholders with whole percentages, by counting coalitions by size and total."""
    n, half, out = len(units), 50, []
    for i, own in enumerate(units):
        ways = np.zeros((n, sum(units) + 1))
        ways[0, 0] = 1
        for u in units[:i] + units[i + 1 :]:
            ways[1:, u:] += ways[:-1, : ways.shape[1] - u].copy()
        totals = np.arange(ways.shape[1])
        tips = ways[:, (totals <= half) & (totals + own > half)].sum(axis=1)
        weight, chance = 1 / n, 0.0
        for k in range(n):
            chance += tips[k] * weight
            weight *= (k + 1) / (n - 1 - k) if k < n - 1 else 0
        out.append(chance)
    return out


def test_many_shareholders(spark):
    units = [[20, 10, 10, 5] + [1] * 15, [3] * 13 + [1] * 21, [30] + [2] * 10 + [1] * 10]
    companies = [[D(u) / 100 for u in us] for us in units]
    companies.append([D(".01")] * 20)
    found = powers(spark, companies)
    for us, shares, power in zip(units, companies, found):
        assert np.abs(np.array(power) - recursion(us)).max() < 0.01 and sum(power) == pytest.approx(1)
        ordered = sorted(zip(shares, power))
        assert all(a[1] <= b[1] and (a[0] < b[0] or a[1] == b[1]) for a, b in zip(ordered, ordered[1:]))
    assert found[-1] == [0] * 20 and powers(spark, companies) == found


def test_limit_between_both_ways():
    rng = np.random.default_rng(0)
    shares = rng.integers(1, UNIT // 4, (3, EXACT))
    assert exact_power(shares).sum(axis=1) == pytest.approx([1, 1, 1])
    assert in_line(np.array([1, 2, 2, 3]), np.array([0.3, 0.1, 0.3, 0.3])).tolist() == pytest.approx([0.7 / 3] * 3 + [0.3])
