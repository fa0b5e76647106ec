import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from holdnet.operators.portfolios import similar_portfolios

GRAPH = "owner bigint, owned bigint, share decimal(28,12)"


def expected(stakes, x):
    """Compare all pairs."""
    held, out = defaultdict(dict), {}
    for owner, owned, share in stakes:
        held[owner][owned] = share
    for a, b in combinations(sorted(held), 2):
        all_ = held[a].keys() | held[b].keys()
        sides = [(held[a].get(c, 0), held[b].get(c, 0)) for c in all_]
        similarity = float(sum(map(min, sides)) / sum(map(max, sides)))
        if similarity >= x:
            out[a, b] = (len(held[a].keys() & held[b].keys()), pytest.approx(similarity))
    return out


def found(spark, stakes, x):
    rows = similar_portfolios(spark.createDataFrame(stakes, GRAPH), x).collect()
    pairs = {(r.investor_a, r.investor_b): (r.common, r.similarity) for r in rows}
    assert len(pairs) == len(rows)
    return pairs


@pytest.mark.parametrize("x", [0.3, 0.85, 1.0])
def test_equals_comparing_all_pairs(spark, x):
    rng, stakes = random.Random(2), {}
    for first in range(0, 400, 4):  # groups of four that differ by a little
        companies = rng.sample(range(1000, 1060), rng.choice([1, 2, 5, 30]))
        shares = {c: rng.randint(1, 300) for c in companies}
        for owner in range(first, first + 4):
            for c, share in shares.items():
                if rng.random() < 0.95:
                    stakes[owner, c] = share + rng.choice([0, 0, 0, share // 10, share])
    stakes = [(o, c, Decimal(s) / 1000) for (o, c), s in stakes.items()]
    pairs = expected(stakes, x)
    assert len(pairs) > 20
    assert found(spark, stakes, x) == pairs


def test_many_owners_of_one_company(spark):
    stakes = [(i, 1, Decimal(2) ** (i % 40 - 39)) for i in range(400)]
    stakes = [(o, c, s.quantize(Decimal("1e-12"))) for o, c, s in stakes]
    assert found(spark, stakes, 0.8) == expected(stakes, 0.8)


def test_no_portfolios_and_wrong_limits(spark):
    assert found(spark, [], 0.5) == {}
    for x in (0, 1.1):
        with pytest.raises(ValueError):
            found(spark, [], x)
