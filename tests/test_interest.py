import random
from collections import defaultdict

import numpy as np
import pytest

from graphs import random_graph
from holdnet.operators.interest import economic_interest
from holdnet.state import RoundLimitError, use_state_dir


def frame(spark, stakes):
    total = defaultdict(float)
    for o, d, w in stakes:
        if o != d:
            total[o, d] += float(w)
    return spark.createDataFrame([(o, d, w) for (o, d), w in total.items()], "owner bigint, owned bigint, share double")


def dense(stakes, s):
    """Solve the whole system at once; companies that s has no part in are left out."""
    g = defaultdict(float)
    for o, d, w in stakes:
        if o != d:
            g[o, d] += float(w)
    nodes = sorted({x for k in g for x in k} | {s})
    at = {c: i for i, c in enumerate(nodes)}
    a = np.zeros((len(nodes),) * 2)
    for (o, d), w in g.items():
        a[at[o], at[d]] = w
    a /= np.maximum(a.sum(axis=0), 1)
    a[:, at[s]] = 0
    reached, todo = set(), [at[s]]
    while todo:
        for j in np.flatnonzero(a[todo.pop()]):
            if j not in reached:
                reached.add(j)
                todo.append(j)
    r = sorted(reached)
    x = np.linalg.solve(np.eye(len(r)) - a[np.ix_(r, r)].T, a[at[s], r])
    return {nodes[j]: (a[at[s], j], v) for j, v in zip(r, x)}


@pytest.mark.parametrize("seed", range(3))
def test_same_as_a_dense_solution(spark, seed):
    rng = random.Random(seed)
    stakes = random_graph(rng, 25, 60)
    expected = dense(stakes, 1)
    rows = {r.company: r for r in economic_interest(spark, frame(spark, stakes), 1).collect()}
    assert set(rows) == set(expected)
    for c, (direct, whole) in expected.items():
        assert rows[c].direct == pytest.approx(direct) and rows[c].interest == pytest.approx(whole, rel=2e-9)
        assert rows[c].direct <= rows[c].interest * (1 + 1e-12) <= 1 + 1e-9


def test_chains_and_cross_holdings(spark):
    found = lambda stakes: {r.company: (r.direct, round(r.interest, 12)) for r in economic_interest(spark, frame(spark, stakes), 1).collect()}
    assert found([(1, 2, .6), (2, 3, .5), (1, 3, .1), (3, 4, .5)]) == {2: (.6, .6), 3: (.1, .4), 4: (0, .2)}
    # 2 and 3 hold half of each other: 0.5 + 0.25 * 0.5 + ...
    assert found([(1, 2, .5), (2, 3, .5), (3, 2, .5)]) == {2: (.5, round(2 / 3, 12)), 3: (0, round(1 / 3, 12))}
    assert found([(1, 2, .5), (2, 1, .9)]) == {2: (.5, .5)}  # nothing comes back to 1
    assert found([(1, 2, .9), (3, 2, .9)]) == {2: (.5, .5)}
    assert found([(2, 3, 1), (3, 2, 1)]) == {}


def test_long_chain(spark):
    stakes = [(i, i + 1, .9) for i in range(1, 40)]
    rows = {r.company: r.interest for r in economic_interest(spark, frame(spark, stakes), 1).collect()}
    assert rows == {i + 1: pytest.approx(.9**i) for i in range(1, 40)}


def test_unsettled_values_are_not_returned(spark):
    stakes = [(1, 2, .00001), (2, 3, 1), (3, 2, .99999)]
    with pytest.raises(RoundLimitError):
        economic_interest(spark, frame(spark, stakes), 1, max_rounds=5)


def test_only_companies_within_reach_take_part(spark, scratch):
    use_state_dir(scratch)
    try:
        stakes = [(1, 2, .5), (2, 3, .5), (7, 3, .9), (7, 8, .5), (8, 9, .5)]
        rows = {r.company: r.interest for r in economic_interest(spark, frame(spark, stakes), 1).collect()}
    finally:
        use_state_dir(None)
    assert rows == {2: .5, 3: pytest.approx(.5 * .5 / 1.4)}
    links = spark.read.parquet(f"{scratch}/economic_interest-*/links")
    assert {(r.owner, r.owned) for r in links.collect()} == {(1, 2), (2, 3)}
