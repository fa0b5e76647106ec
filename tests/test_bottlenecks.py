import random

import pytest

from brute import control_set
from graphs import random_graph, stake_rows, SCHEMA
from holdnet.operators.bottlenecks import control_bottlenecks
from holdnet.operators.control import whole_graph
from holdnet.state import RoundLimitError


def expected(stakes, s):
    """Take every company away in turn and decide control anew."""
    members, out = control_set(stakes, s), {}
    for b in members - {s}:
        left = control_set([x for x in stakes if b not in x[:2]], s)
        if lost := len(members - left - {b}):
            out[b] = lost
    return out


def found(spark, stakes, s, **kw):
    rows = control_bottlenecks(spark, whole_graph(spark.createDataFrame(stake_rows(stakes), SCHEMA)), s, **kw).collect()
    assert {r.source for r in rows} <= {s} and len({r.company for r in rows}) == len(rows)
    return {r.company: r.lost for r in rows}


def test_joint_and_circular_holdings(spark):
    # 4 needs both 2 and 3. 5 is held twice over; 6 and 7 hold each other, but only through 5.
    stakes = [(1, 2, ".6"), (1, 3, ".6"), (2, 4, ".3"), (3, 4, ".3"), (1, 5, ".51"), (4, 5, ".6"), (5, 6, ".6"), (6, 7, ".6"), (7, 6, ".6")]
    assert found(spark, stakes, 1) == {2: 1, 3: 1, 5: 2, 6: 1} == expected(stakes, 1)
    assert found(spark, stakes, 99) == {}


def test_companies_of_later_rounds_can_save_one(spark):
    # 3 joins through 2, but 5 holds it too, and comes from another branch two rounds later.
    stakes = [(1, 2, ".6"), (2, 3, ".6"), (3, 6, ".6"), (1, 7, ".6"), (7, 4, ".6"), (4, 5, ".6"), (5, 3, ".6")]
    assert found(spark, stakes, 1) == {3: 1, 7: 2, 4: 1} == expected(stakes, 1)


def test_random_graphs_equal_taking_companies_away(spark):
    rng = random.Random(4)
    # Separate graphs side by side would never meet, so each is decided by itself.
    for _ in range(5):
        stakes = [(1, d, "0.6") for d in (2, 3)] + random_graph(rng, 25, 70)
        assert found(spark, stakes, 1) == expected(stakes, 1)


def test_round_limit_is_an_error(spark):
    with pytest.raises(RoundLimitError):
        found(spark, [(i, i + 1, ".6") for i in range(1, 8)], 1, max_rounds=3)
