import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

import brute
from graphs import random_graph, stake_rows
from holdnet.operators.periods import control_periods
from holdnet.state import RoundLimitError, use_state_dir

REGISTER = "site string, owner bigint, owned bigint, share decimal(18,12), kind string, filed_at timestamp"
CHANGES = (
    "change_id bigint, site string, owner bigint, owned bigint, share decimal(18,12), kind string, action string, "
    "effective_at timestamp, received_at timestamp"
)
START = datetime(2025, 1, 1, tzinfo=timezone.utc)
day = lambda n: START + timedelta(days=n)


def history(spark, stakes, steps):
    """A register and its changes ``(day, owner, owned, share or None to remove)``."""
    rows = [(*r, None) for r in stake_rows(stakes)]
    changed = [("0", o, d, s, "N", "set" if s else "remove", day(t), day(t)) for t, o, d, s in ((t, *r[1:3], r[3]) for t, o, d, s in steps for r in stake_rows([(o, d, s or 0)]))]
    changed = [(i, *c[:3], c[3] or None, *c[4:]) for i, c in enumerate(changed)]
    return spark.createDataFrame(rows, REGISTER), spark.createDataFrame(changed, CHANGES)


def at(stakes, steps, t):
    """The stakes in force on a day: a change replaces all rows of its pair."""
    last = {(o, d): s for n, o, d, s in steps if n <= t}
    return [x for x in stakes if (x[0], x[1]) not in last] + [(o, d, s) for (o, d), s in last.items() if s]


def periods(frame):
    found = defaultdict(list)
    number = lambda t: None if t is None else (t.astimezone(timezone.utc) - START).days
    for r in frame.collect():
        found[r.company].append((number(r.valid_from), number(r.valid_to)))
    return {c: sorted(p, key=lambda x: (x[0] is not None, x[0])) for c, p in found.items()}


@pytest.mark.parametrize("seed", range(2))
def test_every_day_agrees_with_its_own_register(spark, seed):
    rng = random.Random(seed)
    stakes = random_graph(rng, 12, 30)
    steps = sorted(((rng.randint(1, 25), *x[:2], rng.choice([x[2], None])) for x in random_graph(rng, 12, 60)), key=lambda x: x[0])
    found = periods(control_periods(spark, *history(spark, stakes, steps), 1))
    for t in range(27):
        expected = brute.control_set(at(stakes, steps, t), 1) - {1}
        assert {c for c, p in found.items() if any((a is None or a <= t) and (b is None or t < b) for a, b in p)} == expected
    for p in found.values():  # neither overlapping nor touching
        assert all(a[1] is not None and a[1] < b[0] for a, b in zip(p, p[1:]))


def test_gaps_and_handovers(spark):
    stakes = [(1, 2, .6), (1, 3, .6), (2, 4, .3), (3, 4, .3)]
    steps = [(5, 2, 4, None), (9, 2, 4, ".3"), (12, 1, 2, ".7"), (20, 1, 4, ".3"), (20, 3, 4, None), (30, 1, 5, ".51")]
    found = periods(control_periods(spark, *history(spark, stakes, steps), 1))
    assert found == {2: [(None, None)], 3: [(None, None)], 4: [(None, 5), (9, None)], 5: [(30, None)]}


def test_companies_that_only_hold_each_other_are_lost(spark):
    stakes = [(1, 2, .6), (2, 3, .6), (3, 2, .6)]
    found = periods(control_periods(spark, *history(spark, stakes, [(7, 1, 2, None)]), 1))
    assert found == {2: [(None, 7)], 3: [(None, 7)]}


def test_round_limit_and_unknown_source(spark):
    given = history(spark, [(1, 2, .6), (2, 3, .6), (3, 4, .6)], [(1, 8, 9, ".1")])
    with pytest.raises(RoundLimitError):
        control_periods(spark, *given, 1, max_rounds=2)
    assert control_periods(spark, *given, 77).count() == 0


def test_rounds_store_only_companies_whose_periods_grew(spark, tmp_path):
    register, changes = history(spark, [(i, i + 1, 0.6) for i in range(1, 5)], [(3, 2, 3, 0.4)])
    use_state_dir(str(tmp_path))
    try:
        found = periods(control_periods(spark, register, changes, 1))
    finally:
        use_state_dir(None)
    assert found == {2: [(None, None)], 3: [(None, 3)], 4: [(None, 3)], 5: [(None, 3)]}
    stored = spark.read.parquet(*map(str, tmp_path.glob("control_periods-*/periods")))
    assert sorted((r["round"], r.company) for r in stored.collect()) == [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5)]
