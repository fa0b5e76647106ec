import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import brute
from graphs import CASES, random_graph
from holdnet.operators import control
from holdnet.state import RoundLimitError, use_state_dir

GRAPH = "gid bigint, owner bigint, owned bigint, share decimal(18,12)"


def _many(spark, graphs):
    """Decide (gid, s, t) questions over many graphs in one expansion job."""
    g = spark.createDataFrame(
        [(gid, o, d, Decimal(str(w))) for gid, stakes, _ in graphs for o, d, w in stakes], GRAPH
    )
    g = g.where(F.col("owner") != F.col("owned")).groupBy("gid", "owner", "owned").agg(F.sum("share").alias("share"))
    qs = spark.createDataFrame(
        [(gid, s, t) for gid, _, pairs in graphs for s, t in pairs], "gid bigint, source bigint, target bigint"
    )

    def join(frontier, graph):
        cond = (frontier["gid"] == graph["gid"]) & (frontier["company"] == graph["owner"])
        return frontier.join(graph, cond).select(frontier["gid"], "source", "owned", "share")

    seeds = qs.select("gid", "source", F.col("source").alias("company")).distinct()
    members = control.expand(spark, g, seeds, keys=("gid", "source"), join=join, job="test_many", resume=False)
    got = {(r.gid, r.source, r.company) for r in members.collect()}
    return {(gid, s, t): (s == t or (gid, s, t) in got) for gid, _, pairs in graphs for s, t in pairs}


def test_edge_cases_match_definition(spark):
    graphs = [(i, stakes, [pair, (pair[0], pair[0]), (pair[0], 99)]) for i, (stakes, pair, _) in enumerate(CASES.values())]
    got = _many(spark, graphs)
    for i, (name, (stakes, (s, t), expected)) in enumerate(CASES.items()):
        assert got[(i, s, t)] == expected == brute.controls(stakes, s, t), name
        assert got[(i, s, s)] is True
        assert got[(i, s, 99)] is False


def test_random_graphs_match_definition(spark):
    rng = random.Random(7)
    graphs = []
    for gid in range(60):
        n = rng.randint(3, 9)
        stakes = random_graph(rng, n, rng.randint(2, 3 * n))
        pairs = [(s, t) for s in range(1, n + 1) for t in range(1, n + 1)]
        graphs.append((gid, stakes, pairs))
    got = _many(spark, graphs)
    for gid, stakes, pairs in graphs:
        for s, t in pairs:
            assert got[(gid, s, t)] == brute.controls(stakes, s, t), (gid, s, t, stakes)


def _graph(spark, stakes):
    df = spark.createDataFrame([(o, d, Decimal(str(w))) for o, d, w in stakes], "owner bigint, owned bigint, share decimal(18,12)")
    return control.whole_graph(df)


def test_round_limit_is_an_error(spark):
    import pytest

    from holdnet.state import RoundLimitError

    g = _graph(spark, CASES["chain"][0])
    with pytest.raises(RoundLimitError):
        control.control_set(spark, g, 1, max_rounds=1, resume=False).collect()


def test_control_set_rounds_and_resume(spark):
    stakes = CASES["chain"][0] + [(1, 5, ".3"), (4, 5, ".3")]
    g = _graph(spark, stakes)
    rows = {r.company: r.round for r in control.control_set(spark, g, 1).collect()}
    assert rows == brute.rounds(stakes, 1) == {2: 1, 3: 2, 4: 3, 5: 4}
    again = {r.company: r.round for r in control.control_set(spark, g, 1).collect()}
    assert again == rows


def test_relation_groups_and_controllers(spark):
    stakes = [(1, 2, ".6"), (2, 3, ".6"), (4, 5, ".6"), (5, 4, ".6"), (5, 6, ".3"), (4, 6, ".3"), (7, 6, ".4")]
    g = _graph(spark, stakes)
    rel = control.control_relation(spark, g, resume=False)
    got = {(r.source, r.target) for r in rel.collect()}
    nodes = {x for o, d, _ in stakes for x in (o, d)}
    exp = {(s, t) for s in nodes for t in brute.control_set(stakes, s) if t != s}
    assert got == exp
    parents = {(r.company, r.ultimate_parent) for r in control.ultimate_parents(rel).collect()}
    assert parents == {(2, 1), (3, 1), (5, 4), (6, 4), (4, 5), (6, 5)}
    controllers = {r.controller for r in control.controllers_of(spark, g, 6, resume=False).collect()}
    assert controllers == {4, 5}
    chains = {(r.company, r.depth) for r in control.majority_chains(spark, g, 1, resume=False).collect()}
    assert chains == {(2, 1), (3, 2)}
    cs = control.coalition_share(spark, g, 4, 6, resume=False).first()
    assert cs.held == Decimal("0.6") and cs.holders == 2 and cs.controls


def test_decide_pairs_batch(spark):
    stakes, _, _ = CASES["over"]
    g = _graph(spark, stakes)
    pairs = spark.createDataFrame(
        [(1, 1, 4), (2, 5, 4), (3, 1, 4), (4, 4, 4), (5, 2, 1), (6, 9, 9)], "question_id bigint, source bigint, target bigint"
    )
    got = {r.question_id: r.controls for r in control.decide_pairs(spark, g, pairs, job="t", resume=False).collect()}
    assert got == {1: True, 2: True, 3: True, 4: True, 5: False, 6: True}


def test_majority_closure_acceleration_keeps_members(spark):
    rng = random.Random(19)
    stakes = []
    for gid in range(30):
        n = rng.randint(3, 9)
        stakes += [(gid * 100 + o, gid * 100 + d, w) for o, d, w in random_graph(rng, n, rng.randint(2, 3 * n))]
    g = _graph(spark, stakes)
    plain = {(r.source, r.target) for r in control.control_relation(spark, g, resume=False).collect()}
    fast = {(r.source, r.target) for r in control.control_relation(spark, g, accelerate=True, resume=False).collect()}
    nodes = {x for o, d, _ in stakes for x in (o, d)}
    exp = {(s, t) for s in nodes for t in brute.control_set(stakes, s) if t != s}
    assert plain == fast == exp
    closure = {(r.company, r.member) for r in control.majority_closure(spark, g, resume=False).collect()}
    assert all(m in brute.control_set(stakes, c) for c, m in closure)


def test_many_expansions_equal_the_definition(spark):
    rng = random.Random(23)
    stakes = random_graph(rng, 40, 160)
    seeds = spark.createDataFrame([(s, s) for s in range(1, 41)], "source bigint, company bigint")
    found = {(r.source, r.company) for r in control.expand(spark, _graph(spark, stakes), seeds).collect()}
    assert found == {(s, c) for s in range(1, 41) for c in brute.control_set(stakes, s)}


def test_stopped_expansion_resumes_from_its_last_round(spark, scratch):
    g = _graph(spark, [(1, 2, ".6"), (2, 3, ".6"), (3, 4, ".6")])
    use_state_dir(scratch)
    try:
        with pytest.raises(RoundLimitError):
            control.control_set(spark, g, 1, max_rounds=1).collect()
        first = {str(p): p.stat().st_mtime_ns for p in Path(scratch).rglob("round=1/*.parquet")}
        rows = {r.company: r.round for r in control.control_set(spark, g, 1).collect()}
        again = {str(p): p.stat().st_mtime_ns for p in Path(scratch).rglob("round=1/*.parquet")}
    finally:
        use_state_dir(None)
    assert rows == {2: 1, 3: 2, 4: 3} and first == again != {}


def test_groups_without_all_pairs(spark):
    rng = random.Random(31)
    for _ in range(4):
        stakes = random_graph(rng, 25, 70)
        g = _graph(spark, stakes)
        sets = {c: brute.control_set(stakes, c) - {c} for c in range(1, 26)}
        tops = {u for u in sets if sets[u] and all(x in sets[u] for x in sets if u in sets[x])}
        found = {(r.company, r.ultimate_parent) for r in control.ultimate_parents(control.top_group_relation(spark, g)).collect()}
        assert found == {(c, u) for u in tops for c in sets[u]}


def test_stakes_behind_control_prove_it(spark):
    stakes = [(1, 2, ".6"), (1, 3, ".6"), (2, 4, ".3"), (3, 4, ".3"), (9, 4, ".4"), (4, 5, ".6"), (1, 6, ".9"), (5, 2, ".1")]
    rows = control.explain_control(spark, _graph(spark, stakes), 1, 5).collect()
    assert {(r.owner, r.owned, r.owner_round, r.owned_round) for r in rows} == {(1, 2, 0, 1), (1, 3, 0, 1), (2, 4, 1, 2), (3, 4, 1, 2), (4, 5, 2, 3)}
    assert 5 in brute.control_set([(r.owner, r.owned, r.share) for r in rows], 1)
    assert control.explain_control(spark, _graph(spark, stakes), 1, 9).count() == control.explain_control(spark, _graph(spark, stakes), 1, 1).count() == 0
