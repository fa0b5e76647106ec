import random
from decimal import Decimal

from pyspark.sql import functions as F

import brute
from graphs import SCHEMA, TWO_SITE, random_graph
from holdnet.operators import graph as G
from holdnet.operators import reduce, sites
from holdnet.operators.control import whole_graph
from holdnet.operators.reduce import reduce_graph
from holdnet.sources.register import to_stakes


def _rows(spark, rows):
    return spark.createDataFrame([(a, b, c, Decimal(d), e) for a, b, c, d, e in rows], SCHEMA)


def _stakes(df):
    return sorted((r.owner, r.owned, str(r.share.normalize())) for r in df.collect())


def test_two_site_example_per_site(spark):
    rows = _rows(spark, TWO_SITE)
    red = sites.reduce_sites(spark, rows, 1, 11, resume=False)
    got = {}
    for r in red.graph.collect():
        got.setdefault(r.site, []).append((r.owner, r.owned, str(r.share.normalize())))
    assert sorted(got["0"]) == [(1, 4, "0.6"), (1, 13, "0.6")]
    assert sorted(got["1"]) == [(4, 12, "0.3"), (12, 14, "0.3"), (13, 12, "0.3"), (13, 14, "0.3"), (14, 11, "0.6")]
    trace = {(r.site, r.phase, r.round): set() for r in red.trace().collect()}
    for r in red.trace().collect():
        trace[(r.site, r.phase, r.round)].add(r.company)
    assert trace == {
        ("0", "prune", 1): {7, 9, 18}, ("0", "prune", 2): {8, 10}, ("0", "contract", 1): {2, 3, 6},
        ("1", "prune", 1): {5, 17}, ("1", "contract", 1): {15, 16},
    }
    merged = sites.merge_site_stakes(red.graph)
    final = reduce_graph(spark, merged, 1, 11, resume=False)
    assert _stakes(final.graph) == [(1, 11, "0.6")]
    assert sites.controls_across_sites(spark, rows, 1, 11, resume=False).first().controls is True


def test_mirror_copy_is_not_counted_twice(spark):
    rows = _rows(spark, [("a", 1, 2, "0.6", "N"), ("a", 2, 3, "0.1", "V"), ("a", 1, 3, "0.3", "V"),
                         ("b", 2, 3, "0.1", "I"), ("b", 1, 3, "0.3", "I")])
    assert sites.controls_across_sites(spark, rows, 1, 3, resume=False).first().controls is False


def test_unknown_kind_fails_with_row(spark):
    import pytest

    rows = _rows(spark, [("a", 1, 2, "0.6", "N"), ("a", 2, 3, "0.6", "Z")])
    with pytest.raises(Exception, match="unknown stake kind 'Z'"):
        sites.controls_across_sites(spark, rows, 1, 3, resume=False).collect()


def test_reduction_keeps_the_answer_on_random_graphs(spark):
    rng = random.Random(11)
    data = []
    for gid in range(80):
        n = rng.randint(3, 9)
        for o, d, w in random_graph(rng, n, rng.randint(2, 3 * n)):
            data.append((gid, o, d, w))
    df = spark.createDataFrame([(g, o, d, Decimal(w)) for g, o, d, w in data], "gid bigint, owner bigint, owned bigint, share decimal(18,12)")
    g = G.consolidate(df, ("gid",))
    by_gid = {}
    for gid, o, d, w in data:
        by_gid.setdefault(gid, []).append((o, d, w))
    for prune_first in (True, False):
        red = reduce_graph(spark, g, 1, 2, keys=("gid",), prune_first=prune_first, resume=False)
        left = {(r.gid, r.owner, r.owned): r.share for r in red.graph.collect()}
        for gid, stakes in by_gid.items():
            answer = left.get((gid, 1, 2), Decimal(0)) > Decimal("0.5")
            assert answer == brute.controls(stakes, 1, 2), (gid, prune_first, stakes)
        traced = red.trace().collect()
        assert len({(r.gid, r.company) for r in traced}) == len(traced)
        assert all(r.company not in (1, 2) for r in traced)


def test_site_split_keeps_the_answer(spark):
    rng = random.Random(5)
    for trial in range(3):
        n = 8
        stakes = random_graph(rng, n, 18)
        site = {c: rng.choice("xyz") for c in range(1, n + 1)}
        rows = []
        for o, d, w in stakes:
            if site[o] == site[d]:
                rows.append((site[o], o, d, w, "N"))
            else:
                rows.append((site[o], o, d, w, "V"))
                rows.append((site[d], o, d, w, "I"))
        df = _rows(spark, rows)
        for s, t in [(1, 2), (3, 4)]:
            got = sites.controls_across_sites(spark, df, s, t, resume=False).first().controls
            assert got == brute.controls(stakes, s, t), (trial, s, t, rows)


def test_roles_follow_first_match(spark):
    # 1 holds 0.6 of 2; 2 holds 0.3 of 3 with 4 holding 0.3; 3 owns nothing
    df = _rows(spark, [("a", 1, 2, "0.6", "N"), ("a", 2, 3, "0.3", "N"), ("a", 4, 3, "0.3", "N"), ("a", 3, 5, "0.6", "N")])
    g = G.consolidate(to_stakes(df), ("site",))
    roles = {r.company: r.role for r in G.classify(g, ["site"], 1, 5).collect()}
    assert roles == {1: "protected", 5: "protected", 2: "absorbable", 4: "removable", 3: "kept"}
    assert whole_graph(to_stakes(df)).where(F.col("owner") == 1).count() == 1


def test_missing_incoming_copy_keeps_the_answer(spark):
    # site b lacks the I copy of 1 -> 2, so by kinds alone b would prune 2 (held 0.2 there)
    rows = _rows(spark, [("a", 1, 2, "0.6", "V"), ("b", 9, 2, "0.2", "N"), ("b", 2, 3, "0.6", "N"),
                         ("b", 4, 3, "0.1", "N")])
    assert sites.controls_across_sites(spark, rows, 1, 3, resume=False).first().controls is True
    assert brute.controls([(1, 2, "0.6"), (9, 2, "0.2"), (2, 3, "0.6"), (4, 3, "0.1")], 1, 3)


def test_reduced_graph_equals_the_rules(spark):
    rng = random.Random(29)
    data = []
    for gid in range(80):
        n = rng.randint(3, 10)
        data += [(gid, o, d, w) for o, d, w in random_graph(rng, n, rng.randint(3, 3 * n))]
    df = spark.createDataFrame([(g, o, d, Decimal(w)) for g, o, d, w in data], "gid bigint, owner bigint, owned bigint, share decimal(18,12)")
    g = G.consolidate(df, ("gid",))
    per = {}
    for gid, o, d, w in data:
        per.setdefault(gid, [])
        per[gid].append((o, d, w))
    for prune_first in (True, False):
        red = reduce_graph(spark, g, 1, 2, keys=("gid",), prune_first=prune_first, resume=False)
        got = {(r.gid, r.owner, r.owned): r.share.normalize() for r in red.graph.collect()}
        exp = {}
        for gid, stakes in per.items():
            for (o, d), w in brute.reduce(dict(brute.consolidated(stakes)), 1, 2, prune_first).items():
                exp[(gid, o, d)] = w.normalize()
        assert got == exp, prune_first


def test_reduction_round_limit_is_an_error(spark):
    import pytest

    from holdnet.state import RoundLimitError

    rows = _rows(spark, TWO_SITE)
    g = whole_graph(to_stakes(rows))
    with pytest.raises(RoundLimitError):
        reduce_graph(spark, g, 1, 11, max_rounds=1, resume=False)


def test_a_company_goes_with_its_last_stake(spark):
    """20 owns 21 owns 22: the ends are removable, and 21 has no stake left after them."""
    g = spark.createDataFrame([(20, 21, Decimal("0.6")), (21, 22, Decimal("0.6"))], "owner bigint, owned bigint, share decimal(18,12)")
    trace = reduce_graph(spark, g, 1, 11).trace().collect()
    assert {(r.phase, r.round, r.company, r.outcome) for r in trace} == {("prune", 1, c, "removed") for c in (20, 21, 22)}


def test_pruning_around_lost_stakes_equals_pruning_the_whole_graph(spark, monkeypatch):
    """Large graphs look only at companies that lost a stake; here small ones do so too."""
    rng = random.Random(17)
    data = [(gid, o, d, Decimal(w)) for gid in range(40) for o, d, w in random_graph(rng, 9, rng.randint(6, 18))]
    data += [(40, i, i + 1, Decimal(".6")) for i in range(3, 9)]
    rows = spark.createDataFrame(data, "gid int, owner bigint, owned bigint, share decimal(18,12)")
    g = G.consolidate(rows, ("gid",)).cache()
    boundary = g.where("owned % 4 = 0").select("gid", F.col("owned").alias("company")).distinct()

    def reduced():
        red = reduce_graph(spark, g, 1, 2, keys=("gid",), boundary=boundary, resume=False)
        return sorted(map(tuple, red.graph.collect())), sorted(map(tuple, red.trace().collect())), red.steps

    graph, trace, _ = reduced()
    monkeypatch.setattr(reduce, "LARGE_GRAPH", 0)
    monkeypatch.setattr(reduce, "FEW_TOUCHED", 0)
    graph_around, trace_around, steps = reduced()
    assert graph_around == graph and trace_around == trace
    assert sum("touched" in step for step in steps) > 1


def test_contracting_around_lost_stakes_equals_contracting_the_whole_graph(spark, monkeypatch):
    """After the first contraction, large graphs look only at companies that lost a stake; here a small one does so too."""
    rng = random.Random(23)
    data = [(gid, o, d, Decimal(w)) for gid in range(40) for o, d, w in random_graph(rng, 12, rng.randint(14, 30))]
    # 1 absorbs 4 and so gets over half of 6, absorbs 6 and so gets over half of 7, and so on.
    data += [(40, 1, 4, Decimal(".6")), (40, 9, 10, Decimal(".3"))]
    data += [(40, o, d, Decimal(".3")) for d in range(6, 10) for o in (1, 4 if d == 6 else d - 1)]
    rows = spark.createDataFrame(data, "gid int, owner bigint, owned bigint, share decimal(18,12)")
    g = G.consolidate(rows, ("gid",)).cache()
    boundary = g.where("owned % 5 = 0").select("gid", F.col("owned").alias("company")).distinct()

    def reduced():
        red = reduce_graph(spark, g, 1, 2, keys=("gid",), boundary=boundary, prune_first=False, resume=False)
        return sorted(map(tuple, red.graph.collect())), sorted(map(tuple, red.trace().collect())), red.steps

    graph, trace, _ = reduced()
    for name in ("LARGE_GRAPH", "FEW_TOUCHED", "FEW_GONE"):
        monkeypatch.setattr(reduce, name, 0)
    graph_around, trace_around, steps = reduced()
    assert graph_around == graph and trace_around == trace
    assert sum("touched" in step for step in steps) > 2
