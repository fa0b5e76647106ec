"""Expansions that go on past several folds of their history."""

from brute import rounds as expected_rounds
from graphs import SCHEMA, stake_rows
from holdnet.operators import control
from holdnet.operators.control import control_set, expand, whole_graph
from holdnet.state import use_state_dir


def test_shares_of_early_rounds_count_after_folds(spark, monkeypatch):
    monkeypatch.setattr(control, "FOLD_EVERY", 3)
    # 100 is held 0.3 by the first company of a long chain and 0.3 by its last; 101 lacks the second part.
    n = 9
    stakes = [(i, i + 1, ".6") for i in range(1, n)] + [(2, 100, ".3"), (n, 100, ".3"), (2, 101, ".3"), (3, 101, ".2"), (n, 3, ".6"), (100, 102, ".6")]
    graph = whole_graph(spark.createDataFrame(stake_rows(stakes), SCHEMA))
    found = {r.company: r.round for r in control_set(spark, graph, 1).collect()}
    assert found == expected_rounds(stakes, 1)
    assert found[100] == n and 101 not in found


def test_few_newcomers_read_only_the_history_of_what_they_hold(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(control, "LONG_HISTORY", 0)
    monkeypatch.setattr(control, "FEW_NEWCOMERS", 1)
    n = 6
    stakes = [(i, i + 1, ".6") for i in range(1, n)] + [(2, 100, ".3"), (n, 100, ".3"), (2, 101, ".3"), (n, 1, ".6"), (100, 102, ".6")]
    graph = whole_graph(spark.createDataFrame(stake_rows(stakes), SCHEMA))
    use_state_dir(str(tmp_path))
    try:
        seeds = spark.createDataFrame([(1, 1), (4, 4), (100, 100)], "source bigint, company bigint")
        targets = spark.createDataFrame([(1, 102), (1, 101), (4, 5), (100, 102)], "source bigint, target bigint")
        found = expand(spark, graph, seeds).collect()
        stopped = expand(spark, graph, seeds, targets=targets, job="stopped").collect()
    finally:
        use_state_dir(None)
    for s in (1, 4, 100):
        assert {r.company: r.round for r in found if r.source == s and r.round > 0} == expected_rounds(stakes, s)
    assert {r.company: r.round for r in stopped if r.source == 1 and r.round > 0} == expected_rounds(stakes, 1)
    assert {r.company for r in stopped if r.source == 4} == {4, 5}
    assert list(tmp_path.glob("expand-*/contributions"))
