"""Long chains of sole majority holders are settled together, not one company a round."""
from decimal import Decimal

from pyspark.sql import functions as F

from holdnet import state
from holdnet.operators import control

LENGTH = 40
CHAIN = [(i, i + 1) for i in range(1, LENGTH)]


def chain(spark):
    return spark.createDataFrame([(o, d, Decimal("0.6")) for o, d in CHAIN], "owner bigint, owned bigint, share decimal(18,12)")


def test_relation_in_few_rounds(spark):
    found = {(r.source, r.target) for r in control.control_relation(spark, chain(spark), max_rounds=9).collect()}
    assert found == {(s, t) for s in range(1, LENGTH + 1) for t in range(s + 1, LENGTH + 1)}


def test_groups_in_few_rounds(spark):
    found = control.ultimate_parents(control.top_group_relation(spark, chain(spark), max_rounds=9)).collect()
    assert {(r.company, r.ultimate_parent) for r in found} == {(t, 1) for t in range(2, LENGTH + 1)}


def test_stakes_in_a_company_are_shuffled_once(spark):
    graph = control.whole_graph(chain(spark))
    per_company = graph.groupBy("owned").agg(F.sum("share"))
    assert per_company._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_sources_without_a_majority_do_not_expand(spark, tmp_path):
    # 4 and 5 hang on nobody, and 3 has no majority in either.
    stakes = [(1, 4, "0.6"), (2, 4, "0.6"), (2, 5, "0.3"), (3, 5, "0.3"), (3, 6, "0.6")]
    graph = spark.createDataFrame([(o, d, Decimal(x)) for o, d, x in stakes], "owner bigint, owned bigint, share decimal(18,12)")
    state.use_state_dir(str(tmp_path))
    try:
        found = {tuple(r) for r in control.control_relation(spark, graph).collect()}
    finally:
        state.use_state_dir(None)
    assert found == {(1, 4), (2, 4), (3, 6)}
    rows = spark.read.parquet(*map(str, tmp_path.glob("control_relation-*/rows")))
    assert {r.source for r in rows.select("source").distinct().collect()} == {1, 2}


def test_pairs_in_few_rounds(spark):
    pairs = spark.createDataFrame([(1, LENGTH), (LENGTH, 1), (5, 30)], "source bigint, target bigint")
    found = {(r.source, r.target): r.controls for r in control.decide_pairs(spark, chain(spark), pairs, max_rounds=9).collect()}
    assert found == {(1, LENGTH): True, (LENGTH, 1): False, (5, 30): True}


def test_controllers_in_few_rounds(spark):
    found = {r.controller for r in control.controllers_of(spark, chain(spark), LENGTH, max_rounds=9).collect()}
    assert found == set(range(1, LENGTH))
