"""The companies on which a group hangs: without them, others leave its control.

One job answers for the loss of every company at once; each row carries the company
that is ``lost``.

1. Every member of the control set is proved by members of earlier rounds. Round by
   round, a member becomes doubtful for a lost company if too little of that proof is
   left. Stakes held by companies that are gone are stored in order of the round of the
   company they are held in, so a round skips those of the others.
2. A doubtful member may still be held by members of its own or later rounds. It comes
   back if those that stay hold over half of it, and so may others through it. Losses for
   which nothing comes back are settled and not looked at again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.functions.columns import TOTAL, half
from holdnet.operators.control import DEFAULT_MAX_ROUNDS, control_set
from holdnet.state import RoundLimitError, Rounds


def _doubtful(state: Rounds, members: DataFrame, stakes: DataFrame, last: int) -> DataFrame:
    """Pairs ``lost, company`` where the company's proof fails without the lost one; each lost company is a pair with itself."""
    earlier = stakes.where("owner_round < owned_round")
    proof = earlier.groupBy(F.col("owned").alias("company"), F.col("owned_round").alias("round")).agg(F.sum("share").alias("proof"))
    proof = state.write(0, "proof", proof)
    for r in range(1, max(last, 1) + 1):
        own = members.where(F.col("round") == r).select(F.col("company").alias("lost"), "company")
        gone = own
        if r > 1:
            pushed = state.read_upto(r - 1, "pushed").where(F.col("owned_round") == r)
            taken = pushed.where("lost <> company").groupBy("lost", "company").agg(F.sum("share").alias("taken"))
            left = taken.join(proof.where(F.col("round") == r), "company")
            gone = own.unionByName(left.where(F.col("proof") - F.col("taken") <= half()).select("lost", "company"))
        gone = state.write(r, "gone", gone)
        held = gone.join(earlier.where(F.col("owner_round") == r), F.col("company") == F.col("owner"))
        pushed = held.select("lost", F.col("owned").alias("company"), "share", "owned_round")
        state.write(r, "pushed", pushed.sortWithinPartitions("owned_round"), reread=False)
    return state.read_upto(r, "gone").select("lost", "company")


def control_bottlenecks(spark: SparkSession, graph: DataFrame, s: int, max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Companies whose loss takes others out of the control of ``s``: ``source, company, lost``.

    To lose a company means to drop all stakes that it holds and that are held in it;
    ``lost`` counts the other companies that ``s`` then no longer controls. Raises
    :class:`RoundLimitError` instead of returning partial counts.
    """
    state = Rounds(spark, "bottlenecks", {}, resume=False)
    found = control_set(spark, graph, s, max_rounds=max_rounds, resume=False).select("company", "round")
    source = spark.range(1).select(F.lit(s).cast("bigint").alias("company"), F.lit(0).alias("round"))
    members = state.write(0, "members", found.unionByName(source))
    side = lambda name: members.select(F.col("company").alias(name), F.col("round").alias(f"{name}_round"))
    stakes = state.write(0, "stakes", graph.join(side("owner"), "owner").join(side("owned"), "owned").where("owned_round > 0"))
    gone = _doubtful(state, members, stakes, members.agg(F.max("round")).first()[0])

    held = stakes.groupBy(F.col("owned").alias("company")).agg(F.sum("share").alias("held"))
    into = stakes.select("owner", F.col("owned").alias("next"), "share")
    reach = lambda pairs: pairs.join(into, F.col("company") == F.col("owner")).groupBy("lost", F.col("next").alias("company"))
    taken = reach(gone).agg(F.sum("share").alias("taken")).where("lost <> company")
    left = gone.where("lost <> company").join(taken, ["lost", "company"]).join(held, "company")
    open_ = state.write(0, "open", left.select("lost", "company", (F.col("held") - F.col("taken")).cast(TOTAL).alias("held")))
    for r in range(1, max_rounds + 1):
        back = open_.where(F.col("held") > half()).select("lost", "company")
        moving = back.select("lost").distinct()
        settled = open_.join(moving, "lost", "left_anti").groupBy("lost").count()
        state.write(r, "settled", settled, reread=False)
        more = reach(back).agg(F.sum("share").alias("more"))
        rest = open_.where(F.col("held") <= half()).join(moving, "lost", "left_semi").join(more, ["lost", "company"], "left")
        rest = rest.select("lost", "company", (F.col("held") + F.coalesce("more", F.lit(0))).cast(TOTAL).alias("held"))
        open_ = state.write(r, "open", rest)
        if open_.isEmpty():
            counts = state.read_upto(r, "settled")
            return counts.select(F.lit(s).cast("bigint").alias("source"), F.col("lost").alias("company"), F.col("count").alias("lost"))
    raise RoundLimitError(f"control_bottlenecks: not settled after {max_rounds} rounds")
