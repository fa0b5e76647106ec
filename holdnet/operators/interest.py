"""Economic interest: what an owner has in every company when shares multiply.

A stake of 60% in a company that holds 50% of another is an interest of 30% in that
one. With cross-holdings there are chains without end, so interests are the solution
of a linear system, ``interest = direct + interest of all owners x their stakes``.

First the companies that the owner's chains reach are found. Only stakes between these
take part from then on, so the work depends on them and not on the size of the register.

Two values close in on the solution. The lower one counts the chains up to a length
that grows with every hop. The upper one starts at 1, which no interest exceeds, and
takes the same hops. Once both agree, so does everything in between, which is a bound
on the error and not an estimate. A round writes the state after several hops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from holdnet.operators.control import reach
from holdnet.state import RoundLimitError, Rounds

TOLERANCE = 1e-9
HOPS = 4
MAX_ROUNDS = 2000


def scaled_stakes(graph: DataFrame) -> DataFrame:
    """Stakes ``(owner, owned, part double)``; holders that have more than a whole company share it in proportion."""
    held = graph.groupBy("owned").agg(F.sum("share").alias("held"))
    part = F.col("share").cast("double") / F.greatest(F.col("held").cast("double"), F.lit(1.0))
    return graph.join(held, "owned").select("owner", "owned", part.alias("part"))


def economic_interest(
    spark: SparkSession, graph: DataFrame, s: int, tolerance: float = TOLERANCE,
    max_rounds: int = MAX_ROUNDS, resume: bool = True,
) -> DataFrame:
    """What ``s`` owns of every company it has any interest in: ``source, company, direct, interest``.

    ``graph`` holds ``owner, owned, share`` with one row for each pair, positive shares
    and no self-holdings. Chains never return to ``s``. An interest is at most
    ``tolerance`` of itself too low. Raises :class:`RoundLimitError` if ``max_rounds``
    rounds don't get that far, as with companies that hold all but nothing of each other.
    """
    rounds = Rounds(spark, "economic_interest", {"s": s, "tolerance": tolerance}, (graph,), resume=resume)
    last = rounds.last()
    if last is None:
        seed = spark.range(1).select(F.lit(s).cast("bigint").alias("source"), F.lit(s).cast("bigint").alias("company"))
        stakes = rounds.write(0, "stakes", graph.where(F.col("owned") != s).select("owner", "owned", "share"))
        reached = reach(spark, stakes, seed, job="interest_reach", params={"s": s}, resume=resume).select("company")
        # All holders of a reached company count towards its total; those out of reach pass nothing on.
        held = stakes.join(reached.withColumnRenamed("company", "owned"), "owned", "left_semi")
        inside = reached.withColumnRenamed("company", "owner")
        links = rounds.write(0, "links", scaled_stakes(held).join(inside, "owner", "left_semi"))
        start = links.where(F.col("owner") == s).select(
            F.col("owned").alias("company"), F.col("part").alias("low"), F.lit(0.0).alias("gap")
        )
        n = rounds.write(0, "interest", start).count()
        rounds.complete(0, n=n, closed=0, settled=int(n == 0))
        last = rounds.last()
    links = rounds.read(0, "links")
    direct = links.where(F.col("owner") == s).select("owned", F.col("part").alias("low"), F.lit(0.0).alias("gap"))
    inner = links.where(F.col("owner") != s)
    r = last["round"]
    while not last["settled"]:
        r += 1
        if r > max_rounds:
            raise RoundLimitError(f"economic_interest: not settled after {max_rounds} rounds")
        state = rounds.read(r - 1, "interest")
        if last["closed"] == 1:
            state = state.withColumn("gap", F.greatest(1 - F.col("low"), F.lit(0.0)))
        for _ in range(HOPS):
            # Summing has already dealt the companies out; with this hint they stay where they are.
            passed = state.hint("shuffle_hash").join(inner, F.col("company") == F.col("owner")).select(
                "owned", (F.col("low") * F.col("part")).alias("low"), (F.col("gap") * F.col("part")).alias("gap")
            )
            state = passed.unionByName(direct).groupBy(F.col("owned").alias("company")).agg(
                F.sum("low").alias("low"), F.sum("gap").alias("gap")
            )
        seen = Observation(f"interest{r}")
        too_wide = F.count_if(F.col("gap") > tolerance * F.col("low"))
        rounds.write(r, "interest", state.observe(seen, F.count("*").alias("n"), too_wide.alias("open")), reread=False)
        n, wide = seen.get["n"], seen.get["open"]
        # Upper values start once chains reach no further company: closed is 1 then, and more afterwards.
        closed = last["closed"] + 1 if last["closed"] or n == last["n"] else 0
        rounds.complete(r, n=n, closed=closed, settled=int(closed > 1 and wide == 0))
        last = rounds.last()
    own = direct.select(F.col("owned").alias("company"), F.col("low").alias("direct"))
    return rounds.read(r, "interest").join(own, "company", "left").select(
        F.lit(s).cast("bigint").alias("source"), "company",
        F.coalesce("direct", F.lit(0.0)).alias("direct"), F.col("low").alias("interest"),
    )
