"""Since when and until when a company was controlled, over the register's whole history.

Control at different times doesn't interact, so all times are decided together: instead
of a company joining the control set, periods of it join. A round takes the companies
held by owners whose periods grew. For each of them it adds up what members hold, stake
by stake and only while stake and membership last, and keeps the periods in which the
sum is above one half. The sum changes only where a stake or a period begins or ends, so
the work follows the number of changes and not the number of points in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from holdnet.functions.columns import TOTAL, half
from holdnet.operators.control import DEFAULT_MAX_ROUNDS
from holdnet.operators.history import timed_stakes
from holdnet.state import RoundLimitError, Rounds

# Microseconds far outside any timestamp, for periods without a beginning or an end.
ALWAYS, NEVER = -(1 << 61), 1 << 61


def _micros(column: str, default: int) -> Column:
    return F.coalesce(F.unix_micros(column), F.lit(default))


def _timestamp(column: str) -> Column:
    return F.when(F.abs(column) < NEVER, F.timestamp_micros(column))


def held_periods(stakes: DataFrame, members: DataFrame) -> DataFrame:
    """When ``members (company, since, until)`` together hold over half of a company.

    ``stakes`` holds ``owner, owned, share, since, until``. Returns ``company, since,
    until, covered``: periods that neither overlap nor touch, and their whole length.
    """
    first, last = F.greatest("m.since", "s.since"), F.least("m.until", "s.until")
    held = stakes.alias("s").join(members.alias("m"), F.col("s.owner") == F.col("m.company")).where(first < last)
    steps = held.select(
        "s.owned", F.explode(F.array(F.struct(first.alias("at"), "s.share"), F.struct(last.alias("at"), (-F.col("s.share")).alias("share")))).alias("step")
    )
    steps = steps.groupBy(F.col("owned").alias("company"), F.col("step.at").alias("at")).agg(F.sum("step.share").alias("step"))
    in_time = Window.partitionBy("company").orderBy("at")
    steps = steps.withColumn("above", F.sum("step").over(in_time).cast(TOTAL) > half())
    turns = steps.withColumn("before", F.lag("above", 1, False).over(in_time)).where("above <> before")
    periods = turns.select("company", "above", F.col("at").alias("since"), F.lead("at").over(in_time).alias("until"))
    length = F.sum(F.col("until") - F.col("since")).over(Window.partitionBy("company"))
    return periods.where("above").select("company", "since", "until", length.alias("covered"))


def _latest(rounds: Rounds, r: int) -> DataFrame:
    """The periods of all members after round ``r``; a round only stores those of companies whose periods grew."""
    newest = F.max("round").over(Window.partitionBy("company"))
    return rounds.read_upto(r, "periods").withColumn("newest", newest).where("round = newest").drop("round", "newest")


def control_periods(
    spark: SparkSession, register: DataFrame, changes: DataFrame, s: int,
    max_rounds: int = DEFAULT_MAX_ROUNDS, resume: bool = True,
) -> DataFrame:
    """Every unbroken period in which ``s`` controls a company: ``source, company, valid_from, valid_to``.

    A period without a beginning was there before the first change, and one without an
    end still is after the last. Raises :class:`RoundLimitError` at ``max_rounds``.
    """
    rounds = Rounds(spark, "control_periods", {"s": s}, (register, changes), resume=resume)
    last = rounds.last()
    if last is None:
        stakes = timed_stakes(register, changes).where(F.col("owned") != s)
        since, until = _micros("valid_from", ALWAYS).alias("since"), _micros("valid_to", NEVER).alias("until")
        rounds.write(0, "stakes", stakes.select("owner", "owned", "share", since, until), reread=False)
        whole = [F.lit(s).cast("bigint").alias("company"), F.lit(ALWAYS).alias("since"), F.lit(NEVER).alias("until"), F.lit(NEVER).alias("covered")]
        rounds.write(0, "periods", spark.range(1).select(*whole), reread=False)
        rounds.complete(0, grew=1)
        last = rounds.last()
    stakes = rounds.read(0, "stakes")
    r = last["round"]
    while last["grew"]:
        r += 1
        if r > max_rounds:
            raise RoundLimitError(f"control_periods: no fixpoint after {max_rounds} rounds")
        # Both are read from tables of their own. Few companies are then known to be few, and the stakes stay where they are.
        grown = rounds.read(r - 1, "periods").select(F.col("company").alias("owner")).distinct()
        touched = rounds.write(r, "touched", stakes.join(grown, "owner", "left_semi").select("owned").distinct())
        known = _latest(rounds, r - 1)
        found = held_periods(stakes.join(touched, "owned", "left_semi"), known)
        # Periods only ever grow, so an equal length means equal periods.
        before = known.select("company", F.col("covered").alias("covered_before")).distinct()
        found = found.join(before, "company", "left").where(~F.col("covered").eqNullSafe(F.col("covered_before")))
        seen = Observation(f"periods{r}")
        rounds.write(r, "periods", found.drop("covered_before").observe(seen, F.count(F.lit(1)).alias("grew")), reread=False)
        rounds.complete(r, grew=seen.get["grew"])
        last = rounds.last()
    return _latest(rounds, r).where(F.col("company") != s).select(
        F.lit(s).cast("bigint").alias("source"), "company",
        _timestamp("since").alias("valid_from"), _timestamp("until").alias("valid_to"),
    )
