"""Strongly connected groups of a link graph, for cycles of majority stakes.

Distributed colouring, all steps DataFrame rounds:

1. **Trim**: a company on a cycle has both an incoming and an outgoing link
   inside the remaining graph; links whose ends lack one are dropped until
   nothing changes. Chains hanging off cycles disappear here.
2. **Colour**: every company takes the smallest id that reaches it
   (label propagation along links).
3. **Close**: for each colour, the companies of that colour that reach back to
   the colour's own company form one component.

Components found are removed and 2-3 repeat on what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from holdnet.state import RoundLimitError, Rounds

DEFAULT_MAX_ROUNDS = 100_000


def _write(rounds: Rounds, name: str, step: int, df: DataFrame, metric) -> tuple[DataFrame, int]:
    obs = Observation(f"{name}{step}")
    rounds.write(step, name, df.observe(obs, metric.alias("m")), reread=False)
    return rounds.read(step, name), int(obs.get["m"] or 0)


def strongly_connected(
    spark: SparkSession,
    links: DataFrame,
    job: str = "components",
    params: dict | None = None,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """Components of at least two companies: ``company, component`` (smallest id)."""
    rounds = Rounds(spark, job, dict(params or {}), (links,), resume=False)
    step = 0

    def tick():
        nonlocal step
        step += 1
        if step > max_rounds:
            raise RoundLimitError(f"{job}: no fixpoint after {max_rounds} rounds")
        return step

    e, n = _write(
        rounds, "e", tick(),
        links.select(F.col("owner").alias("src"), F.col("owned").alias("dst"))
        .where(F.col("src") != F.col("dst")).distinct(),
        F.count(F.lit(1)),
    )
    found = []
    while n > 0:
        # 1. trim
        while True:
            has_in = e.select(F.col("dst").alias("src")).distinct()
            has_out = e.select(F.col("src").alias("dst")).distinct()
            e2, n2 = _write(
                rounds, "e", tick(),
                e.join(has_in, "src", "left_semi").join(has_out, "dst", "left_semi"),
                F.count(F.lit(1)),
            )
            e = e2
            if n2 == n:
                break
            n = n2
        if n == 0:
            break
        # 2. colour: smallest id reaching each node
        nodes = e.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        lab, changed = _write(
            rounds, "lab", tick(), nodes.select("node", F.col("node").alias("label")), F.count(F.lit(1))
        )
        while changed > 0:
            incoming = (
                e.join(lab.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.min("label").alias("_in"))
            )
            upd = lab.join(incoming, "node", "left").select(
                "node",
                F.least("label", F.coalesce("_in", "label")).alias("label"),
                (F.coalesce(F.col("_in") < F.col("label"), F.lit(False))).alias("_ch"),
            )
            lab, changed = _write(rounds, "lab", tick(), upd, F.count(F.when(F.col("_ch"), 1)))
            lab = lab.drop("_ch")
        # 3. close: same-colour nodes reaching their colour's root
        same = (
            e.join(lab.select(F.col("node").alias("src"), F.col("label").alias("ls")), "src")
            .join(lab.select(F.col("node").alias("dst"), F.col("label").alias("ld")), "dst")
            .where(F.col("ls") == F.col("ld"))
            .select("src", "dst", F.col("ls").alias("label"))
        )
        same = rounds.write(step, "same", same)
        comp, new = _write(
            rounds, "comp", tick(),
            lab.where(F.col("node") == F.col("label")).select("node", "label"),
            F.count(F.lit(1)),
        )
        members = comp
        while new > 0:
            back = (
                same.join(members.select(F.col("node").alias("dst"), "label"), ["dst", "label"])
                .select(F.col("src").alias("node"), "label")
                .distinct()
                .join(members.select("node"), "node", "left_anti")
            )
            fresh, new = _write(rounds, "comp", tick(), back, F.count(F.lit(1)))
            members = members.unionByName(fresh)
            members = rounds.write(step, "members", members)
        sizes = members.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
        done = members.join(sizes, "label")
        done = rounds.write(step, "found", done)
        found.append(done.where(F.col("_n") >= 2).select(F.col("node").alias("company"), F.col("label").alias("component")))
        gone = done.select("node")
        e, n = _write(
            rounds, "e", tick(),
            e.join(gone.withColumnRenamed("node", "src"), "src", "left_anti").join(
                gone.withColumnRenamed("node", "dst"), "dst", "left_anti"
            ),
            F.count(F.lit(1)),
        )
    if not found:
        return spark.createDataFrame([], "company bigint, component bigint")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def majority_cycles(spark: SparkSession, graph: DataFrame, **kw) -> DataFrame:
    """Companies on cycles of majority stakes: ``company, cycle_id, size``."""
    links = graph.where(F.col("share") > F.lit(0.5).cast("decimal(18,12)")).select("owner", "owned")
    comp = strongly_connected(spark, links, job="majority_cycles", **kw)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        "company", F.col("component").alias("cycle_id"), "size"
    )
