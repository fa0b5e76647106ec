"""Shrinking an ownership graph without changing whether ``s`` controls ``t``.

Two phases, each a loop of DataFrame rounds:

* **pruning** drops every removable company (one that owns nothing or is held
  at most one half in total) with all of its stakes, until none is left;
  removals cascade both upstream and downstream;
* **contraction** gives the stakes of every absorbable company (one with a
  single controlling holder) to its first non-absorbable ancestor, found by
  pointer doubling, sums the inherited stakes, and repeats with fresh roles,
  since summed stakes create new majorities.

Protected companies (``s``, ``t`` and, per site, the boundary) are never
removed. Every operator takes ``keys`` so all sites reduce in one job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from holdnet.functions.columns import ABSORBABLE, KEPT, PROTECTED, REMOVABLE, SHARE
from holdnet.operators.graph import Keys, classify, endpoints
from holdnet.state import RoundLimitError, Rounds

DEFAULT_MAX_ROUNDS = 10_000
PRUNE, CONTRACT = "prune", "contract"
# In a graph of more stakes than this, pruning looks only at companies that lost a stake in the round
# before, if they are fewer than one for so many stakes. That costs two more writes a round.
LARGE_GRAPH = 500_000
FEW_TOUCHED = 8
# Contraction does so too, and where fewer than one company for so many stakes goes, it leaves the stakes
# of all others as they are.
FEW_GONE = 50


def prune_step(graph: DataFrame, roles: DataFrame, keys: Keys = ()) -> DataFrame:
    """Drop every removable company and every stake touching one."""
    gone = roles.where(F.col("role") == REMOVABLE).select(*keys, "company")
    return (
        graph.join(gone.withColumnRenamed("company", "owner"), [*keys, "owner"], "left_anti")
        .join(gone.withColumnRenamed("company", "owned"), [*keys, "owned"], "left_anti")
        .select(*keys, "owner", "owned", "share")
    )


def _first_pointers(roles: DataFrame, keys: Keys) -> DataFrame:
    """Each absorbable company's holder, resolved when that holder is not absorbable."""
    heads = roles.select(*keys, F.col("company").alias("ptr"), F.col("role").alias("ptr_role"))
    ptr = (
        roles.where(F.col("role") == ABSORBABLE)
        .select(*keys, "company", F.col("parent").alias("ptr"))
        .join(heads, [*keys, "ptr"], "left")
    )
    done = F.coalesce(F.col("ptr_role") != ABSORBABLE, F.lit(True))
    return ptr.select(
        *keys,
        "company",
        "ptr",
        done.alias("done"),
        F.when(done & F.col("ptr_role").isin(KEPT, PROTECTED), F.col("ptr")).alias("ctrl"),
    )


def _jump(ptr: DataFrame, keys: Keys) -> DataFrame:
    """One pointer-doubling step: every unresolved pointer jumps to its pointer's pointer."""
    nxt = ptr.select(
        *keys,
        F.col("company").alias("ptr"),
        F.col("ptr").alias("_p"),
        F.col("done").alias("_d"),
        F.col("ctrl").alias("_c"),
    )
    open_ = ptr.where(~F.col("done")).drop("done", "ctrl").join(nxt, [*keys, "ptr"], "left")
    jumped = open_.select(
        *keys,
        "company",
        F.when(F.col("_d"), F.col("ptr")).otherwise(F.col("_p")).alias("ptr"),
        F.coalesce(F.col("_d"), F.lit(False)).alias("done"),
        F.when(F.col("_d"), F.col("_c")).alias("ctrl"),
    )
    return ptr.where("done").unionByName(jumped)


def resolve_controllers(
    spark: SparkSession,
    roles: DataFrame,
    keys: Keys = (),
    rounds: Rounds | None = None,
    tag: str = "ptr",
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """Follow holder links up from each absorbable company to the first
    non-absorbable one: ``keys..., company, controller``.

    Pointer doubling halves the remaining chain length every round, so a chain
    of depth ``d`` resolves in about ``log2(d)`` rounds. Companies resolving to
    a removable company get no row; so do those on a loop of absorbable
    companies, detected as a round that resolves nothing new.
    """
    rounds = rounds or Rounds(spark, "resolve", {"keys": tuple(keys)}, (roles,), resume=False)
    ptr = _first_pointers(roles, keys)
    j = 0
    ptr, open_n, _ = _write_ptr(rounds, tag, j, ptr)
    while open_n > 0:
        j += 1
        if j > max_rounds:
            raise RoundLimitError(f"pointer doubling: no fixpoint after {max_rounds} rounds")
        ptr, now_open, _ = _write_ptr(rounds, tag, j, _jump(ptr, keys))
        if now_open == open_n:
            break
        open_n = now_open
    return ptr.where(F.col("done") & F.col("ctrl").isNotNull()).select(
        *keys, "company", F.col("ctrl").alias("controller")
    )


def _write_ptr(rounds: Rounds, tag: str, j: int, ptr: DataFrame):
    obs = Observation(f"{tag}{j}")
    rounds.write(j, tag, ptr.observe(obs, F.count(F.when(~F.col("done"), 1)).alias("open")), reread=False)
    return rounds.read(j, tag), int(obs.get["open"]), None


def reassign_stakes(graph: DataFrame, roles: DataFrame, controllers: DataFrame, keys: Keys = ()) -> DataFrame:
    """Give each stake held by an absorbed company to its controller, unchanged in size.

    Only stakes into kept or protected companies remain; stakes held by a
    removable or unresolved company go. Rows are not summed, and a row with
    owner = owned may result.
    """
    keep = roles.where(F.col("role").isin(KEPT, PROTECTED)).select(*keys, "company")
    owner_map = keep.select(*keys, "company", F.col("company").alias("_new")).unionByName(
        controllers.select(*keys, "company", F.col("controller").alias("_new"))
    )
    return (
        graph.join(keep.withColumnRenamed("company", "owned"), [*keys, "owned"], "left_semi")
        .join(owner_map.withColumnRenamed("company", "owner"), [*keys, "owner"])
        .select(*keys, F.col("_new").alias("owner"), "owned", "share")
    )


def contract_step(graph: DataFrame, roles: DataFrame, controllers: DataFrame, keys: Keys = ()) -> DataFrame:
    """One contraction round: absorb, drop self-stakes, sum the inherited stakes."""
    moved = reassign_stakes(graph, roles, controllers, keys)
    return (
        moved.where(F.col("owner") != F.col("owned"))
        .groupBy(*keys, "owner", "owned")
        .agg(F.sum("share").cast(SHARE).alias("share"))
    )


def _contract_few(rounds: Rounds, k: int, graph: DataFrame, gone: DataFrame, controllers: DataFrame, keys: Keys) -> DataFrame:
    """:func:`contract_step` where few companies are ``gone``: only pairs that inherit a stake are summed anew."""
    pair = [*keys, "owner", "owned"]
    left = _stakes_at(graph, gone, "owned", keys, "left_anti")
    heirs = controllers.select(*keys, F.col("company").alias("owner"), "controller")
    moved = left.join(heirs, [*keys, "owner"]).select(*keys, F.col("controller").alias("owner"), "owned", "share")
    moved = rounds.write(k, "moved", moved.where("owner <> owned"))
    left = _stakes_at(left, gone, "owner", keys, "left_anti").select(*pair, "share")
    both = left.join(moved.select(*pair), pair, "left_semi").unionByName(moved)
    summed = both.groupBy(*pair).agg(F.sum("share").cast(SHARE).alias("share"))
    return left.join(moved.select(*pair), pair, "left_anti").unionByName(summed)


def surviving_companies(roles: DataFrame, ids: tuple[int, ...]) -> DataFrame:
    """Companies left after one contraction round: the kept ones plus ``ids`` (s and t)."""
    kept = roles.where(F.col("role") == KEPT).select("company", "role")
    spark = roles.sparkSession
    prot = spark.createDataFrame([(int(i),) for i in sorted(set(ids))], "company bigint").withColumn(
        "role", F.lit(PROTECTED)
    )
    return kept.join(prot.select("company"), "company", "left_anti").unionByName(prot)


@dataclass
class Reduction:
    """The result of :func:`reduce_graph`: the reduced graph and the per-step state."""

    rounds: Rounds
    keys: tuple[str, ...]
    ids: tuple[int, ...]
    steps: list[dict]

    @property
    def graph(self) -> DataFrame:
        return self.rounds.read(self.steps[-1]["round"], "g")

    def trace(self) -> DataFrame:
        """One row per company a step removed: ``keys..., phase, round, company, outcome``.

        A company is listed in the step after which it is no longer an endpoint
        of the graph, so one between two removable companies goes with them, in
        the round that takes its last stake. Its outcome comes from its role in that step: absorbed
        into a resolved controller, removed by pruning, or dropped.
        """
        keys = list(self.keys)
        parts = []
        for prev, cur in zip(self.steps, self.steps[1:]):
            k = prev["round"]
            if cur["n"] == prev["n"] and cur["pos"] == 0:
                continue  # the step that ended pruning removed nothing
            phase = PRUNE if prev["phase"] == 0 else CONTRACT
            after = self.rounds.read(cur["round"], "g")
            if cur.get("touched") is not None:
                # Only a company that lost a stake can have lost its last one.
                gone, touched = self.rounds.read(k, "gone"), self.rounds.read(cur["round"], "touched")
                before = gone.select(*keys, "company").union(touched.select(*keys, "company")).distinct()
                owners, owned = (_stakes_at(after, touched, end, keys).select(*keys, F.col(end).alias("company")) for end in ("owner", "owned"))
                after = owners.union(owned)
            else:
                # The first contraction gave every company a role.
                before = endpoints(self.rounds.read(k, "g"), keys) if phase == PRUNE else self.rounds.read(k, "roles").select(*keys, "company")
                after = endpoints(after, keys)
            gone = before.join(after, [*keys, "company"], "left_anti").where(
                ~F.col("company").isin(*self.ids)
            )
            if phase == CONTRACT:
                ctl = self.rounds.read(k, "ctl").select(*keys, "company", F.lit(True).alias("_abs"))
                gone = gone.join(ctl, [*keys, "company"], "left")
                outcome = F.when(F.col("_abs"), F.lit("absorbed")).otherwise(F.lit("dropped"))
            else:
                outcome = F.lit("removed")
            parts.append(
                gone.select(
                    *keys,
                    F.lit(phase).alias("phase"),
                    F.lit(int(cur["pos"])).alias("round"),
                    "company",
                    outcome.alias("outcome"),
                )
            )
        if not parts:
            spark = self.rounds.spark
            schema = ", ".join([f"{k} string" for k in keys] + ["phase string", "round int", "company bigint", "outcome string"])
            return spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def reduce_graph(
    spark: SparkSession,
    graph: DataFrame,
    s: int | None,
    t: int | None,
    keys: Keys = (),
    boundary: DataFrame | None = None,
    prune_first: bool = True,
    prune_only: bool = False,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    job: str = "reduce",
    params: dict | None = None,
    resume: bool = True,
) -> Reduction:
    """Prune (optionally) and contract ``graph`` to a fixpoint, protecting ``s``,
    ``t`` and ``boundary``.

    Each step writes the step's roles and the next graph to the job's state
    folder; a completed step is recorded with its phase and round, so a stopped
    run resumes after its last completed step. Raises
    :class:`RoundLimitError` instead of returning a partial graph.
    """
    keys = tuple(keys)
    ids = tuple(x for x in (s, t) if x is not None)
    inputs = (graph,) if boundary is None else (graph, boundary)
    p = dict(params or {}, s=s, t=t, keys=keys, prune_first=prune_first, prune_only=prune_only)
    rounds = Rounds(spark, job, p, inputs, resume=resume)
    steps = rounds.progress()
    if not steps:
        if boundary is not None:
            rounds.write(0, "boundary", boundary.select(*keys, "company").distinct(), reread=False)
        n0 = _write_graph(rounds, 0, graph.select(*keys, "owner", "owned", "share"))
        rounds.complete(0, phase=0 if prune_first else 1, pos=0, fin=0, n=n0)
        steps = rounds.progress()
    bnd = rounds.read(0, "boundary") if boundary is not None else None
    while not steps[-1]["fin"]:
        cur = steps[-1]
        k, phase, rnd = cur["round"], cur["phase"], cur["pos"]
        if k >= max_rounds:
            raise RoundLimitError(f"{job}: no fixpoint after {max_rounds} rounds")
        g = rounds.read(k, "g")
        touched = None
        if cur.get("touched") is not None and cur["touched"] * FEW_TOUCHED < cur["n"]:
            touched = rounds.read(k, "touched")
        roles = _changed_roles(g, touched, list(keys), s, t, bnd)
        large = cur["n"] > LARGE_GRAPH
        if phase == 0:
            # no stake lost means no company was removable, since every company has a stake
            if large:
                # Written first, few companies are known to be few, and the graph stays where it is.
                roles = rounds.write(k, "gone", roles.where(F.col("role") == REMOVABLE))
            m = _write_graph(rounds, k + 1, prune_step(g, roles, list(keys)))
            if m == cur["n"]:
                rounds.complete(k + 1, phase=1, pos=0, fin=1 if prune_only else 0, n=m)
            elif large:
                n_touched = _write_touched(rounds, k + 1, g, roles, list(keys))
                rounds.complete(k + 1, phase=0, pos=rnd + 1, fin=0, n=m, touched=n_touched)
            else:
                rounds.complete(k + 1, phase=0, pos=rnd + 1, fin=0, n=m)
            steps = rounds.progress()
            continue
        obs = Observation(f"roles{k}")
        rounds.write(
            k,
            "roles",
            roles.observe(
                obs,
                F.count(F.when(F.col("role") == REMOVABLE, 1)).alias("rem"),
                F.count(F.when(F.col("role") == ABSORBABLE, 1)).alias("abs"),
            ),
            reread=False,
        )
        n_rem, n_abs = int(obs.get["rem"]), int(obs.get["abs"])
        roles = rounds.read(k, "roles")
        if n_rem == 0 and n_abs == 0:
            rounds.complete(k + 1, phase=phase, pos=rnd, fin=1, n=cur["n"])
            steps = rounds.progress()
            break
        # After the first contraction, companies that didn't get a new role are all kept or protected.
        few = touched is not None or (large and rnd > 0 and (n_rem + n_abs) * FEW_GONE < cur["n"])
        if few:
            gone = rounds.write(k, "gone", roles.where(F.col("role").isin(REMOVABLE, ABSORBABLE)))
            roles = _with_kept_parents(gone, list(keys))
        ctl = resolve_controllers(spark, roles, list(keys), rounds, tag=f"ptr{k}")
        ctl = rounds.write(k, "ctl", ctl)
        if few:
            m = _write_graph(rounds, k + 1, _contract_few(rounds, k, g, gone, ctl, list(keys)))
            n_touched = _write_touched(rounds, k + 1, g, gone, list(keys))
            rounds.complete(k + 1, phase=phase, pos=rnd + 1, fin=0, n=m, touched=n_touched)
        else:
            m = _write_graph(rounds, k + 1, contract_step(g, roles, ctl, list(keys)))
            rounds.complete(k + 1, phase=phase, pos=rnd + 1, fin=0, n=m)
        steps = rounds.progress()
    # a final marker without a graph only records that its step was the fixpoint
    done = [x for x in steps if not x["fin"]]
    if steps[-1]["fin"] and prune_only:
        done = steps
    return Reduction(rounds, keys, ids, done)


def _stakes_at(graph: DataFrame, companies: DataFrame, end: str, keys: Keys, how: str = "left_semi") -> DataFrame:
    return graph.join(companies.select(*keys, F.col("company").alias(end)), [*keys, end], how)


def _changed_roles(
    graph: DataFrame, touched: DataFrame | None, keys: Keys, s: int | None, t: int | None, boundary: DataFrame | None
) -> DataFrame:
    """Roles of the companies that lost a stake last round (``touched``); no other role can have changed."""
    if touched is None:
        return classify(graph, keys, s, t, boundary).select(*keys, "company", "role", "parent")
    into = _stakes_at(graph, touched, "owned", keys)
    out = _stakes_at(_stakes_at(graph, touched, "owner", keys), touched, "owned", keys, "left_anti")
    if boundary is not None:
        boundary = boundary.join(touched, [*keys, "company"], "left_semi")
    roles = classify(into.unionByName(out), keys, s, t, boundary).select(*keys, "company", "role", "parent")
    return roles.join(touched, [*keys, "company"], "left_semi")


def _with_kept_parents(gone: DataFrame, keys: Keys) -> DataFrame:
    """The roles in ``gone`` and those of the holders named there, which are kept if they aren't ``gone`` too."""
    holders = gone.where(F.col("role") == ABSORBABLE).select(*keys, F.col("parent").alias("company")).distinct()
    kept = holders.join(gone, [*keys, "company"], "left_anti")
    return gone.unionByName(kept.withColumn("role", F.lit(KEPT)).withColumn("parent", F.lit(None).cast("bigint")))


def _write_touched(rounds: Rounds, k: int, graph: DataFrame, gone: DataFrame, keys: Keys) -> int:
    """Write the companies at the other end of the stakes that went with ``gone``, and return their number."""
    held = _stakes_at(graph, gone, "owner", keys).select(*keys, F.col("owned").alias("company"))
    holders = _stakes_at(graph, gone, "owned", keys).select(*keys, F.col("owner").alias("company"))
    obs = Observation(f"touched{k}")
    rounds.write(k, "touched", held.union(holders).distinct().observe(obs, F.count(F.lit(1)).alias("n")), reread=False)
    return int(obs.get["n"])


def _write_graph(rounds: Rounds, k: int, g: DataFrame) -> int:
    obs = Observation(f"g{k}")
    rounds.write(k, "g", g.observe(obs, F.count(F.lit(1)).alias("n")), reread=False)
    return int(obs.get["n"])
