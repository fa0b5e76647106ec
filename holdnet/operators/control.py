"""Deciding control.

``C(s)`` is the smallest set that contains ``s`` and every company in which
the members of ``C(s)`` together hold strictly more than one half, summed
exactly. Shares never multiply along a chain; minority stakes of several
controlled companies add up, so this is more than reachability over majority
stakes.

The control set is computed by semi-naive expansion: round ``r`` joins only
the companies that joined in round ``r - 1`` (the frontier) with their stakes,
adds those contributions to the running totals of the companies they hold,
and admits every company whose total passes one half. Many sources expand in
one job: every row carries the key of the expansion it belongs to. Each round
is written to the job's state folder (:mod:`holdnet.state`). Every few rounds
the history is folded into one row per company, so that a round reads the last
fold and the few rounds since, however long the expansion goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from holdnet.functions.columns import SHARE, TOTAL, half, zero_total
from holdnet.state import RoundLimitError, Rounds

DEFAULT_MAX_ROUNDS = 10_000
# A fold makes each later round read two tables, which only pays off in long expansions.
FOLD_EVERY = 32
# From so many members on, a round whose newcomers are fewer than one in so many of them reads only
# the history of the companies that they hold. It costs one more write.
LONG_HISTORY = 500_000
FEW_NEWCOMERS = 8

JoinFn = Callable[[DataFrame, DataFrame], DataFrame]


def _equi_join(frontier: DataFrame, graph: DataFrame) -> DataFrame:
    return frontier.join(graph, frontier["company"] == graph["owner"]).drop("owner", "company")


def whole_graph(stakes: DataFrame) -> DataFrame:
    """All stakes of all sites as one consolidated graph, self-holdings dropped.

    The stakes in one company are in one partition, so sums per company need no further shuffle.
    """
    return (
        stakes.where(F.col("owner") != F.col("owned"))
        .repartition("owned")
        .groupBy("owner", "owned")
        .agg(F.sum("share").cast(SHARE).alias("share"))
    )


# --- stop tests -------------------------------------------------------------


def _tests(graph: DataFrame, s: int, t: int) -> DataFrame:
    """The three stop tests as one aggregate over the stakes touching s or t."""
    own_s = F.col("owner") == F.lit(s)
    into_t = F.col("owned") == F.lit(t)
    rel = graph.where(own_s | into_t)
    return rel.agg(
        F.coalesce(F.bool_or(own_s & into_t & (F.col("share") > half())), F.lit(False)).alias("_direct"),
        F.coalesce(F.bool_or(own_s & (F.col("share") > half())), F.lit(False)).alias("has_majority"),
        F.coalesce(F.sum(F.when(into_t, F.col("share"))), zero_total()).cast(TOTAL).alias("held_share"),
    ).select(
        F.lit(s).cast("bigint").alias("source"),
        F.lit(t).cast("bigint").alias("target"),
        (F.lit(s == t) | F.col("_direct")).alias("direct"),
        "has_majority",
        "held_share",
        (F.col("held_share") > half()).alias("controllable"),
    )


def source_has_majority(graph: DataFrame, s: int) -> DataFrame:
    """A source with no stake above one half controls nothing but itself."""
    own = graph.where(F.col("owner") == F.lit(s))
    return own.agg(
        F.coalesce(F.bool_or(F.col("share") > half()), F.lit(False)).alias("has_majority")
    ).select(F.lit(s).cast("bigint").alias("source"), "has_majority")


def target_held_share(graph: DataFrame, t: int) -> DataFrame:
    """A target held one half or less in total cannot be controlled by anyone."""
    held = graph.where(F.col("owned") == F.lit(t)).agg(
        F.coalesce(F.sum("share"), zero_total()).cast(TOTAL).alias("held_share")
    )
    return held.select(
        F.lit(t).cast("bigint").alias("target"),
        "held_share",
        (F.col("held_share") > half()).alias("controllable"),
    )


def direct_control(graph: DataFrame, s: int, t: int) -> DataFrame:
    """The source alone holds more than one half of the target (or is the target)."""
    return _tests(graph, s, t).select("source", "target", "direct")


def quick_verdict(graph: DataFrame, s: int, t: int) -> DataFrame:
    """Yes, no or undecided from the three stop tests, without any expansion."""
    tests = _tests(graph, s, t)
    decided_no = ~F.col("has_majority") | ~F.col("controllable")
    return tests.select(
        "source",
        "target",
        (F.col("direct") | decided_no).alias("decided"),
        F.when(F.col("direct"), F.lit(True)).when(decided_no, F.lit(False)).alias("controls"),
    )


# --- expansion --------------------------------------------------------------


def expand(
    spark: SparkSession,
    graph: DataFrame,
    seeds: DataFrame,
    keys: Sequence[str] = ("source",),
    targets: DataFrame | None = None,
    join: JoinFn = _equi_join,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    job: str = "expand",
    params: dict | None = None,
    resume: bool = True,
    closure: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Grow control sets from ``seeds`` (``keys..., company``) to their fixpoint.

    With ``closure`` (``company, member``: every company reachable from
    ``company`` along single majority stakes, see :func:`majority_closure`) a
    company joining brings its whole majority closure into the same round.
    The members are the same, in fewer rounds; round numbers then no longer
    follow the one-step definition.

    ``graph`` holds ``owner, owned, share`` and whatever ``join`` needs to pair
    a frontier row with its stakes. With ``targets`` (``keys..., target``) an
    expansion stops as soon as all of its targets have joined. Returns the
    members ``keys..., company, round`` (round 0 being the seed).

    State: one append-only frame ``rows`` with, per round, each non-member's
    added share (``add``) and whether its running total passed one half in that
    round (``joined``). Members are the joined rows; a round is one write whose
    counts come from an observation of that same write. ``folded`` sums the rows
    up every ``FOLD_EVERY`` rounds. The graph is copied into the state, unless it
    is ``stored``: a plain table that stays as it is while the job runs.

    Raises :class:`RoundLimitError` when ``max_rounds`` is reached first;
    nothing partial is returned.
    """
    keys = list(keys)
    inputs = (graph, seeds) if closure is None else (graph, seeds, closure)
    rounds = Rounds(spark, job, dict(params or {}, keys=tuple(keys), closure=closure is not None), inputs, resume=resume)
    last = rounds.last()
    if last is None:
        if not stored:
            rounds.write(0, "graph", graph, reread=False)
        if closure is not None:
            rounds.write(0, "closure", closure.select("company", "member"), reread=False)
        seed_rows = seeds.select(
            *keys,
            F.col("company").alias("owned"),
            F.lit(None).cast(TOTAL).alias("add"),
            F.lit(True).alias("joined"),
            F.lit(True).alias("fresh"),
        ).distinct()
        n_targets = found = None
        if targets is not None:
            tg = rounds.write(0, "targets", targets.select(*keys, "target").distinct())
            seed_rows = _flag_targets(seed_rows, tg, keys)
            n_targets = tg.count()
        new_n, found = _observed_write(rounds, 0, seed_rows, targets is not None)
        rounds.complete(0, new=new_n, pending=None if n_targets is None else n_targets - found)
        last = rounds.last()
    g = graph if stored else rounds.read(0, "graph")
    cl = rounds.read(0, "closure") if closure is not None else None
    tg = rounds.read(0, "targets") if targets is not None else None
    r = last["round"]
    new_n, pending_n = last["new"], last["pending"]
    while new_n > 0 and (pending_n is None or pending_n > 0):
        r += 1
        if r > max_rounds:
            raise RoundLimitError(f"{job}: no fixpoint after {max_rounds} rounds")
        fold = (r - 1) // FOLD_EVERY * FOLD_EVERY
        recent = rounds.read_upto(r - 1, "rows", after=fold - 1)
        # Read alone, a small frontier is known to be small, and the stakes stay where they are.
        frontier = rounds.read(r - 1, "rows").where("fresh").select(*keys, F.col("owned").alias("company"))
        history = _with_fold(rounds, recent, keys, fold)
        # Expansions without newcomers are over, and so is the use of their history.
        hist = history.join(frontier.select(*keys), keys, "left_semi")
        if tg is not None:
            # Only the few members that are targets are compared with them.
            reached = history.where("joined").select(*keys, F.col("owned").alias("target")).join(tg, [*keys, "target"], "left_semi")
            open_keys = tg.join(reached, [*keys, "target"], "left_anti").select(*keys).distinct()
            frontier = frontier.join(open_keys, keys, "left_semi")
        extra = None
        if cl is not None:
            # the majority closure of last round's newcomers joins now and contributes now
            members = hist.where("joined").select(*keys, "owned")
            extra = (
                frontier.join(cl, "company")
                .select(*keys, F.col("member").alias("owned"))
                .distinct()
                .join(members, [*keys, "owned"], "left_anti")
            )
            frontier = frontier.unionByName(extra.select(*keys, F.col("owned").alias("company")))
            hist = hist.unionByName(extra.select(*keys, "owned", F.lit(None).cast(TOTAL).alias("add"), F.lit(True).alias("joined")))
        # Running totals: this round's contributions plus the earlier ones of
        # the same companies, in one aggregation over history and this round.
        contrib = join(frontier, g).select(*keys, "owned", F.col("share").cast(TOTAL).alias("add"))
        n_members = sum(done["new"] for done in rounds.progress())
        if cl is None and n_members > LONG_HISTORY and new_n * FEW_NEWCOMERS < n_members:
            # Written first, few contributions are known to be few, and pick their own companies out of
            # the history, which stays where it is.
            contrib = rounds.write(r, "contributions", contrib.groupBy(*keys, "owned").agg(F.sum("add").cast(TOTAL).alias("add")))
            hist = history.join(contrib.select(*keys, "owned"), [*keys, "owned"], "left_semi")
        both = contrib.select("*", F.lit(False).alias("joined"), F.lit(True).alias("_now")).unionByName(
            hist.withColumn("_now", F.lit(False))
        )
        step = (
            both.groupBy(*keys, "owned")
            .agg(
                F.sum(F.when(F.col("_now"), F.col("add"))).alias("add"),
                F.sum("add").alias("_total"),
                F.bool_or("_now").alias("_touched"),
                F.bool_or("joined").alias("_member"),
            )
            .where("_touched and not _member")
            .select(*keys, "owned", F.col("add").cast(TOTAL).alias("add"), (F.col("_total") > half()).alias("joined"))
            .withColumn("fresh", F.col("joined"))
        )
        if extra is not None:
            step = step.unionByName(
                extra.select(
                    *keys, "owned", F.lit(None).cast(TOTAL).alias("add"),
                    F.lit(True).alias("joined"), F.lit(False).alias("fresh"),
                )
            )
        if tg is not None:
            step = _flag_targets(step, tg, keys)
        new_n, found = _observed_write(rounds, r, step, tg is not None)
        if pending_n is not None:
            pending_n -= found
        if r % FOLD_EVERY == 0 and new_n > 0:
            recent = rounds.read_upto(r, "rows", after=fold - 1)
            totals = _with_fold(rounds, recent, keys, fold).groupBy(*keys, "owned")
            totals = totals.agg(F.sum("add").cast(TOTAL).alias("add"), F.bool_or("joined").alias("joined"))
            rounds.write(r, "folded", totals, reread=False)
        rounds.complete(r, new=new_n, pending=pending_n)
    rows = rounds.read_upto(r, "rows")
    return rows.where("joined").select(*keys, F.col("owned").alias("company"), "round")


def _with_fold(rounds: Rounds, recent: DataFrame, keys: list[str], fold: int) -> DataFrame:
    """The whole history: ``recent`` rows, and those up to round ``fold`` in one row per company."""
    columns = [*keys, "owned", "add", "joined"]
    if fold == 0:
        return recent.select(*columns)
    return rounds.read(fold, "folded").select(*columns).unionByName(recent.where(F.col("round") > fold).select(*columns))


def majority_closure(spark: SparkSession, graph: DataFrame, max_rounds: int = DEFAULT_MAX_ROUNDS,
                     resume: bool = True) -> DataFrame:
    """Every pair (company, member) where ``member`` is reachable from ``company``
    along stakes above one half; all such members are controlled by ``company``.

    Path doubling: round ``k`` composes the pairs known so far with
    themselves, so paths of length up to ``2^k`` are covered after ``k``
    rounds. Its size is the sum over companies of their majority descendants.
    """
    rounds = Rounds(spark, "majority_closure", {}, (graph,), resume=resume)
    last = rounds.last()
    if last is None:
        links = graph.where(F.col("share") > half()).select(
            F.col("owner").alias("company"), F.col("owned").alias("member")
        ).distinct()
        obs = Observation("closure0")
        rounds.write(0, "pairs", links.observe(obs, F.count(F.lit(1)).alias("n")), reread=False)
        rounds.complete(0, n=int(obs.get["n"]))
        last = rounds.last()
    r, n = last["round"], last["n"]
    while not last.get("fin"):
        r += 1
        if r > max_rounds:
            raise RoundLimitError(f"majority closure: no fixpoint after {max_rounds} rounds")
        pairs = rounds.read(r - 1, "pairs")
        second = pairs.select(F.col("company").alias("member"), F.col("member").alias("_far"))
        longer = pairs.join(second, "member").select("company", F.col("_far").alias("member"))
        grown = pairs.unionByName(longer).where(F.col("company") != F.col("member")).distinct()
        obs = Observation(f"closure{r}")
        rounds.write(r, "pairs", grown.observe(obs, F.count(F.lit(1)).alias("n")), reread=False)
        m = int(obs.get["n"])
        rounds.complete(r, n=m, fin=1 if m == n else 0)
        last = rounds.last()
        n = m
    return rounds.read(r, "pairs")


def _flag_targets(rows: DataFrame, targets: DataFrame, keys: list[str]) -> DataFrame:
    flag = targets.select(*keys, F.col("target").alias("owned"), F.lit(True).alias("_is_target"))
    return rows.join(flag, [*keys, "owned"], "left").withColumn(
        "_is_target", F.coalesce(F.col("_is_target"), F.lit(False))
    )


def _observed_write(rounds: Rounds, r: int, step: DataFrame, with_targets: bool) -> tuple[int, int]:
    """Write one round and return (members added, targets reached) from the same job."""
    obs = Observation(f"round{r}")
    metrics = [F.count(F.when(F.col("joined"), 1)).alias("new")]
    if with_targets:
        metrics.append(F.count(F.when(F.col("joined") & F.col("_is_target"), 1)).alias("found"))
    rounds.write(r, "rows", step.observe(obs, *metrics).drop("_is_target"), reread=False)
    got = obs.get
    return int(got["new"]), int(got.get("found", 0))


def _counted_write(rounds: Rounds, r: int, name: str, rows: DataFrame) -> int:
    """Write one frame of a round and return its number of rows from the same job."""
    obs = Observation(f"{name}{r}")
    rounds.write(r, name, rows.observe(obs, F.count(F.lit(1)).alias("n")), reread=False)
    return int(obs.get["n"])


def _seed(spark: SparkSession, s: int) -> DataFrame:
    return spark.range(1).select(
        F.lit(s).cast("bigint").alias("source"), F.lit(s).cast("bigint").alias("company")
    )


def control_set(spark: SparkSession, graph: DataFrame, s: int, **kw) -> DataFrame:
    """Every company ``s`` controls, other than ``s``, with the round it joins in."""
    members = expand(spark, graph, _seed(spark, s), job="control_set", params={"s": s}, **kw)
    return members.where(F.col("round") > 0).select(
        "source", "company", F.col("round").cast("int").alias("round")
    )


def controls(spark: SparkSession, graph: DataFrame, s: int, t: int, **kw) -> DataFrame:
    """Does ``s`` control ``t``? One row: ``source, target, controls``.

    The stop tests run first; only an undecided pair expands, and the
    expansion stops in the round ``t`` joins.
    """
    verdict = quick_verdict(graph, s, t).first()
    if verdict["decided"]:
        answer = bool(verdict["controls"])
    else:
        seeds = _seed(spark, s)
        targets = spark.range(1).select(
            F.lit(s).cast("bigint").alias("source"), F.lit(t).cast("bigint").alias("target")
        )
        members = expand(
            spark, graph, seeds, targets=targets, job="controls", params={"s": s, "t": t}, **kw
        )
        answer = members.where(F.col("company") == F.lit(t)).limit(1).count() > 0
    return spark.range(1).select(
        F.lit(s).cast("bigint").alias("source"),
        F.lit(t).cast("bigint").alias("target"),
        F.lit(answer).alias("controls"),
    )


def decide_pairs(
    spark: SparkSession, graph: DataFrame, pairs: DataFrame, job: str = "pairs", accelerate: bool = False, **kw
) -> DataFrame:
    """Decide many ``(source, target)`` pairs at once; one expansion per distinct source.

    Targets held at most one half in total are answered without expansion, and
    a source stops expanding once all of its targets have joined.
    """
    from holdnet.operators.trees import holder_trees, reached_targets

    held = graph.groupBy(F.col("owned").alias("target")).agg(F.sum("share").alias("_held"))
    open_pairs = (
        pairs.select("source", "target")
        .distinct()
        .where(F.col("source") != F.col("target"))
        .join(held.where(F.col("_held") > half()).select("target"), "target", "left_semi")
    )
    if accelerate:
        seeds = open_pairs.select("source", F.col("source").alias("company")).distinct()
        members = expand(spark, graph, seeds, targets=open_pairs, job=job, closure=majority_closure(spark, graph), **kw)
        found = members.where(F.col("round") > 0).select("source", F.col("company").alias("target"))
    else:
        trees = holder_trees(spark, graph, **kw)
        found = reached_targets(spark, trees, open_pairs, job=job, **kw)
    found = found.withColumn("_hit", F.lit(True))
    return pairs.join(found, ["source", "target"], "left").withColumn(
        "controls", (F.col("source") == F.col("target")) | F.coalesce(F.col("_hit"), F.lit(False))
    ).drop("_hit")


def control_relation(spark: SparkSession, graph: DataFrame, accelerate: bool = False, **kw) -> DataFrame:
    """Every pair of distinct companies where the first controls the second.

    Only owners of a majority stake can control anything, so only they seed an
    expansion; all of them expand together in one job.
    """
    from holdnet.operators.trees import controlled_pairs, holder_trees

    trees = None if accelerate else holder_trees(spark, graph, **kw)
    owners = (trees.graph if trees else graph).where(F.col("share") > half()).select(F.col("owner").alias("source")).distinct()
    if trees:
        return controlled_pairs(spark, trees, owners, job="control_relation", **kw)
    seeds = owners.withColumn("company", F.col("source"))
    members = expand(spark, graph, seeds, job="control_relation", closure=majority_closure(spark, graph), **kw)
    return members.where(F.col("round") > 0).select("source", F.col("company").alias("target"))


def top_group_relation(spark: SparkSession, graph: DataFrame, **kw) -> DataFrame:
    """The part of the control relation that groups need: pairs of top companies and those below.

    A company held one half or less has no controller, so it is top, and what it
    controls is not, unless both control each other. These expand first; then
    only the majority owners that none of them controls. A company between a top
    and its group never expands, which leaves out most pairs of a deep group.
    """
    from holdnet.operators.trees import controlled_pairs, holder_trees

    trees = holder_trees(spark, graph, **kw)
    owners = trees.graph.where(F.col("share") > half()).select(F.col("owner").alias("source")).distinct()
    controllable = trees.companies.select(F.col("company").alias("source"))
    state = Rounds(spark, "free_groups_pairs", {}, (trees.graph,), resume=kw.get("resume", True))
    if state.last() is None:
        free = owners.join(controllable, "source", "left_anti")
        state.write(0, "pairs", controlled_pairs(spark, trees, free, job="free_groups", **kw), reread=False)
        state.complete(0)
    if state.last()["round"] == 0:
        covered = state.read(0, "pairs").select(F.col("target").alias("source")).distinct()
        rest = owners.join(controllable, "source", "left_semi").join(covered, "source", "left_anti")
        state.write(1, "pairs", controlled_pairs(spark, trees, rest, job="circular_groups", **kw), reread=False)
        state.complete(1)
    return state.read_upto(1, "pairs").select("source", "target")


def reach(
    spark: SparkSession,
    links: DataFrame,
    seeds: DataFrame,
    keys: Sequence[str] = ("source",),
    reverse: bool = False,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    job: str = "reach",
    params: dict | None = None,
    resume: bool = True,
) -> DataFrame:
    """Breadth-first reachability over ``links`` (``owner, owned``) from ``seeds``.

    Returns ``keys..., company, depth``, depth being the fewest links from the
    seed (0 for the seed itself). ``reverse`` follows links from owned to owner.
    """
    keys = list(keys)
    src, dst = ("owned", "owner") if reverse else ("owner", "owned")
    edges = links.select(F.col(src).alias("_from"), F.col(dst).alias("_to")).distinct()
    rounds = Rounds(spark, job, dict(params or {}, keys=tuple(keys), rev=reverse), (links, seeds), resume=resume)
    last = rounds.last()
    if last is None:
        rounds.write(0, "edges", edges, reread=False)
        rounds.complete(0, new=_counted_write(rounds, 0, "seen", seeds.select(*keys, "company").distinct()))
        last = rounds.last()
    e = rounds.read(0, "edges")
    r, new_n = last["round"], last["new"]
    while new_n > 0:
        r += 1
        if r > max_rounds:
            raise RoundLimitError(f"{job}: no fixpoint after {max_rounds} rounds")
        # Read alone, a small frontier is known to be small, and the links stay where they are.
        frontier = rounds.read(r - 1, "seen")
        nxt = (
            frontier.join(e, frontier["company"] == e["_from"])
            .select(*keys, F.col("_to").alias("company"))
            .distinct()
            .join(rounds.read_upto(r - 1, "seen").drop("round"), [*keys, "company"], "left_anti")
        )
        new_n = _counted_write(rounds, r, "seen", nxt)
        rounds.complete(r, new=new_n)
    return rounds.read_upto(r, "seen").withColumnRenamed("round", "depth")


def controllers_of(spark: SparkSession, graph: DataFrame, t: int, accelerate: bool = False, **kw) -> DataFrame:
    """Every company that controls ``t``: ``target, controller``.

    A controller reaches ``t`` through companies it controls, and a company
    held at most one half in total can join nobody's control set. So the
    candidates are found by walking holder links back from ``t`` through
    controllable companies only; every holder of such a company is a
    candidate too, so control sets restricted to the candidates decide
    membership of ``t`` exactly. Each candidate owning a majority stake there
    expands, stopping once ``t`` joins.
    """
    held = graph.groupBy("owned").agg(F.sum("share").alias("_held"))
    controllable = held.where(F.col("_held") > half()).select("owned")
    links = graph.join(controllable, "owned", "left_semi")
    seed = spark.range(1).select(F.lit(t).cast("bigint").alias("source"), F.lit(t).cast("bigint").alias("company"))
    anc = reach(spark, links, seed, reverse=True, job="ancestors", params={"t": t}).select("company")
    sub = links.join(anc.withColumnRenamed("company", "owner"), "owner", "left_semi").join(
        anc.withColumnRenamed("company", "owned"), "owned", "left_semi"
    )
    starters = (
        sub.where((F.col("share") > half()) & (F.col("owner") != F.lit(t)))
        .select(F.col("owner").alias("source"))
        .distinct()
    )
    target = F.lit(t).cast("bigint")
    found = decide_pairs(spark, sub, starters.withColumn("target", target), job="controllers_of", accelerate=accelerate, **kw)
    return found.where("controls").select("target", F.col("source").alias("controller"))


def coalition_share(spark: SparkSession, graph: DataFrame, s: int, t: int, **kw) -> DataFrame:
    """Why ``s`` does or does not control ``t``: the total share of ``t`` held by
    the companies ``s`` controls (``s`` included, ``t`` excluded)."""
    members = expand(
        spark,
        graph,
        _seed(spark, s),
        job="control_set",
        params={"s": s},
        **kw,
    ).select(F.col("company").alias("owner"))
    into_t = graph.where((F.col("owned") == F.lit(t)) & (F.col("owner") != F.lit(t)))
    held = into_t.join(members, "owner", "left_semi").agg(
        F.coalesce(F.sum("share"), zero_total()).cast(TOTAL).alias("held"),
        F.count_distinct("owner").alias("holders"),
    )
    return held.select(
        F.lit(s).cast("bigint").alias("source"),
        F.lit(t).cast("bigint").alias("target"),
        "held",
        "holders",
        (F.lit(s == t) | (F.col("held") > half())).alias("controls"),
    )


def majority_chains(spark: SparkSession, graph: DataFrame, s: int, **kw) -> DataFrame:
    """Companies reachable from ``s`` along single majority stakes, with the fewest links."""
    links = graph.where(F.col("share") > half())
    seen = reach(spark, links, _seed(spark, s), job="majority_chains", params={"s": s}, **kw)
    return seen.where(F.col("depth") > 0).select(
        "source", "company", F.col("depth").cast("int").alias("depth")
    )


# --- groups -----------------------------------------------------------------


def top_companies(relation: DataFrame) -> DataFrame:
    """Controllers that nothing outside their own control set controls.

    ``u`` is top unless some ``x`` controls ``u`` while ``u`` does not control
    ``x``. Only companies that control something are listed.
    """
    sources = relation.select("source").distinct()
    # Only pairs of two controllers tell which of them is on top.
    between = relation.join(sources.withColumnRenamed("source", "target"), "target", "left_semi")
    back = between.select(F.col("source").alias("target"), F.col("target").alias("source"))
    dominated = between.join(back, ["source", "target"], "left_anti").select(F.col("target").alias("source"))
    return sources.join(dominated, "source", "left_anti")


def ultimate_parents(relation: DataFrame) -> DataFrame:
    tops = top_companies(relation)
    return relation.join(tops, "source", "left_semi").select(
        F.col("target").alias("company"), F.col("source").alias("ultimate_parent")
    )


def group_members(relation: DataFrame) -> DataFrame:
    """Each top company with the number of companies it controls: ``parent, members``."""
    groups = relation.join(top_companies(relation), "source", "left_semi")
    return groups.groupBy(F.col("source").alias("parent")).agg(F.count(F.lit(1)).alias("members"))


def corporate_groups(relation: DataFrame, rows: DataFrame) -> DataFrame:
    """Each top company with the size of its group and the sites the group touches."""
    tops = top_companies(relation)
    groups = relation.join(tops, "source", "left_semi")
    members = group_members(relation)
    involved = groups.select(F.col("source").alias("parent"), F.col("target").alias("company")).unionByName(
        tops.select(F.col("source").alias("parent"), F.col("source").alias("company"))
    )
    company_sites = rows.select(
        "site", F.explode(F.array("owner", "owned")).alias("company")
    ).distinct()
    sites = involved.join(company_sites, "company").groupBy("parent").agg(
        F.count_distinct("site").alias("sites")
    )
    return members.join(sites, "parent", "left").select(
        "parent", "members", F.coalesce(F.col("sites"), F.lit(0)).cast("bigint").alias("sites")
    )


def largest_groups(groups: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest groups by members, ties to the smaller parent id, ranked 1..k."""
    top = groups.orderBy(F.col("members").desc(), F.col("parent").asc()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("members").desc(), F.col("parent").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "parent", "members")


def explain_control(spark: SparkSession, graph: DataFrame, s: int, t: int, max_rounds: int = DEFAULT_MAX_ROUNDS, **kw) -> DataFrame:
    """Why ``s`` controls ``t``: ``owner, owned, share, owner_round, owned_round``.

    Starting from ``t``, every company is proved by the stakes held in it by
    companies that joined the control set in earlier rounds, and those owners
    are proved in turn. No rows if ``s`` does not control ``t`` or is ``t``.
    """
    members = expand(spark, graph, _seed(spark, s), job="explain_control", params={"s": s}, **kw).select("company", "round")
    state = Rounds(spark, "explain_control_links", {}, resume=False)
    owners = members.select(F.col("company").alias("owner"), F.col("round").cast("int").alias("owner_round"))
    owned = members.select(F.col("company").alias("owned"), F.col("round").cast("int").alias("owned_round"))
    links = graph.where("share > 0").join(owners, "owner").join(owned, "owned").where("owner_round < owned_round")
    links = state.write(0, "links", links.select("owner", "owned", F.col("share").cast(TOTAL).alias("share"), "owner_round", "owned_round"))
    back = links.select(F.col("owned").alias("source"), F.col("owner").alias("target"))
    needed = state.write(0, "needed", links.where(F.col("owned") == t).select("owned").distinct())
    frontier = needed
    for r in range(1, max_rounds + 1):
        owners_of = frontier.join(back, F.col("owned") == F.col("source")).select(F.col("target").alias("owned"))
        frontier = state.write(r, "needed", owners_of.where(F.col("owned") != s).distinct().join(needed, "owned", "left_anti"))
        if frontier.isEmpty():
            return links.join(needed, "owned", "left_semi").select(*links.columns)
        needed = state.read_upto(r, "needed").select("owned")
    raise RoundLimitError(f"explain_control: not proved after {max_rounds} rounds")
