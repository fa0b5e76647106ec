"""Graph building blocks: consolidated stakes, company lists, profiles and roles.

Every operator takes ``keys``, the grouping columns that separate independent
graphs. ``("site",)`` treats each site's fragment as its own graph; ``()`` is
the whole register as one graph. The same code therefore serves one graph or
all sites at once, and a site never mixes with another because ``site`` is in
every join and grouping key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdnet.functions.columns import (
    ABSORBABLE,
    INCOMING,
    KEPT,
    LOCAL,
    OUTGOING,
    PROTECTED,
    REMOVABLE,
    SHARE,
    TOTAL,
    checked_kind,
    half,
    kind_letter,
    zero_total,
)

Keys = Sequence[str]


def consolidate(
    stakes: DataFrame,
    keys: Keys = (),
    drop_self: bool = True,
    share_type=SHARE,
    with_count: bool = False,
) -> DataFrame:
    """Sum parallel stakes per (owner, owned): where split holdings become one stake.

    Every row counts, repeats included; nothing is deduplicated. Self-holdings
    are dropped unless ``drop_self`` is false.
    """
    src = stakes.where(F.col("owner") != F.col("owned")) if drop_self else stakes
    aggs = [F.sum("share").cast(share_type).alias("share")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("row_count"))
    return src.groupBy(*keys, "owner", "owned").agg(*aggs)


def majority_stakes(graph: DataFrame) -> DataFrame:
    """Direct control: consolidated stakes strictly above one half."""
    return graph.where(F.col("share") > half())


def endpoints(stakes: DataFrame, keys: Keys = ()) -> DataFrame:
    """Distinct companies that are an owner or owned company of some stake."""
    return (
        stakes.select(*keys, F.explode(F.array("owner", "owned")).alias("company"))
        .distinct()
    )


def company_list(rows: DataFrame, keys: Keys = ("site",)) -> DataFrame:
    """Every endpoint of every row per site, flagged boundary when it is owned on a V or I row."""
    boundary = kind_letter("kind").isin(OUTGOING, INCOMING)
    ends = rows.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("owner").alias("company"), F.lit(False).alias("b")),
                F.struct(F.col("owned").alias("company"), boundary.alias("b")),
            )
        ).alias("e"),
    )
    return ends.groupBy(*keys, F.col("e.company").alias("company")).agg(
        F.bool_or("e.b").alias("is_boundary")
    )


def boundary_companies(rows: DataFrame, keys: Keys = ("site",)) -> DataFrame:
    """Companies each row declares, by kind: N both ordinary, V owner ordinary and
    owned boundary, I only owned as boundary. Boundary wins. Another kind fails."""
    letter = checked_kind(
        "kind",
        F.concat_ws(",", *[F.col(k).cast("string") for k in keys], F.col("owner").cast("string"),
                    F.col("owned").cast("string")),
    )
    declared = F.array(
        F.when(letter.isin(LOCAL, OUTGOING), F.struct(F.col("owner").alias("company"), F.lit(False).alias("b"))),
        F.struct(F.col("owned").alias("company"), (letter != LOCAL).alias("b")),
    )
    ends = rows.select(*keys, F.explode(F.filter(declared, lambda x: x.isNotNull())).alias("e"))
    return ends.groupBy(*keys, F.col("e.company").alias("company")).agg(
        F.bool_or("e.b").alias("is_boundary")
    )


def site_boundary(rows: DataFrame, keys: Keys = ("site",)) -> DataFrame:
    """The companies a site must protect: owned companies of its V and I rows."""
    return (
        rows.where(kind_letter("kind").isin(OUTGOING, INCOMING))
        .select(*keys, F.col("owned").alias("company"))
        .distinct()
    )


def ownership_profile(graph: DataFrame, keys: Keys = (), source: int | None = None) -> DataFrame:
    """Per company of a consolidated graph: total share held in it, its largest
    holder (ties to the smaller id), whether it has a majority holder and
    whether it owns anything. With ``source`` also the share ``source`` holds.

    One shuffle: each stake is exploded to its two endpoints and grouped once.
    """
    ends = graph.select(
        *keys,
        F.explode(
            F.array(
                F.struct(
                    F.col("owned").alias("company"),
                    F.col("share").alias("in_share"),
                    F.col("owner").alias("holder"),
                    F.lit(False).alias("out"),
                ),
                F.struct(
                    F.col("owner").alias("company"),
                    F.lit(None).cast(SHARE).alias("in_share"),
                    F.lit(None).cast("bigint").alias("holder"),
                    F.lit(True).alias("out"),
                ),
            )
        ).alias("e"),
    ).select(*keys, "e.*")
    aggs = [
        F.coalesce(F.sum("in_share"), zero_total()).cast(TOTAL).alias("held_share"),
        F.max(
            F.when(
                F.col("in_share").isNotNull(),
                F.struct(F.col("in_share").alias("s"), (-F.col("holder")).alias("h")),
            )
        ).alias("_top"),
        F.bool_or("out").alias("owns_any"),
    ]
    if source is not None:
        aggs.append(
            F.max(F.when(F.col("holder") == F.lit(source), F.col("in_share"))).alias("source_share")
        )
    prof = ends.groupBy(*keys, "company").agg(*aggs)
    cols = [
        *keys,
        "company",
        "held_share",
        F.coalesce(F.col("_top.s") > half(), F.lit(False)).alias("has_majority_holder"),
        "owns_any",
        F.col("_top.s").cast(SHARE).alias("top_share"),
        (-F.col("_top.h")).alias("top_holder"),
    ]
    if source is not None:
        cols.append("source_share")
    return prof.select(*cols)


def _majority_profile(graph: DataFrame, keys: list[str], source: int | None) -> DataFrame:
    """What the roles need of each company, from sums and maxima of plain numbers only.

    ``top_holder`` is a holder above one half. There can be two where a company
    is held more than once over; the roles follow neither of them then.
    """
    held = graph.select(*keys, F.col("owned").alias("company"), "share", "owner", F.lit(False).alias("owns"))
    holds = graph.select(*keys, F.col("owner").alias("company"), F.lit(None).cast(SHARE), F.lit(None).cast("bigint"), F.lit(True))
    aggs = [
        F.coalesce(F.sum("share"), zero_total()).cast(TOTAL).alias("held_share"),
        F.max("share").alias("top_share"),
        F.max(F.when(F.col("share") > half(), F.col("owner"))).alias("top_holder"),
        F.bool_or("owns").alias("owns_any"),
    ]
    if source is not None:
        aggs.append(F.max(F.when(F.col("owner") == F.lit(source), F.col("share"))).alias("source_share"))
    return held.union(holds).groupBy(*keys, "company").agg(*aggs)


def classify(
    graph: DataFrame,
    keys: Keys = (),
    source: int | None = None,
    target: int | None = None,
    boundary: DataFrame | None = None,
) -> DataFrame:
    """Reduction role of every company of a consolidated graph, first match wins:

    * ``protected``: the source, the target or a boundary company (never removed);
    * ``removable``: owns nothing, or is held at most one half in total;
    * ``absorbable``: one holder holds above one half and the others at most one
      half together, or the source holds above one half; ``parent`` names that
      holder, the source in the second case;
    * ``kept``: only a coalition could control it.

    A company with no stake gets no row. Returns ``keys, company, role, parent``
    and the figures behind them.
    """
    prof = _majority_profile(graph, list(keys), source)
    protected: Column = F.lit(False)
    ids = [x for x in (source, target) if x is not None]
    if ids:
        protected = F.col("company").isin(*ids)
    if boundary is not None:
        flags = boundary.select(*keys, "company").distinct().withColumn("_b", F.lit(True))
        prof = prof.join(flags, [*keys, "company"], "left")
        protected = protected | F.coalesce(F.col("_b"), F.lit(False))
    by_source = (
        F.coalesce(F.col("source_share") > half(), F.lit(False)) if source is not None else F.lit(False)
    )
    single = F.coalesce(
        (F.col("top_share") > half()) & ((F.col("held_share") - F.col("top_share")) <= half()),
        F.lit(False),
    )
    role = (
        F.when(protected, F.lit(PROTECTED))
        .when(~F.col("owns_any") | (F.col("held_share") <= half()), F.lit(REMOVABLE))
        .when(single | by_source, F.lit(ABSORBABLE))
        .otherwise(F.lit(KEPT))
    )
    parent = F.when(
        F.col("role") == ABSORBABLE,
        F.when(by_source, F.lit(source)).otherwise(F.col("top_holder")) if source is not None else F.col("top_holder"),
    ).cast("bigint")
    out = prof.withColumn("role", role).withColumn("parent", parent)
    return out.drop("_b")


def stake_triplets(graph: DataFrame, roles: DataFrame, keys: Keys = ()) -> DataFrame:
    """Every consolidated stake with the roles of both endpoints."""
    r = roles.select(*keys, "company", "role")
    return (
        graph.join(
            r.withColumnRenamed("company", "owner").withColumnRenamed("role", "owner_role"),
            [*keys, "owner"],
        )
        .join(
            r.withColumnRenamed("company", "owned").withColumnRenamed("role", "owned_role"),
            [*keys, "owned"],
        )
        .select(*keys, "owner", "owner_role", "owned", "owned_role", "share")
    )


def graph_size(stakes: DataFrame, keys: Keys = ("site",)) -> DataFrame:
    """Per graph: distinct companies, stake rows (repeats counted) and distinct pairs."""
    pairs = stakes.groupBy(*keys, "owner", "owned").agg(F.count(F.lit(1)).alias("n"))
    sizes = pairs.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("stake_rows"), F.count(F.lit(1)).alias("stake_pairs")
    )
    companies = endpoints(pairs, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("companies"))
    return companies.join(sizes, list(keys)).select(*keys, "companies", "stake_rows", "stake_pairs")
