"""Reducing a site-split register: every site alone, then the merged remainder.

A site sees every stake into and out of its own non-boundary companies, so it
can remove them without knowing the other sites. All sites reduce in one job
(``site`` is a key of every join and grouping); the reduced fragments are
merged as a bag, so equal stakes from different sites add up, and the merged
graph decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.functions.columns import SHARE
from holdnet.operators import control
from holdnet.operators.graph import company_list, consolidate, endpoints, site_boundary
from holdnet.operators.reduce import CONTRACT, PRUNE, Reduction, reduce_graph
from holdnet.sources.register import register_rows, to_stakes


def merge_site_stakes(site_stakes: DataFrame, share_type=SHARE) -> DataFrame:
    """Bag union of all sites' stakes, summed per (owner, owned), self-holdings dropped.

    Never deduplicated: equal stakes filed at two sites add up.
    """
    return consolidate(site_stakes.drop("site"), (), drop_self=True, share_type=share_type)


def merge_site_companies(rows: DataFrame) -> DataFrame:
    """Every company of every site once, boundary flags cleared for the merged graph."""
    return endpoints(rows).select("company", F.lit(False).alias("is_boundary"))


def shared_companies(rows: DataFrame) -> DataFrame:
    """Per site, the companies that also appear on rows of another site."""
    listed = company_list(rows).select("site", "company")
    shared = listed.groupBy("company").agg(F.count(F.lit(1)).alias("_sites")).where(F.col("_sites") > 1)
    return listed.join(shared.select("company"), "company", "left_semi").select("site", "company")


def unprotected_shared(rows: DataFrame) -> DataFrame:
    """Per site, companies that also appear at another site but that the site's
    own V and I rows do not protect: where reducing that site alone by kinds
    can lose stakes another site depends on."""
    return shared_companies(rows).join(site_boundary(rows), ["site", "company"], "left_anti")


def reduce_sites(
    spark: SparkSession, rows: DataFrame, s: int, t: int, strict: bool = True,
    protect_shared: bool = False, prune_first: bool = True, **kw,
) -> Reduction:
    """Reduce every site's fragment on its own, protecting s, t and the site's boundary.

    A site's stakes are its own N and V rows with a share; its boundary is the
    owned companies of its V and I rows. With ``protect_shared`` every company
    that also appears at another site is protected too: when an incoming copy
    is missing, or a company is filed as local at two sites, the kinds alone
    do not show that another site depends on it. With ``strict`` a row whose
    kind letter is not N, V or I fails the job, naming the row.
    """
    rows = register_rows(rows, strict=strict)
    graph = consolidate(to_stakes(rows), ("site",))
    boundary = site_boundary(rows)
    if protect_shared:
        boundary = boundary.unionByName(shared_companies(rows)).distinct()
    return reduce_graph(
        spark, graph, s, t, keys=("site",), boundary=boundary, prune_first=prune_first,
        job="reduce_sites_shared" if protect_shared else "reduce_sites", **kw,
    )


def controls_across_sites(
    spark: SparkSession, rows: DataFrame, s: int, t: int, prune_first: bool = False, **kw
) -> DataFrame:
    """Decide whether ``s`` controls ``t`` from a site-split register: reduce every
    site alone, merge the reduced sites as a bag and decide on the merged graph.

    Companies present at several sites are protected at each of them, so the
    answer equals the single-graph answer for any split, even when the
    register misses incoming copies. Contraction alone (the default) also
    drops removable companies and needs far fewer rounds than pruning first,
    which peels one layer per round."""
    reduced = reduce_sites(spark, rows, s, t, protect_shared=True, prune_first=prune_first, **kw)
    merged = merge_site_stakes(reduced.graph)
    return control.controls(spark, merged, s, t)


def site_reduction_summary(spark: SparkSession, rows: DataFrame, s: int, t: int, **kw) -> DataFrame:
    """How far reduction shrank every site: stakes and companies before and after,
    and how many rounds of each phase removed something there."""
    reduced = reduce_sites(spark, rows, s, t, **kw)
    before = consolidate(to_stakes(register_rows(rows)), ("site",))
    after = reduced.graph

    def size(g: DataFrame, tag: str) -> DataFrame:
        stakes = g.groupBy("site").agg(F.count(F.lit(1)).alias(f"stakes_{tag}"))
        comp = endpoints(g, ["site"]).groupBy("site").agg(F.count(F.lit(1)).alias(f"companies_{tag}"))
        return stakes.join(comp, "site")

    trace = reduced.trace()
    rounds = trace.groupBy("site").agg(
        F.count_distinct(F.when(F.col("phase") == PRUNE, F.col("round"))).cast("int").alias("prune_rounds"),
        F.count_distinct(F.when(F.col("phase") == CONTRACT, F.col("round"))).cast("int").alias("contract_rounds"),
    )
    return (
        size(before, "before")
        .join(size(after, "after"), "site", "left")
        .join(rounds, "site", "left")
        .select(
            "site",
            "stakes_before",
            "companies_before",
            F.coalesce("stakes_after", F.lit(0)).cast("bigint").alias("stakes_after"),
            F.coalesce("companies_after", F.lit(0)).cast("bigint").alias("companies_after"),
            F.coalesce("prune_rounds", F.lit(0)).alias("prune_rounds"),
            F.coalesce("contract_rounds", F.lit(0)).alias("contract_rounds"),
        )
    )
