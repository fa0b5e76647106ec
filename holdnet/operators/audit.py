"""Register audits: structures and errors in the filed rows that matter for control."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdnet.functions.columns import INCOMING, OUTGOING, TOTAL, half, kind_letter


def mirror_consistency(rows: DataFrame) -> DataFrame:
    """Cross-site stakes not filed on both sides with the same share.

    Per (owner, owned): V and I row counts and exact share sums; status is the
    first of ``missing_incoming``, ``missing_outgoing``, ``share_mismatch``.
    """
    letter = kind_letter("kind")
    per_pair = (
        rows.where(letter.isin(OUTGOING, INCOMING))
        .groupBy("owner", "owned")
        .agg(
            F.count(F.when(letter == OUTGOING, 1)).alias("v_rows"),
            F.count(F.when(letter == INCOMING, 1)).alias("i_rows"),
            F.sum(F.when(letter == OUTGOING, F.col("share"))).cast(TOTAL).alias("v_share"),
            F.sum(F.when(letter == INCOMING, F.col("share"))).cast(TOTAL).alias("i_share"),
        )
    )
    status = (
        F.when(F.col("i_rows") == 0, F.lit("missing_incoming"))
        .when(F.col("v_rows") == 0, F.lit("missing_outgoing"))
        .when(
            (F.col("v_rows") != F.col("i_rows")) | ~F.col("v_share").eqNullSafe(F.col("i_share")),
            F.lit("share_mismatch"),
        )
    )
    return per_pair.withColumn("status", status).where(F.col("status").isNotNull())


def over_allocated(graph: DataFrame) -> DataFrame:
    """Companies whose holders together hold strictly more than the whole company."""
    return (
        graph.groupBy(F.col("owned").alias("company"))
        .agg(F.sum("share").cast(TOTAL).alias("held_share"), F.count_distinct("owner").alias("holders"))
        .where(F.col("held_share") > F.lit(1))
    )


def self_holdings(rows: DataFrame) -> DataFrame:
    """Treasury holdings: rows where a company holds itself, of any kind."""
    return (
        rows.where(F.col("owner") == F.col("owned"))
        .groupBy("site", F.col("owner").alias("company"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("share").cast(TOTAL).alias("share"))
    )


def parallel_stakes(rows: DataFrame) -> DataFrame:
    """Stakes filed as several rows at one site; they add up rather than collapse.

    ``identical_rows`` counts rows beyond the first of each distinct
    (share, filed_at) value, nulls compared as values.
    """
    keyed = rows.withColumn("kind", kind_letter("kind"))
    per_value = keyed.groupBy("site", "owner", "owned", "kind", "share", "filed_at").agg(
        F.count(F.lit(1)).alias("n"), F.sum("share").alias("s")
    )
    return (
        per_value.groupBy("site", "owner", "owned", "kind")
        .agg(
            F.sum("n").cast("bigint").alias("row_count"),
            F.sum("s").cast(TOTAL).alias("share"),
            (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("identical_rows"),
        )
        .where(F.col("row_count") > 1)
    )


def mutual_holdings(graph: DataFrame) -> DataFrame:
    """Pairs of companies holding stakes in each other, listed once with a < b."""
    ab = graph.where(F.col("owner") < F.col("owned")).select(
        F.col("owner").alias("company_a"), F.col("owned").alias("company_b"), F.col("share").alias("share_ab")
    )
    ba = graph.where(F.col("owner") > F.col("owned")).select(
        F.col("owned").alias("company_a"), F.col("owner").alias("company_b"), F.col("share").alias("share_ba")
    )
    return ab.join(ba, ["company_a", "company_b"]).select(
        "company_a",
        "company_b",
        F.col("share_ab").cast(TOTAL).alias("share_ab"),
        F.col("share_ba").cast(TOTAL).alias("share_ba"),
        ((F.col("share_ab") > half()) & (F.col("share_ba") > half())).alias("both_majority"),
    )


def unregistered_companies(rows: DataFrame, firms: DataFrame) -> DataFrame:
    """Companies on register rows without a registry entry, with their rows and sites.

    Rows are counted first, so that a company on very many of them is looked up once.
    """
    ends = rows.select(
        "site", F.explode(F.array_distinct(F.array("owner", "owned"))).alias("company")
    )
    per_site = ends.groupBy("company", "site").agg(F.count(F.lit(1)).alias("n"))
    listed = per_site.groupBy("company").agg(F.sum("n").alias("row_count"), F.count("site").alias("sites"))
    known = firms.select(F.col("company_id").alias("company"))
    return listed.join(known, "company", "left_anti").select("company", "row_count", "sites")


def widest_holders(graph: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` owners holding stakes in the most companies, ties to the smaller id."""
    per_owner = graph.groupBy("owner").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("share").cast(TOTAL).alias("total_share"),
        F.count(F.when(F.col("share") > half(), 1)).alias("majorities"),
    )
    top = per_owner.orderBy(F.col("companies").desc(), F.col("owner").asc()).limit(k)
    w = Window.orderBy(F.col("companies").desc(), F.col("owner").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "owner", "companies", "total_share", "majorities"
    )


def approx_companies_by_site(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct companies each site mentions."""
    ends = rows.select("site", F.explode(F.array("owner", "owned")).alias("company"))
    return ends.groupBy("site").agg(
        F.approx_count_distinct("company", rsd).cast("double").alias("companies")
    )


def approx_held_share_quantiles(site_graph: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per site, approximate quantiles of the total share held in each company."""
    held = site_graph.groupBy("site", "owned").agg(F.sum("share").cast("double").alias("held"))
    q = F.percentile_approx("held", [0.5, 0.9, 0.99], accuracy)
    return held.groupBy("site").agg(q.alias("_q")).select(
        "site", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def role_counts(roles: DataFrame, keys=("site",)) -> DataFrame:
    return roles.groupBy(*keys, "role").agg(F.count(F.lit(1)).alias("companies"))
