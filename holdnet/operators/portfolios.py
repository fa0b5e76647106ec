"""Investors who hold nearly the same companies in nearly the same amounts.

The similarity of two portfolios is the sum of the smaller shares, company by company,
over the sum of the larger ones. Similar portfolios are found without comparing all pairs
and without missing one. Take the companies in one order, the rarest first, and the first
that both investors hold: all they have in common lies from there on. So that company
stands where at least the required part of either portfolio is still to come, which only
holds near the start. Investors meet at such companies only, and only if what they have
left there and in total can be similar enough.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdnet.functions.columns import TOTAL

SIMILARITY = 0.8
# Companies with equally many holders are put in order by this many groups.
GROUPS = 64
# Room for rounding where sums are compared as doubles.
SLACK = 1 - 1e-9


def _meeting_places(graph: DataFrame, x: float) -> DataFrame:
    """Where each investor may meet a similar one first: ``owner, size, owned, share, rest``.

    ``size`` is the sum of all the investor's shares, ``rest`` that of those from this company on.
    """
    group = F.pmod(F.xxhash64("owned"), F.lit(GROUPS))
    order = graph.groupBy("owned").count().select("owned", (F.col("count") * GROUPS + group).alias("place"))
    placed = graph.join(order, "owned")
    # Sums by place first: an investor in most companies has few different places.
    sums = placed.groupBy("owner", "place").agg(F.sum("share").cast("double").alias("here"))
    after = Window.partitionBy("owner").orderBy("place").rowsBetween(0, Window.unboundedFollowing)
    sums = sums.withColumns({"rest": F.sum("here").over(after), "size": F.sum("here").over(Window.partitionBy("owner"))})
    early = sums.where(F.col("rest") >= x * SLACK * F.col("size")).select("owner", "place", "size", "rest")
    return placed.join(early, ["owner", "place"]).select("owner", "size", "owned", F.col("share").cast("double").alias("share"), "rest")


def similar_portfolios(graph: DataFrame, x: float = SIMILARITY) -> DataFrame:
    """All pairs of investors with similarity ``x`` or more: ``investor_a, investor_b, common, similarity``.

    ``graph`` holds one positive share for each owner and company. ``common`` counts the
    companies that both hold.
    """
    if not 0 < x <= 1:
        raise ValueError(f"the similarity has to be above 0 and at most 1, not {x}")
    # Sizes of similar portfolios are in the same class or in neighbouring ones.
    step = F.floor(F.log("size") / math.log(1.05 / x)).alias("step")
    places = _meeting_places(graph, x)
    side = lambda name: [F.col(c).alias(f"{c}_{name}") for c in ("owner", "size", "share", "rest")]
    near = F.explode(F.array(step - 1, step, step + 1)).alias("step")
    met = places.select("owned", step, *side("a")).join(places.select("owned", near, *side("b")), ["owned", "step"])
    common = F.least("share_a", "share_b") + F.least(F.col("rest_a") - F.col("share_a"), F.col("rest_b") - F.col("share_b"))
    enough = common >= x / (1 + x) * SLACK * (F.col("size_a") + F.col("size_b"))
    pairs = met.where((F.col("owner_a") < F.col("owner_b")) & enough).select("owner_a", "owner_b").distinct()

    holds = lambda name: graph.select(F.col("owner").alias(f"owner_{name}"), "owned", F.col("share").alias(name))
    size = lambda name: graph.groupBy(F.col("owner").alias(f"owner_{name}")).agg(F.sum("share").cast(TOTAL).alias(f"size_{name}"))
    both = pairs.join(holds("a"), "owner_a").join(holds("b"), ["owner_b", "owned"])
    both = both.groupBy("owner_a", "owner_b").agg(F.count("*").alias("common"), F.sum(F.least("a", "b")).cast(TOTAL).alias("least"))
    most = F.col("size_a") + F.col("size_b") - F.col("least")
    found = both.join(size("a"), "owner_a").join(size("b"), "owner_b").withColumn("similarity", F.col("least").cast("double") / most.cast("double"))
    return found.where(F.col("similarity") >= x).select(
        F.col("owner_a").alias("investor_a"), F.col("owner_b").alias("investor_b"), "common", "similarity"
    )
