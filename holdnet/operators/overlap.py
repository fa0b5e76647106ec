"""How many companies sites have in common, estimated from small stored summaries.

A summary holds the smallest hashes of the companies that a site's register names, at most
``SIZE`` of them. Hashes are spread evenly, so those below a limit are a fair sample, and it
is the same sample at every site that names the company: two summaries tell how large both
sites are together and what they share. The order of rows and repeats make no difference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Estimates are off by about 1 / sqrt(SIZE), or 0.8%, of the companies that either site names.
SIZE = 1 << 14


def store_summaries(rows: DataFrame, store: str, sites: Sequence[str] | None = None) -> None:
    """Add a new summary of every site in ``rows``, or only of ``sites``, to the table at ``store``.

    The latest summary of a site counts. Of ``rows``, only those of the named sites are
    read; a named site without rows is left out of later answers.
    """
    if sites is not None:
        rows = rows.where(F.col("site").isin(*sites))
    hashed = rows.select("site", F.explode(F.array("owner", "owned")).alias("company")).select("site", F.xxhash64("company").alias("hash")).distinct()
    # Each task passes on no more than a summary's size.
    rank = F.row_number().over(Window.partitionBy("site").orderBy("hash"))
    found = hashed.withColumn("rank", rank).where(F.col("rank") <= SIZE).groupBy("site").agg(F.sort_array(F.collect_list("hash")).alias("hashes"))
    if sites is not None:
        named = rows.sparkSession.createDataFrame([(s,) for s in set(sites)], "site string")
        found = named.join(found, "site", "left")
    found.withColumn("stored_at", F.current_timestamp()).write.mode("append").parquet(store)


def site_overlap(spark: SparkSession, store: str) -> DataFrame:
    """For every two sites, how many companies either and both of them name: ``site_a, site_b, either, common``."""
    stored = spark.read.parquet(store).groupBy("site").agg(F.max_by(F.struct("hashes"), "stored_at").alias("latest"))
    latest = stored.select("site", "latest.hashes").where("hashes is not null")
    # A full summary says nothing about hashes from its last one on.
    end = F.when(F.size("hashes") == SIZE, F.element_at("hashes", -1))
    latest = latest.withColumn("end", end)
    pairs = latest.alias("a").join(latest.alias("b"), F.col("a.site") < F.col("b.site")).select(
        F.col("a.site").alias("site_a"), F.col("b.site").alias("site_b"), F.least("a.end", "b.end").alias("end"),
        F.array_union("a.hashes", "b.hashes").alias("either"), F.array_intersect("a.hashes", "b.hashes").alias("common"),
    )
    part = F.coalesce((F.col("end").cast("double") + 2.0**63) / 2.0**64, F.lit(1.0))
    below = lambda hashes: F.size(F.filter(hashes, lambda h: F.col("end").isNull() | (h < F.col("end")))) / part
    return pairs.select("site_a", "site_b", below("either").alias("either"), below("common").alias("common"))
