"""Shards that each match the mixture of sources.

The rows of every source are shuffled by a seed and ranked. A row's rank as a
fraction of its source's size is its place in the whole: in order of places, each
source is spread evenly from one end to the other. Cut into equal pieces, that order
gives shards that hold the sources in the same proportions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SEED = 17
PARTS = 4096
# Rows that one task sorts at a time; a shard is written in files of about this many.
CHUNK_ROWS = 20_000


def assign_shards(docs: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """Deal the rows of ``docs`` out to shards: ``row, shard int, slot bigint``.

    ``row`` holds the columns of ``docs``, of which ``doc_id``, ``text`` and ``source``
    are needed. ``slot`` counts from 0 within a shard. Shards differ by at most one
    row, and of each source they hold the same number to within a few rows. A null
    source is a source of its own; null and empty texts are rows like any others;
    repeated rows each get a slot; with fewer rows than shards some shards stay
    empty. The same rows and seed always give the same shards.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    total = docs.count()
    # Rows that agree in all three are copies, so that their order doesn't matter.
    order = ["key", "doc_id", "digest"]
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), "doc_id").alias("key"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )
    # A large source is ranked in parts, each on top of the rows of the parts ahead of it.
    rows = rows.withColumn("part", F.pmod("key", F.lit(max(PARTS, total // CHUNK_ROWS))))
    parts = rows.groupBy("stratum", "part").agg(F.count("*").alias("own"))
    stratum = W.partitionBy("stratum")
    parts = parts.select(
        "stratum",
        "part",
        (F.sum("own").over(stratum.orderBy("part")) - F.col("own")).alias("ahead"),
        F.sum("own").over(stratum).alias("stratum_rows"),
    )
    within = F.row_number().over(W.partitionBy("stratum", "part").orderBy(*order)) - 1
    ranked = rows.withColumn("within", within).join(parts, ["stratum", "part"])
    # Each source starts at a point of its own; otherwise all small ones would meet in the middle.
    start = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(1 << 20)) / (1 << 20)
    place = (F.col("ahead") + F.col("within") + start) / F.col("stratum_rows")
    placed = ranked.select("row", "stratum", *order, place.alias("place"))
    chunks = max(4 * shards, total // CHUNK_ROWS)
    placed = placed.withColumn("chunk", F.floor(F.col("place") * chunks))
    # One row for each chunk, so this may be sent to all tasks.
    ahead = placed.groupBy("chunk").agg(F.count("*").alias("own"))
    ahead = ahead.select("chunk", (F.sum("own").over(W.orderBy("chunk")) - F.col("own")).alias("ahead"))
    within = F.row_number().over(W.partitionBy("chunk").orderBy("place", "stratum", *order)) - 1
    position = placed.withColumn("within", within).join(F.broadcast(ahead), "chunk")
    position = position.select("row", (F.col("ahead") + F.col("within")).alias("position"))
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return position.withColumn("shard", shard).select(
        "row", F.col("shard").cast("int"), (F.col("position") - first).alias("slot")
    )


def write_shards(docs: DataFrame, shards: int, path: str, seed: int = SEED) -> DataFrame:
    """Write ``docs`` to one folder for each shard and return them read back.

    The folders ``path/shard=0`` and so on hold Parquet files of ``row`` and ``slot``,
    in order of ``slot``; see :func:`assign_shards`.
    """
    assigned = assign_shards(docs, shards, seed)
    ordered = assigned.sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)
