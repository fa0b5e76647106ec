"""What several operators need: shared intermediate tables, small batches, vectors of whole numbers, components of links."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.state import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder that the driver and all executors see."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def save(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write a table to a new shared folder; returns it read back, and its path."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``save`` or ``new_folder`` named in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def in_parts(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a text or binary column holds about ``max_bytes`` in each, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for low, high in zip(edges, edges[1:]):
            if high > low:
                yield batch.slice(low, high - low)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def grid_points(vector: Column, dims: int, steps: int) -> Column:
    """The first ``dims`` entries in whole grid steps, rounded down; missing ones are 0."""
    entries = F.transform(vector, lambda x: F.floor(x.cast("double") * steps))
    return F.slice(F.concat(entries, F.array_repeat(F.lit(0).cast("bigint"), dims)), 1, dims)


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label every node of ``links (a, b)`` with the smallest node it reaches.

    Alternates two steps until no link moves: every node hands its larger
    neighbours to the smallest one, then its smaller neighbours too. The links
    shrink to one star per component in about log(diameter) rounds; each round
    is a table in the shared folder, so no round is computed twice.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, path = save(edges, "links")
    mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(low, "a")
        edges_next = near.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges_next = edges_next.union(low).distinct()
        edges, new_path = save(edges_next, "links")
        discard(spark, path)
        path, before = new_path, mark
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.union(edges.select("b", "b").distinct())
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
