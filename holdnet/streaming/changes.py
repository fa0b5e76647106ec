"""Maintaining the current register from a stream of changes.

Each micro-batch reduces its changes to the winning valid change per key
(latest ``effective_at``, then ``received_at``, then ``change_id``) and writes
those candidates under its batch id; ignored changes go to a quarantine table
the same way. Because the register's state per key is the maximum over all
candidates, applying batches is order-independent and idempotent: a late
change never overrides a later-effective one already applied, a re-delivered
change changes nothing, and a batch replayed after a failure overwrites its
own folder.

The register table is the snapshot (``holdings``) plus the candidates: keys
without a candidate keep their snapshot rows, the others the winning ``set``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.functions.columns import SHARE
from holdnet.operators import changes as ch
from holdnet.sources.register import read_table
from holdnet.streaming.common import batch_dir, job_dir, stream_table


ORDER = ("effective_at", "received_at", "change_id")


def _candidates(changes: DataFrame) -> DataFrame:
    """The best valid change per key, keeping the full ordering fields."""
    return (
        ch.valid_changes(changes)
        .groupBy(*ch.KEY)
        .agg(F.max(F.struct(*ORDER, "action", "share")).alias("w"))
        .select(*ch.KEY, "w.*")
    )


def _upsert(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _candidates(batch).write.mode("overwrite").parquet(batch_dir(root, "winners", batch_id))
        ch.rejected_changes(batch).write.mode("overwrite").parquet(batch_dir(root, "rejected", batch_id))
        batch.unpersist()

    return handle


def start_change_stream(changes: DataFrame, root: str, available_now: bool = True):
    """Start applying a change stream; state and tables live under ``root``.

    No watermark: a watermark would drop changes arriving behind it, and no
    change may be dropped for lateness. Re-delivered ids are dropped within
    each micro-batch; across batches the merge is idempotent, so a
    re-delivery changes nothing and needs no unbounded streaming state.
    """
    writer = (
        changes.writeStream.foreachBatch(_upsert(root))
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def register_view(spark: SparkSession, snapshot: DataFrame, root: str) -> DataFrame:
    """The current register: snapshot rows of untouched keys plus each touched key's winner."""
    reg = snapshot.withColumn("kind", F.substring("kind", 1, 1)).select(*ch.REGISTER_COLUMNS)
    try:
        cand = spark.read.option("basePath", f"{root}/winners").parquet(f"{root}/winners")
    except AnalysisException:
        return reg
    best = cand.groupBy(*ch.KEY).agg(F.max(F.struct(*ORDER, "action", "share")).alias("w"))
    untouched = reg.join(best.select(*ch.KEY), list(ch.KEY), "left_anti")
    sets = best.where(F.col("w.action") == "set").select(
        "site", "owner", "owned", F.col("w.share").cast(SHARE).alias("share"), "kind",
        F.col("w.effective_at").alias("filed_at"),
    )
    return untouched.select(*ch.REGISTER_COLUMNS).unionByName(sets)


def register_from_change_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the change stream over ``stake_changes`` to the end and return the register."""
    root = root or job_dir(spark, "stream_stake_changes")
    query = start_change_stream(stream_table(spark, folder, "stake_changes"), root)
    query.awaitTermination()
    return register_view(spark, read_table(spark, folder, "holdings"), root)
