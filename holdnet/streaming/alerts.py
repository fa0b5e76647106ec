"""Alerts when a shareholder newly holds more than half of a company.

The stream of register changes is grouped by shareholder and company. For each such pair
that changes touch, keyed state remembers the last valid change of every register row, so a
late change counts on arrival unless its row already has one that ranks later, and a
repeated delivery counts for nothing. What the register held before comes from the
snapshot. Alerts are written as they arise; state, progress and alerts share a checkpoint,
so that a restarted stream neither loses nor repeats one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import Decimal
from itertools import groupby
from operator import attrgetter

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from holdnet.functions.columns import SHARE_KINDS, TOTAL, carries_share, kind_letter
from holdnet.operators.changes import change_problem
from holdnet.sources.register import read_table
from holdnet.streaming.common import job_dir, stream_table

ALERTS = "company bigint, owner bigint, alerted_at timestamp, held_before decimal(28,12), held decimal(28,12)"
# State and rows in Python keep times as microseconds.
FOUND = ALERTS.replace("timestamp", "bigint")
LAST = "rows array<struct<site:string,kind:string,rank:array<bigint>,share:decimal(18,12)>>"
STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Functions go to the executors with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MajorityWatch(StatefulProcessor):
    """The register rows of one shareholder in one company, and when they pass one half."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last_changes", LAST)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        rows = sorted(rows, key=attrgetter("received_at", "change_id"))
        known = self.last.get()[0] if self.last.exists() else []
        last = {(r["site"], r["kind"]): (list(r["rank"]), r["share"]) for r in known}
        first = {(r["site"], r["kind"]): r["share"] for r in rows[0].snapshot or []}

        def held() -> Decimal:
            shares = [share for _, share in last.values() if share is not None]
            return sum(shares + [share for row, share in first.items() if row not in last], Decimal(0))

        for received_at, together in groupby(rows, attrgetter("received_at")):
            before = held()
            for r in together:
                rank = [r.effective_at, r.received_at, r.change_id]
                if rank > last.get((r.site, r.kind), ([], None))[0]:
                    last[r.site, r.kind] = rank, r.share
            after = held()
            if before <= Decimal("0.5") < after:
                yield Row(company=key[1], owner=key[0], alerted_at=received_at, held_before=before, held=after)
        self.last.update(([(*row, *change) for row, change in last.items()],))

    def close(self) -> None:
        pass


def majority_alerts(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Alerts on a stream of register changes: ``company, owner, alerted_at, held_before, held``.

    Changes have to come in order of ``received_at``; those received at the same moment
    count together and have to come in the same file. ``snapshot`` is the register before
    the first of them, and stays as it is while the stream goes on.
    """
    stakes = snapshot.where(carries_share() & (F.col("owner") != F.col("owned"))).withColumn("kind", kind_letter("kind"))
    rows = stakes.groupBy("owner", "owned", "site", "kind").agg(F.sum("share").cast(TOTAL).alias("share"))
    # At most two rows for each site.
    first = rows.groupBy("owner", "owned").agg(F.collect_list(F.struct("site", "kind", "share")).alias("snapshot"))
    valid = changes.withColumn("kind", kind_letter("kind")).where(change_problem().isNull())
    valid = valid.where(F.col("kind").isin(*SHARE_KINDS) & (F.col("owner") != F.col("owned"))).select(
        "owner", "owned", "site", "kind", "change_id",
        F.unix_micros("effective_at").alias("effective_at"), F.unix_micros("received_at").alias("received_at"),
        F.when(F.col("action") == "set", F.col("share")).alias("share"),
    )
    found = valid.join(first, ["owner", "owned"], "left").groupBy("owner", "owned").transformWithState(
        MajorityWatch(), FOUND, "Append", "None"
    )
    return found.withColumn("alerted_at", F.timestamp_micros("alerted_at"))


def start_alerts(changes: DataFrame, snapshot: DataFrame, root: str, available_now: bool = True):
    """Write alerts under ``root`` as the changes come in; started again, it goes on where it was."""
    conf = changes.sparkSession.conf
    before = conf.get(STORE)
    conf.set(STORE, ROCKSDB)  # the store that keeps this kind of state
    try:
        writer = majority_alerts(changes, snapshot).writeStream.format("parquet").outputMode("append")
        writer = writer.option("path", f"{root}/alerts").option("checkpointLocation", f"{root}/_checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()
    finally:
        conf.set(STORE, before)


def alerts_from_change_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the alert stream over all register changes to the end and return its alerts."""
    root = root or job_dir(spark, "control_alerts")
    start_alerts(stream_table(spark, folder, "stake_changes"), read_table(spark, folder, "holdings"), root).awaitTermination()
    return spark.read.schema(ALERTS).parquet(f"{root}/alerts")
