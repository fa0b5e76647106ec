from collections import defaultdict
from datetime import timezone
from decimal import Decimal

from holdnet.sources.register import read_table
from holdnet.streaming.alerts import alerts_from_change_stream, start_alerts
from test_periods import CHANGES, REGISTER, day

D = Decimal


def plain(register, changes):
    """The register replayed after each moment of arrival."""
    base, last, out = defaultdict(Decimal), {}, set()
    for r in register:
        if r.kind[0] in "NV" and r.share is not None and r.owner != r.owned:
            base[r.owner, r.owned, r.site, r.kind[0]] += r.share
    arrived = defaultdict(list)
    for c in changes:
        valid = c.action == "remove" or c.action == "set" and c.share is not None and 0 <= c.share <= 1
        if valid and c.kind[0] in "NV" and c.owner != c.owned:
            arrived[c.received_at].append(c)
    for moment in sorted(arrived):
        pairs = {(c.owner, c.owned) for c in arrived[moment]}
        held = {p: D(0) for p in pairs}
        def total():
            now = {**base, **{k: v[1] for k, v in last.items()}}
            return {p: sum((s or D(0) for k, s in now.items() if k[:2] == p), D(0)) for p in pairs}
        held = total()
        for c in arrived[moment]:
            key, rank = (c.owner, c.owned, c.site, c.kind[0]), (c.effective_at, c.received_at, c.change_id)
            if key not in last or rank > last[key][0]:
                last[key] = rank, c.share if c.action == "set" else None
        for p, after in total().items():
            if held[p] <= D(".5") < after:
                out.add((p[1], p[0], moment, held[p], after))
    return out


def test_register_changes(spark, sf0001):
    expected = plain(read_table(spark, sf0001, "holdings").collect(), read_table(spark, sf0001, "stake_changes").collect())
    rows = [tuple(r) for r in alerts_from_change_stream(spark, sf0001).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected != set()


def test_late_changes_repeats_and_a_restart(spark, scratch):
    change = lambda i, site, share, effective, received, kind="N": (i, site, 1, 2, share and D(share), kind, "set" if share else "remove", day(effective), day(received))
    first = [
        change(1, "a", ".3", 1, 1), change(1, "a", ".3", 1, 1),  # repeated delivery
        change(2, "b", ".3", 2, 2, "Virtual"),  # 0.6 in all: alert
        change(3, "a", ".9", 0, 3),  # late, and its row has a later change
    ]
    second = [change(4, "b", None, 4, 4, "V"), change(5, "a", ".5", 5, 5), change(2, "b", ".3", 2, 2, "Virtual"), change(6, "c", ".01", 1, 6)]  # back to 0.5, then above
    register = spark.createDataFrame([("a", 1, 2, D(".2"), "N", None), ("x", 1, 2, D(".9"), "I", None)], REGISTER)
    alerts = []
    for rows in (first, second):
        spark.createDataFrame(rows, CHANGES).coalesce(1).write.mode("append").parquet(f"{scratch}/changes")
        stream = spark.readStream.schema(CHANGES).parquet(f"{scratch}/changes")
        start_alerts(stream, register, f"{scratch}/job").awaitTermination()
        found = spark.read.parquet(f"{scratch}/job/alerts").orderBy("alerted_at").collect()
        alerts.append([((r.alerted_at.astimezone(timezone.utc) - day(0)).days, r.held_before, r.held) for r in found])
    assert alerts == [[(2, D(".3"), D(".6"))], [(2, D(".3"), D(".6")), (6, D(".5"), D(".51"))]]
