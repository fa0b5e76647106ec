from itertools import combinations

from holdnet.operators.overlap import site_overlap, store_summaries

ROWS = "site string, owner bigint, owned bigint"


def named(rows):
    sites = {}
    for site, owner, owned in rows:
        sites.setdefault(site, set()).update((owner, owned))
    return sites


def check(found, rows):
    """Both within 5% of the exact number that either site names."""
    sites, found = named(rows), {(r.site_a, r.site_b): r for r in found.collect()}
    assert set(found) == set(combinations(sorted(sites), 2))
    for (a, b), r in found.items():
        either = len(sites[a] | sites[b])
        assert abs(r.either - either) <= 0.05 * either and 0 <= r.common
        assert abs(r.common - len(sites[a] & sites[b])) <= 0.05 * either


def test_renewing_one_site_is_enough(spark, scratch):
    old = [("a", i, i + 1) for i in range(20_000)] + [("b", i, i) for i in range(15_000, 40_000)] + [("c", -1, -2)]
    new = [r for r in old if r[0] != "a"] + [("a", i, i) for i in range(30_000, 50_000)] * 2
    store = f"{scratch}/summaries"
    store_summaries(spark.createDataFrame(old, ROWS), store)
    check(site_overlap(spark, store), old)
    changed = spark.createDataFrame(new, ROWS)
    store_summaries(changed, store, ["a"])
    store_summaries(changed, f"{scratch}/afresh")
    found = sorted(map(tuple, site_overlap(spark, store).collect()))
    assert found == sorted(map(tuple, site_overlap(spark, f"{scratch}/afresh").collect()))
    check(site_overlap(spark, store), new)
    gone = [r for r in new if r[0] != "c"]
    store_summaries(spark.createDataFrame(gone, ROWS), store, ["c"])
    check(site_overlap(spark, store), gone)
