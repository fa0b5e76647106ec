import random
from decimal import Decimal

import brute
from holdnet.operators import components
from holdnet.operators.control import whole_graph


def test_majority_cycles_match_reachability(spark):
    rng = random.Random(2)
    stakes = []
    for gid in range(25):
        n = rng.randint(3, 8)
        for _ in range(rng.randint(2, 2 * n)):
            o, d = rng.randint(1, n), rng.randint(1, n)
            stakes.append((gid * 100 + o, gid * 100 + d, rng.choice(["0.3", "0.6", "0.51", "0.5"])))
    df = spark.createDataFrame([(o, d, Decimal(w)) for o, d, w in stakes], "owner bigint, owned bigint, share decimal(18,12)")
    got = {r.company: r.cycle_id for r in components.majority_cycles(spark, whole_graph(df)).collect()}
    links = [(o, d) for (o, d), w in brute.consolidated(stakes).items() if w > brute.HALF]
    assert got == brute.components(links)
