"""How much say each shareholder has: the chance to be the one who tips a majority.

If the shareholders of a company join one by one in random order, one of them lifts the
joined total above one half. A shareholder's power (the Shapley-Shubik index) is the
probability to be that one. For few shareholders all coalitions are counted; for many, a
seeded sample of orders is taken that is large enough for a stated error.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import ceil, factorial, log

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shares as whole numbers of the last decimal place.
UNIT = 10**12
HALF = UNIT // 2
# Up to so many shareholders, every coalition is counted.
EXACT = 12
ERROR = 0.01
# The chance that one power is further off than the stated error.
DOUBT = 1e-9
# Tasks that share the orders of one company with many shareholders.
BLOCKS = 16
SEED = 11
CELLS = 1 << 20

# Functions go to the executors with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def exact_power(shares: np.ndarray) -> np.ndarray:
    """Power in companies with equally many shareholders: one row for each company."""
    n = shares.shape[1]
    coalition = np.arange(1 << n)
    members = (coalition[:, None] >> np.arange(n)) & 1
    size = members.sum(axis=1)
    # The part of all orders in which exactly this coalition is there before a given next one.
    orders = np.array([factorial(k) * factorial(max(n - 1 - k, 0)) / factorial(n) for k in range(n + 1)])
    power = np.empty(shares.shape)
    step = max(1, CELLS >> n)
    for start in range(0, len(shares), step):
        wins = shares[start : start + step] @ members.T > HALF
        for i in range(n):
            without = coalition[members[:, i] == 0]
            power[start : start + step, i] = (wins[:, without | (1 << i)] & ~wins[:, without]) @ orders[size[without]]
    return power


def tipping_counts(shares: np.ndarray, orders: int, seed: list[int]) -> np.ndarray:
    """How often each shareholder of one company tips the majority in random orders."""
    rng, counts = np.random.default_rng(seed), np.zeros(len(shares), np.int64)
    if shares.sum() <= HALF:
        return counts
    step = max(1, CELLS // len(shares))
    for start in range(0, orders, step):
        order = rng.random((min(step, orders - start), len(shares))).argsort(axis=1)
        tips = (shares[order].cumsum(axis=1) > HALF).argmax(axis=1)
        counts += np.bincount(order[np.arange(len(order)), tips], minlength=len(shares))
    return counts


def in_line(shares: np.ndarray, power: np.ndarray) -> np.ndarray:
    """Nearest powers that are equal for equal shares and never less for larger ones.

    Neighbours in the wrong order share their mean. No power gets further from its true
    value than the furthest was, since the true ones are in order.
    """
    _, group, size = np.unique(shares, return_inverse=True, return_counts=True)
    pools: list[list[float]] = []  # sum of powers, shareholders, groups
    for total, n in zip(np.bincount(group, power), size):
        pools.append([total, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] > pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.repeat([total / n for total, n, _ in pools], [int(g) for *_, g in pools])[group]


def voting_power(graph: DataFrame, error: float = ERROR, seed: int = SEED) -> DataFrame:
    """Each shareholder's power in each company: ``company, owner, share, power``.

    ``graph`` holds ``owner, owned, share`` with one row for each pair and positive
    shares. With up to ``EXACT`` shareholders powers are exact but for rounding, with more
    they are off by at most ``error``. They add up to 1, or are all 0 where nobody can
    reach a majority; shares that total more than 1 are taken as they are.
    """
    holder = F.struct((F.col("share") * UNIT).cast("bigint").alias("units"), "owner", "share")
    companies = graph.groupBy(F.col("owned").alias("company")).agg(F.sort_array(F.collect_list(holder)).alias("holders"))
    units = F.transform("holders", lambda h: h["units"]).alias("units")
    orders = ceil(log(2 / DOUBT) / (2 * error**2) / BLOCKS)

    def count_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, same in frame.groupby(frame.units.str.len()):
                power = exact_power(np.stack(same.units.to_list()))
                yield pd.DataFrame({"company": same.company, "power": list(power)})

    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [tipping_counts(u, orders, [seed, c % 2**63, b]) for c, u, b in zip(frame.company, frame.units, frame.block)]
            yield pd.DataFrame({"company": frame.company, "counts": found})

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            power = [in_line(u, sum(c) / (orders * BLOCKS)) for u, c in zip(frame.units, frame.counts)]
            yield pd.DataFrame({"company": frame.company, "power": power})

    few = companies.where(F.size("holders") <= EXACT).select("company", units)
    many = companies.where(F.size("holders") > EXACT).select("company", units)
    blocks = many.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))).repartition("company", "block")
    counts = blocks.mapInPandas(sample, "company bigint, counts array<bigint>").groupBy("company").agg(F.collect_list("counts").alias("counts"))
    sampled = many.join(counts, "company").mapInPandas(finish, "company bigint, power array<double>")
    power = few.mapInPandas(count_all, "company bigint, power array<double>").unionByName(sampled)
    rows = companies.join(power, "company").select("company", F.explode(F.arrays_zip("holders", "power")).alias("row"))
    return rows.select("company", "row.holders.owner", "row.holders.share", "row.power")
