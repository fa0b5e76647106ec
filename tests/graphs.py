"""Small graphs built by the tests, including the odd cases the rules must survive."""

import random
from decimal import Decimal

SCHEMA = "site string, owner bigint, owned bigint, share decimal(18,12), kind string"

# The bundled two-site example: site, owner, owned, share, kind.
TWO_SITE = [
    ("0", 7, 8, "0.6", "N"), ("0", 8, 2, "0.3", "N"), ("0", 1, 2, "0.6", "N"), ("0", 2, 3, "0.6", "N"),
    ("0", 3, 10, "0.6", "N"), ("0", 10, 9, "0.3", "N"), ("0", 2, 6, "0.6", "N"), ("0", 11, 18, "0.6", "N"),
    ("0", 3, 13, "0.6", "V"), ("0", 6, 4, "0.6", "V"), ("0", 14, 11, "0.6", "I"),
    ("1", 3, 13, "0.6", "I"), ("1", 6, 4, "0.6", "I"), ("1", 14, 11, "0.6", "V"),
    ("1", 13, 12, "0.3", "N"), ("1", 4, 12, "0.3", "N"), ("1", 5, 4, "0.6", "N"), ("1", 12, 14, "0.3", "N"),
    ("1", 13, 15, "0.6", "N"), ("1", 15, 17, "0.6", "N"), ("1", 15, 16, "0.6", "N"), ("1", 16, 14, "0.3", "N"),
]

# Edge cases: name -> (stakes, (s, t), expected).
CASES = {
    "chain": ([(1, 2, ".51"), (2, 3, ".51"), (3, 4, ".51")], (1, 4), True),
    "half": ([(1, 2, ".6"), (1, 3, ".6"), (1, 4, ".17"), (2, 4, ".28"), (3, 4, ".05")], (1, 4), False),
    "boot": ([(1, 4, ".6"), (1, 2, ".3"), (1, 3, ".3"), (2, 3, ".3"), (3, 2, ".3")], (1, 2), False),
    "parallel": ([(1, 2, ".3"), (1, 2, ".3")], (1, 2), True),
    "minority": ([(1, 5, ".6"), (1, 3, ".2"), (2, 3, ".6"), (3, 4, ".6")], (1, 4), False),
    "cycle": ([(1, 5, ".6"), (5, 4, ".3"), (2, 3, ".6"), (3, 2, ".6"), (3, 4, ".3")], (1, 4), False),
    "orphan": ([(1, 5, ".6"), (5, 4, ".3"), (2, 3, ".6"), (3, 4, ".3")], (1, 4), False),
    "selfloop": ([(1, 5, ".6"), (1, 2, ".3"), (2, 3, ".6"), (3, 2, ".3"), (2, 4, ".6")], (1, 4), False),
    "over": ([(1, 2, ".6"), (1, 3, ".3"), (2, 3, ".3"), (5, 3, ".6"), (3, 4, ".6")], (1, 4), True),
    "treasury": ([(1, 1, ".9"), (1, 2, ".4"), (2, 2, ".5"), (3, 2, ".2")], (1, 2), False),
}


def stake_rows(stakes, site="0"):
    return [(site, int(o), int(d), Decimal(str(w)), "N") for o, d, w in stakes]


def random_graph(rng: random.Random, n: int, m: int):
    """A random register over companies 1..n: cycles, parallel rows, totals above 1."""
    shares = ["0.1", "0.2", "0.25", "0.3", "0.5", "0.51", "0.6", "0.7", "1"]
    out = []
    for _ in range(m):
        o, d = rng.randint(1, n), rng.randint(1, n)
        out.append((o, d, rng.choice(shares)))
    return out
