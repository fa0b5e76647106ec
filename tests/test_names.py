import random
from collections import Counter

import pytest

from holdnet.operators.names import _meeting_points, clean_names, match_companies

FIRMS = "company_id bigint, name string"


def apart(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(names, edits):
    """Every pair, compared."""
    firms = Counter(names)
    out = {(n, n, 0, k, k) for n, k in firms.items() if k > 1}
    ordered = sorted(firms)
    for i, a in enumerate(ordered):
        out |= {(a, b, apart(a, b), firms[a], firms[b]) for b in ordered[i + 1 :] if abs(len(a) - len(b)) <= edits and apart(a, b) <= edits}
    return out


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_same_as_all_pairs(spark, edits):
    """Made-up names: short ones of few letters, and long ones with letters changed."""
    rng = random.Random(edits)
    names = ["".join(rng.choices("ABÉ", k=rng.randint(1, 7))) for _ in range(150)]
    for _ in range(60):
        name = list("".join(rng.choices("NORDWESTHÄFN ", k=14)).strip() + " HOLDING GMBH")
        names.append("".join(name))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(name))
            name[at : at + rng.randint(0, 1)] = rng.choice(["", "X", "\U0001f3e2"])
        names.append("".join(name))
    names = [" ".join(n.split()) for n in names if n.split()]
    found = match_companies(clean_names(spark.createDataFrame(list(enumerate(names)), FIRMS)), edits).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain(names, edits)


def test_spelling_of_case_and_white_space(spark):
    rows = [(1, " Groß  Bau\tAG "), (2, "GROSS BAU AG"), (3, None), (4, "  "), (5, ""), (6, "Gros Bau AG")]
    found = match_companies(clean_names(spark.createDataFrame(rows, FIRMS))).collect()
    assert set(map(tuple, found)) == {("GROSS BAU AG", "GROSS BAU AG", 0, 2, 2), ("GROS BAU AG", "GROSS BAU AG", 1, 1, 2)}


def test_a_common_ending_does_not_bring_names_together(spark):
    """Made-up names of equal length."""
    rng = random.Random(5)
    names = {"".join(rng.choices("ABCDEFGHIJKLMNOPRSTUVW", k=10)) + " INTERNATIONAL HOLDING GMBH" for _ in range(200)}
    points = _meeting_points(spark.createDataFrame([(n,) for n in names], "name string"), 1, 0)
    assert points.groupBy("key").count().agg({"count": "max"}).first()[0] == 1
