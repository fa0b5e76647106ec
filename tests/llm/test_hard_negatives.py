import numpy as np
import pytest
from pyspark.sql import functions as F

from holdnet.llm import hard_negatives
from holdnet.llm.hard_negatives import mine_hard_negatives

ROWS = "vec_id bigint, embedding array<double>, label int, no int, point string, id int, is_anchor int"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, g, 1, "x", None, 0) for i, v, g in rows], ROWS)


def plain(rows, every, low=50, high=95):
    """All pairs, as stated."""
    rows = [(i, np.floor(256 * np.array(v)).astype(int), g) for i, v, g in rows]
    out = []
    for a, (i, v, g) in enumerate(rows):
        if i % every:
            continue
        scored = sorted((-int(v @ w), j, h) for b, (j, w, h) in enumerate(rows) if a != b)
        for s, p, _ in [x for x in scored if x[2] == g][:5]:
            hard = [(j, -n) for n, j, h in scored if h != g and low * -s <= 100 * -n <= high * -s][:3]
            out += [(i, p, r, j, -s, n) for r, (j, n) in enumerate(hard, 1)]
    return sorted(out)


def mined(frame, every, **kw):
    return sorted(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % every == 0, **kw).collect()))


@pytest.mark.parametrize("lengths", ["equal", "varied"])
@pytest.mark.parametrize("spread", [1.0, 0.05])
def test_same_as_all_pairs(spark, monkeypatch, lengths, spread):
    """Spread-out vectors leave little to prune; close groups and varied lengths leave much."""
    monkeypatch.setattr(hard_negatives, "BUCKET", 32)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 12))
    v = centres[rng.integers(0, 8, 900)] + spread * rng.normal(size=(900, 12))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    if lengths == "varied":
        v *= rng.lognormal(0, 1, (900, 1))
    rows = [(i, x.tolist(), int(g)) for i, (x, g) in enumerate(zip(v, rng.integers(0, 4, 900)))]
    expected = plain(rows, 10)
    assert len(expected) > 100 and mined(frame(spark, rows), 10) == expected


def test_ranges_leave_out_rows(monkeypatch):
    """In close groups of directions most rows are never multiplied out, and none that counts is missed."""
    rng = np.random.default_rng(6)
    v = np.eye(16)[rng.integers(0, 16, 2000)] * 100 + rng.normal(size=(2000, 16))
    lengths = np.linalg.norm(v, axis=1)
    order = np.argsort(-lengths)
    bucket = hard_negatives._Bucket(v[order], lengths[order])
    anchors, needed = v[:50], np.full(50, 9000.0)
    anchor, row, score = bucket.scores(anchors, lengths[:50], needed)
    exact = anchors @ v[order].T
    assert len(row) < 0.1 * exact.size
    assert {(a, r) for a, r, s in zip(anchor, row, score) if s >= 9000} == set(zip(*np.nonzero(exact >= 9000)))


def test_ties_and_copies(spark):
    """A third of all rows are copies of one vector."""
    rng = np.random.default_rng(7)
    v = [[1.0, 0.0]] * 100 + [[0.75, 0.0]] * 50 + rng.normal(size=(150, 2)).tolist()
    rows = [(i, x, i % 3) for i, x in enumerate(v)]
    assert mined(frame(spark, rows), 20) == plain(rows, 20)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    bad = [(0, None, 1), (10, [None, 1.0], 1), (20, [nan, 1.0], 1), (30, [inf, 1.0], 1), (40, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    good = [(50, [1.0, 0.0], 1), (51, [1.0], 1), (51, [1.0], 1), (52, [0.75, 0.5], 2), (53, [-1.0, 0.0], 2), (60, [0.0, 0.0], 3), (61, [], 3)]
    full = [(i, v + [0.0] * (2 - len(v)), g) for i, v, g in good]
    assert mined(frame(spark, bad + good), 10) == plain(full, 10) != []
    assert mined(frame(spark, bad), 10) == [] == mined(frame(spark, good).limit(0), 10)
    assert mined(frame(spark, good[:1]), 10) == []
    with pytest.raises(Exception, match="too long"):
        mined(frame(spark, [(i, [1e7], 1) for i in range(3)]), 1, steps=1 << 20)
