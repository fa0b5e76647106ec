"""Hard negatives for training embeddings: rows of other labels that an anchor finds almost as near as its own.

Every anchor is compared with all rows, in cells of one slice of the rows and one block
of the anchors. Within a cell the rows lie in buckets of similar length, longest first,
and each bucket keeps a sorted list of values for every coordinate. The score that an
anchor still has to reach says which buckets are too short for it, and in which range a
row's value has to lie on the anchor's largest coordinates. Only rows within all these
ranges are multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from holdnet.llm.scratch import grid_points, save, usable

# Grid steps in one unit of a vector's entries.
STEPS = 256
# Values of vectors in one slice or block, rows in a bucket, anchors worked on at a time.
SLICE_VALUES = 1 << 19
BUCKET = 1024
TOGETHER = 512
# A small table is still cut into so many slices, to give all cores work.
LEAST_SLICES = 16
# An anchor's largest coordinates, whose ranges are looked up.
FOCUS = 3
ANY = 1 << 62


class _Best:
    """The best ``k`` rows so far in each band of scores of each anchor."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.floor, self.high, self.k = low.copy(), high, k
        self.key, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))

    def needed(self) -> np.ndarray:
        """The least score that would still change an anchor's result."""
        return self.floor.min(axis=1)

    def add(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        hit, band = np.nonzero((score[:, None] >= self.floor[anchor]) & (score[:, None] <= self.high[anchor]))
        if not len(hit):
            return
        key = np.concatenate([self.key, anchor[hit] * self.high.shape[1] + band])
        score, ids = np.concatenate([self.score, score[hit]]), np.concatenate([self.id, ids[hit]])
        order = np.lexsort((ids, -score, key))
        key = key[order]
        rank = np.arange(len(key)) - np.searchsorted(key, key)
        kept = order[rank < self.k]
        self.key, self.score, self.id = key[rank < self.k], score[kept], ids[kept]
        full = key[rank == self.k - 1]
        self.floor.reshape(-1)[full] = score[order[rank == self.k - 1]]


class _Bucket:
    """Rows of similar length with a sorted list of directions' values for each coordinate."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray):
        self.vectors, self.longest = vectors, lengths[0]
        self.directions = vectors / np.maximum(lengths, 1e-30)[:, None]
        self.order = self.directions.argsort(axis=0)
        self.values = np.take_along_axis(self.directions, self.order, axis=0)

    def scores(self, anchors: np.ndarray, lengths: np.ndarray, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(anchor, row, score)`` of all pairs with at least the ``needed`` score, and some others."""
        cosine = np.where(needed > 0, needed / np.maximum(lengths * self.longest, 1e-30), -1.0)
        live = np.flatnonzero(cosine <= 1 + 1e-6)
        # With the angle between anchor and row, their angles to an axis differ by no more.
        angle = np.arccos(np.clip(cosine[live], -1, 1))[:, None]
        directions = anchors[live] / np.maximum(lengths[live], 1e-30)[:, None]
        focus = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS]
        own = np.arccos(np.clip(np.take_along_axis(directions, focus, axis=1), -1, 1))
        low, high = np.cos(np.minimum(own + angle, np.pi)) - 1e-6, np.cos(np.maximum(own - angle, 0)) + 1e-6
        first, last = np.zeros(focus.shape, int), np.zeros(focus.shape, int)
        for c in np.unique(focus):
            at = focus == c
            first[at] = np.searchsorted(self.values[:, c], low[at])
            last[at] = np.searchsorted(self.values[:, c], high[at], side="right")
        width = last - first
        narrow = width.min(axis=1, initial=len(self.vectors)) < len(self.vectors) // 8
        # Where the ranges hold most of the bucket, one product for many anchors is the quickest check.
        found = (self.vectors @ anchors[live[~narrow]].T).T
        anchor, row = np.nonzero(found >= needed[live[~narrow], None])
        parts = [(live[~narrow][anchor], row, found[anchor, row])]
        for i in np.flatnonzero(narrow):
            f = width[i].argmin()
            row = self.order[first[i, f] : last[i, f], focus[i, f]]
            inside = self.directions[row[:, None], focus[i]]
            row = row[((inside >= low[i]) & (inside <= high[i])).all(axis=1)]
            parts.append((np.full(len(row), live[i]), row, self.vectors[row] @ anchors[live[i]]))
        return tuple(np.concatenate(p) for p in zip(*parts))


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("point").combine_chunks().flatten().to_numpy()
    return flat.reshape(table.num_rows, -1)


def best_in_cell(rows: pa.Table, anchors: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The best ``k`` rows for each band of each anchor: ``anchor, band, id, score``."""
    column = lambda table, name: table.column(name).to_numpy()
    found = []
    if rows.num_rows and anchors.num_rows:
        vectors, wanted = _matrix(rows), _matrix(anchors)
        lengths, wanted_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(wanted, axis=1)
        bound = lengths.max() * wanted_lengths.max()
        if bound >= 2**53:
            raise ValueError("vectors are too long for exact scores; scale them down")
        if bound < 2**24:  # then single precision is exact too
            vectors, wanted = vectors.astype(np.float32), wanted.astype(np.float32)
        order = np.argsort(-lengths, kind="stable")
        vectors, lengths, (no, ids, label) = vectors[order], lengths[order], (column(rows, c)[order] for c in ("no", "id", "label"))
        buckets = [_Bucket(vectors[i : i + BUCKET], lengths[i : i + BUCKET]) for i in range(0, len(order), BUCKET)]
        lows, highs = anchors.column("low").to_pylist(), anchors.column("high").to_pylist()
        bands = max(map(len, lows))
        for start in range(0, len(wanted), TOGETHER):
            part = slice(start, start + TOGETHER)
            # Anchors with fewer bands get empty ones.
            low = np.array([x + [ANY] * (bands - len(x)) for x in lows[part]], np.int64)
            high = np.array([x + [-ANY] * (bands - len(x)) for x in highs[part]], np.int64)
            own_no, own_label = column(anchors, "no")[part], column(anchors, "label")[part]
            best = _Best(low, high, k)
            for i, bucket in enumerate(buckets):
                anchor, row, score = bucket.scores(wanted[part], wanted_lengths[part], best.needed())
                row = row + i * BUCKET
                fits = ((label[row] == own_label[anchor]) == same_label) & (no[row] != own_no[anchor])
                best.add(anchor[fits], score[fits].astype(np.int64), ids[row[fits]])
            found.append((own_no[best.key // bands], best.key % bands, best.id, best.score))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 4
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("anchor", "band", "id", "score"), columns)})


def best_rows(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool, dims: int) -> DataFrame:
    """For each anchor and band of scores, the best ``k`` rows: ``anchor, band, id, score, rank``.

    ``rows`` and ``anchors`` hold ``no, id, label, point``; anchors also ``low`` and
    ``high``, the inclusive ends of their bands. Only rows of the anchor's own label
    count, or only others, and never the anchor itself. Higher scores come first, then
    smaller ids.
    """
    size = max(1, SLICE_VALUES // max(dims, 1))
    n = rows.count()
    slices = max(-(-n // size), min(LEAST_SLICES, -(-n // 64)), 1)
    blocks = max(-(-anchors.count() // size), 1)
    deal = lambda parts: F.pmod(F.xxhash64("no"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = rows.select("no", "id", "label", "point", deal(slices).alias("slice"), every(blocks).alias("block"))
    asked = anchors.select("no", "label", "point", "low", "high", deal(blocks).alias("block"), every(slices).alias("slice"))
    cells = dealt.groupBy("slice", "block").cogroup(asked.groupBy("slice", "block"))
    found = cells.applyInArrow(
        lambda some, wanted: best_in_cell(some, wanted, k, same_label), "anchor bigint, band bigint, id bigint, score bigint"
    )
    rank = F.row_number().over(W.partitionBy("anchor", "band").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
    low_percent: int = 50, high_percent: int = 95, steps: int = STEPS,
) -> DataFrame:
    """Hard negatives of every anchor and each of its nearest rows of the same label:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` holds ``vec_id, embedding, label``; ``is_anchor`` says which of them are
    anchors. Entries count in whole grid steps, rounded down, so that scores, the inner
    products, are exact. A negative's score lies between ``low_percent`` and
    ``high_percent`` of the positive's: nearer ones are likely to be mislabelled. Of
    those, each positive gets the best ones, fewer if there are fewer. Higher scores
    come first, and of equal ones the smaller ``vec_id``.

    Rows without an id, label or vector, or with null, infinite or undefined entries,
    take no part. Shorter vectors count as filled up with zeros. Repeated rows count
    each, also as anchors. An empty table gives no rows; other columns are not read.
    """
    good = rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    dims = max(good.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    point = F.transform(grid_points(F.col("embedding"), dims, steps), lambda x: x.cast("double"))
    known, _ = save(
        good.select(
            F.monotonically_increasing_id().alias("no"), F.col("vec_id").cast("bigint").alias("id"), "label",
            point.alias("point"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        ),
        "labelled-vectors",
    )
    anchors = known.where("is_anchor").drop("is_anchor")
    whole = lambda value: F.array(F.lit(value).cast("bigint"))
    near = best_rows(known, anchors.withColumns({"low": whole(-ANY), "high": whole(ANY)}), positives, True, dims)
    near, _ = save(near.where("score >= 0").select("anchor", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "nearest-positives")
    # Up to ``positives`` bands for each anchor.
    bands = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("near"))
    score = lambda f: F.transform("near", lambda p: f(p["positive_score"]))
    bands = bands.withColumns({
        "low": score(lambda s: F.ceil(s * low_percent / F.lit(100).cast("decimal(3,0)")).cast("bigint")),
        "high": score(lambda s: F.floor(s * high_percent / F.lit(100).cast("decimal(3,0)")).cast("bigint")),
    })
    asked, _ = save(anchors.join(bands, F.col("no") == F.col("anchor")).drop("anchor"), "anchor-bands")
    hard = best_rows(known, asked, negatives, False, dims)
    named = hard.join(asked.select(F.col("no").alias("anchor"), F.col("id").alias("anchor_id"), "near"), "anchor")
    positive = F.element_at("near", (F.col("band") + 1).cast("int"))
    return named.select(
        "anchor_id", positive["positive_id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        positive["positive_score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
