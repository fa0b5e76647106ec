"""Benchmark passages in training texts, found with spaced seeds.

A seed is a fixed mask over neighbouring words that looks at some positions and
ignores the others. Both sides are hashed under every mask; equal hashes line a
text up with a benchmark item, and the words around the hit are compared one by
one, so that passages with some words replaced are found as well.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdnet.llm.scratch import in_parts

# 1: the word counts, 0: it is ignored. Whichever two of 12 words or three of 15 are replaced, one of these still hits.
MASKS = ("1111011", "11001000111", "11010110001", "1000110111")
OFFSETS = [np.array([i for i, c in enumerate(mask) if c == "1"]) for mask in MASKS]
MIXERS = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % 2**64 for i in range(8)], np.uint64)
WORDS_A_PASS = 5_000_000
# A word in place counts 1 and a replaced one -4: a stretch pays as long as four in five words agree.
REPLACED = -4
WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters and digits in lower case."""
    return WORD.findall((text or "").lower())


def seed_hashes(ids: np.ndarray, mask: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a mask sees only known words (ids above 0), and the hashes there."""
    offsets = OFFSETS[mask]
    n = len(ids) - offsets[-1]
    if n <= 0:
        return np.zeros(0, int), np.zeros(0, np.uint64)
    known = ids > 0
    places = np.flatnonzero(np.logical_and.reduce([known[o : o + n] for o in offsets]))
    seen = ids[places[:, None] + offsets].astype(np.uint64)
    mixed = (seen * MIXERS[: len(offsets)]).sum(axis=1, dtype=np.uint64)
    return places, mixed ^ (mixed >> np.uint64(29)) ^ np.uint64(mask)


def longest_stretch(equal: np.ndarray) -> tuple[int, int]:
    """Start and end of the longest stretch, from one word in place to another, with four in five words in place."""
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, REPLACED))])
    starts, ends = np.flatnonzero(equal), np.flatnonzero(equal) + 1
    if not len(starts):
        return 0, 0
    # The highest total at each end or after it falls from end to end, so the last end that a start can reach is found by bisection.
    ahead = np.maximum.accumulate(total[ends][::-1])
    last = ends[len(ends) - 1 - np.searchsorted(ahead, total[starts])]
    longest = int((last - starts).argmax())
    return int(starts[longest]), int(last[longest])


@dataclass
class BenchmarkIndex:
    """Word numbers of benchmark items, and their seed hashes, sorted, with where each stands."""

    names: list
    numbers: dict[str, int]
    items: list[np.ndarray]
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[object, str | None]]) -> BenchmarkIndex:
        numbers: dict[str, int] = {}
        ids = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)], np.int32) for _, text in items]
        found = [(np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int))]
        for item, own in enumerate(ids):
            for mask in range(len(MASKS)):
                places, hashes = seed_hashes(own, mask)
                found.append((hashes, np.full(len(places), item), places))
        hashes, item, place = map(np.concatenate, zip(*found))
        order = np.argsort(hashes, kind="stable")
        return cls([name for name, _ in items], numbers, ids, hashes[order], item[order], place[order])

    def overlaps(self, text: str | None, min_words: int) -> list[tuple[object, int, int, int]]:
        """Item, first word and length in the text, and words in place, of each verified overlap."""
        ids = np.fromiter(map(self.numbers.get, words := words_of(text), repeat(0)), np.int32, len(words))
        lines = set()
        for mask in range(len(MASKS)):
            places, hashes = seed_hashes(ids, mask)
            low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, side="right")
            for i in np.flatnonzero(high > low):
                hit = slice(low[i], high[i])
                lines.update(zip(self.item[hit].tolist(), (places[i] - self.place[hit]).tolist()))
        best = defaultdict(tuple)
        for item, start in lines:
            there = self.items[item]
            first, last = max(0, start), min(len(ids), start + len(there))
            equal = ids[first:last] == there[first - start : last - start]
            a, b = longest_stretch(equal)
            whole = len(there) >= min_words and 5 * equal.sum() >= 4 * len(there)
            if whole or b - a >= min_words:
                best[item] = max(best[item], (b - a, int(equal[a:b].sum()), first + a))
        return [(self.names[item], first, length, n) for item, (length, n, first) in sorted(best.items())]


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 12) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    Returns, per document and item, the longest overlap: ``doc_id``,
    ``item_id``, ``first_word`` and ``n_words`` in the text, from one word in place
    to another, and ``n_equal``, the words in place, at least four in five. An
    overlap has ``min_words`` words or more, or is a whole item of that length
    with words replaced at its ends. Clean documents give
    no row, as do null and empty texts. Items and passages of fewer than
    ``min_words`` words say too little to count. Rows that repeat an id each count.

    The benchmark is indexed in parts of at most ``WORDS_A_PASS`` words or one
    item; every part meets all documents.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    words = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = words // (5 * WORDS_A_PASS) + 1
    schema = f"doc_id bigint, item_id {items.schema['item_id'].dataType.simpleString()}, first_word int, n_words int, n_equal int"
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        rows = _part_overlaps(docs, own.toArrow(), min_words, schema)
        found = rows if found is None else found.union(rows)
    return found


def _part_overlaps(docs: DataFrame, items: pa.Table, min_words: int, schema: str) -> DataFrame:
    index = BenchmarkIndex.of(list(zip(*(c.to_pylist() for c in items.columns))))
    shared, id_type = docs.sparkSession.sparkContext.broadcast(vars(index)), items.schema.field("item_id").type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(**shared.value)
        for batch in in_parts(batches, "text"):
            rows = [
                (doc, *overlap)
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for overlap in index.overlaps(text, min_words)
            ]
            if rows:
                doc, item, *places = zip(*rows)
                columns = [pa.array(doc, pa.int64()), pa.array(item, id_type), *(pa.array(p, pa.int32()) for p in places)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, min_words: int = 12) -> DataFrame:
    """The documents that hold no passage of the benchmark; rows without a ``doc_id`` stay."""
    leaks = benchmark_overlaps(docs, benchmark, min_words).select("doc_id").distinct()
    return docs.alias("d").join(leaks.alias("l"), F.col("d.doc_id") == F.col("l.doc_id"), "left_anti")
