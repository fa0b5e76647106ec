"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint of its word shingles. Documents whose
fingerprints differ in few bits are linked, and linked documents form groups.

Finding the links is exact and avoids comparing everything with everything:

1. Equal fingerprints collapse to one node, so a large group of copies costs
   one comparison.
2. A fingerprint is cut into ``max_bits + 2`` blocks. Two fingerprints that
   differ in at most ``max_bits`` bits agree on at least two blocks, so only
   nodes that share two blocks meet in a bucket. Large buckets are dealt out
   in tiles, and every pair of tiles meets in some task.
3. In a bucket, a table of Hamming distances to reference fingerprints
   discards pairs: the distance of two fingerprints is never below the
   difference of their distances to any reference. Survivors are verified.
4. A task returns a spanning forest of the links it found, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdnet.llm.scratch import connected_components, in_parts, save

HASH_SEED = 42
TILE = 2048
# Bits of every byte value, one row each.
BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
# Reference fingerprints: multiples of the 64-bit golden ratio are spread evenly.
REFERENCES = np.arange(1, 17, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text, as a signed 64-bit integer.

    ASCII letters count in lower case and words end at ASCII white space. A bit
    is set if it is set in over half of the shingles' hashes, repeats included.
    A text with fewer words than a shingle is one shingle; no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, zip(*columns)), repeat(HASH_SEED)))
    by_byte = np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8)
    ones = np.stack([np.bincount(by_byte[:, i], minlength=256) @ BITS for i in range(7, -1, -1)])
    return int.from_bytes(np.packbits(2 * ones > len(by_byte), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint bigint)`` for every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, "text"):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            found = pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _forest(group: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``max_bits`` in each run of equal ``group``."""
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    root = np.arange(len(prints))
    links = []
    for lag in range(1, len(prints)):
        left = np.flatnonzero(group[lag:] == group[:-lag])
        if not len(left):
            break
        left = left[root[left] != root[left + lag]]
        left = left[np.abs(table[left] - table[left + lag]).max(axis=1, initial=0) <= max_bits]
        left = left[np.bitwise_count(prints[left] ^ prints[left + lag]) <= max_bits]
        for i in left:
            a, b = root[i], root[i + lag]
            if a != b:
                # A run is contiguous, so only its own rows can carry the old root.
                start, end = np.searchsorted(group, group[i]), np.searchsorted(group, group[i], side="right")
                run = root[start:end]
                run[run == max(a, b)] = min(a, b)
                links.append((i, i + lag))
    return links


def near_links(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect nodes ``(node, fingerprint)`` within ``max_bits``.

    Fingerprints must be distinct. Everything within ``max_bits`` is connected
    by the returned links, directly or through others.
    """
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [
        F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for low, high in zip(edges, edges[1:])
    ]
    keys = [
        F.struct(F.lit(n).alias("blocks"), F.shiftleft(a, 32).bitwiseOR(b).alias("bits"))
        for n, (a, b) in enumerate(combinations(blocks, 2))
    ]
    keyed = nodes.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key")).select("node", "fingerprint", "key.*")
    shared = keyed.groupBy("blocks", "bits").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE)
    own = F.pmod(F.xxhash64("fingerprint"), tiles)
    dealt = (
        keyed.join(shared, ["blocks", "bits"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), tiles - 1)))
        .select(
            F.xxhash64("blocks", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
            "node",
            "fingerprint",
        )
    )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            whole = int(np.searchsorted(frame.bucket.to_numpy(), frame.bucket.iloc[-1])) if len(frame) else 0
            rest = frame.iloc[whole:]
            yield linked(frame.iloc[:whole])
        if rest is not None:
            yield linked(rest)

    def linked(frame: pd.DataFrame) -> pd.DataFrame:
        found = _forest(frame.bucket.to_numpy(), frame.fingerprint.to_numpy().astype(np.uint64), max_bits)
        node = frame.node.to_numpy()
        return pd.DataFrame({"a": [node[i] for i, _ in found], "b": [node[j] for _, j in found]}, dtype="int64")

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(run, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked: ``(doc_id, fingerprint, component_id)``.

    ``component_id`` is the smallest ``doc_id`` that a document reaches over
    links of at most ``max_bits`` differing bits, itself included. Documents
    without words share fingerprint 0 and are linked like any others. Rows with
    a repeated ``doc_id`` each count; an empty table gives no rows; columns
    other than ``doc_id`` and ``text`` are not read.
    """
    printed, _ = save(fingerprints(docs, shingle_words), "fingerprints")
    nodes = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null")
    nodes, _ = save(nodes, "fingerprint-nodes")
    reached = connected_components(near_links(nodes, max_bits))
    labelled = nodes.join(reached, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return printed.join(labelled, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` are one document; rows without one all stay.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"), shingle_words, max_bits)
    kept = groups.where("doc_id = component_id or doc_id is null").select("doc_id").distinct()
    return docs.alias("d").join(kept.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")), "left_semi")
