"""Token ids of a corpus in compact files, and reading them back.

A token folder holds two Parquet tables:

``codebook``  ``(id, bits)``: the length of every id's canonical Huffman code.
``documents`` one row per document, in ascending order of ``doc_id`` through the
              shards: ``shard``, ``doc_id``, ``n_tokens``, ``checkpoints`` (the bit
              at which each block of ``BLOCK`` ids starts, 32-bit integers) and
              ``payload`` (the codes, the first bit first).

Blocks decode independently of each other, so a reader can start at any
checkpoint, and many blocks are decoded side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from holdnet.llm.scratch import discard, in_parts, save
from holdnet.llm.token_encoder import encoder

BLOCK = 256
MAX_BITS = 18
# Of documents in a shard; those that agree in all three are copies.
ORDER = ("doc_id", "n_tokens", "ids_crc32")


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code in the best prefix code of at most ``max_bits``.

    Package-merge: in every round the symbols meet the packages of the round
    before in order of weight, and neighbours are packed in pairs. A symbol's
    code is as long as the number of rounds in which it is among those needed.
    """
    symbols = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    if len(symbols) > 1 << max_bits:
        raise ValueError(f"{len(symbols)} symbols don't fit into codes of {max_bits} bits")
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    weights = counts[symbols].astype(float)
    packages, rounds = np.zeros(0), []
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        rounds.append(order < len(weights))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    needed = 2 * len(symbols) - 2
    for is_symbol in reversed(rounds):
        own = int(is_symbol[:needed].sum())
        lengths[symbols[:own]] += 1
        needed = 2 * (needed - own)
    return lengths


class Codebook:
    """Canonical codes: shorter ones first, and ids in order within a length."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        room = 1 << (MAX_BITS - self.lengths[ids])
        self.codes = np.zeros(len(lengths), np.uint32)  # aligned to the left of MAX_BITS bits
        self.codes[ids] = np.cumsum(room) - room
        self.table = np.zeros(1 << MAX_BITS, np.uint32)
        self.table[: room.sum()] = np.repeat(ids, room)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Payload and checkpoints of documents whose ids stand one after another."""
        bits = self.lengths[ids]
        starts = np.concatenate([[0], np.cumsum(bits)])
        last = np.cumsum(sizes)
        first = last - sizes
        doc_bytes = (starts[last] - starts[first] + 7) // 8
        doc_start = np.cumsum(doc_bytes) - doc_bytes
        in_doc = starts[:-1] - np.repeat(starts[first], sizes)
        at = in_doc + np.repeat(8 * doc_start, sizes)
        out = np.zeros(int(doc_bytes.sum()) + 4, np.uint8)
        words = self.codes[ids] << (32 - MAX_BITS - (at & 7)).astype(np.uint32)
        for i in range(4):
            np.add.at(out, (at >> 3) + i, (words >> np.uint32(24 - 8 * i)).astype(np.uint8))
        data = out.tobytes()
        payloads = [data[a : a + n] for a, n in zip(doc_start.tolist(), doc_bytes.tolist())]
        return payloads, [in_doc[a:b:BLOCK].astype("<u4").tobytes() for a, b in zip(first.tolist(), last.tolist())]

    def decode(self, payloads: list[bytes], checkpoints: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """The ids of all documents, one after another."""
        data = np.frombuffer(b"".join(payloads) + bytes(8), np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        n_bytes = np.fromiter(map(len, payloads), np.int64, len(payloads))
        blocks = -(-sizes // BLOCK)
        at = np.frombuffer(b"".join(checkpoints), "<u4").astype(np.int64) + np.repeat(8 * (np.cumsum(n_bytes) - n_bytes), blocks)
        left = np.full(len(at), BLOCK)
        ends = np.cumsum(blocks)[blocks > 0] - 1
        left[ends] = (sizes[blocks > 0] - 1) % BLOCK + 1
        out = np.empty((len(at), BLOCK), np.uint32)
        limit = 8 * (len(data) - 4)
        for i in range(BLOCK):
            code = window[at >> 3] >> (32 - MAX_BITS - (at & 7)).astype(np.uint32) & np.uint32((1 << MAX_BITS) - 1)
            out[:, i] = self.table[code]
            at = np.minimum(at + self.lengths[out[:, i]], limit)
        return out[np.arange(BLOCK) < left[:, None]]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2) -> None:
    """Encode all texts and write them to a new token folder.

    ``end_id`` ends every document. Null texts are empty; rows that repeat a
    ``doc_id`` follow each other, and rows without one come first. Ids are
    counted over the whole corpus before the codes are made.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))  # the size of a vocabulary
    end = np.array([end_id], "<u4").tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        total = np.zeros(0, np.int64)
        for batch in in_parts(batches, "text", 8_000_000):  # longer parts repeat more of their words
            found = encode(batch.column(1), end)
            own = np.bincount(np.frombuffer(found.buffers()[2], "<u4"), minlength=len(total))
            own[: len(total)] += total
            total = own
            yield pa.RecordBatch.from_arrays([batch.column(0), found, pa.nulls(len(found), pa.binary())], names)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([total.tobytes()], pa.binary())], names)

    # Each task adds one row that holds no document but the task's number of every id.
    names = ["doc_id", "ids", "counts"]
    plain = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(tokenize, "doc_id bigint, ids binary, counts binary")
    plain, plain_path = save(plain, "token-ids")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for counts in batch.column(0).to_pylist():
                own = np.frombuffer(counts, np.int64)
                total = np.pad(total, (0, max(0, len(own) - len(total))))
                total[: len(own)] += own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])

    sums = plain.where("counts is not null").select("counts").mapInArrow(add_up, "id bigint, n bigint")
    counted = sums.groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted.id.max()) + 1 if len(counted) else 1, np.int64)
    counts[counted.id] = counted.n
    lengths = code_lengths(counts)
    book = spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id int, bits int")
    book.coalesce(1).write.parquet(f"{folder}/codebook")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook(lengths)
        for batch in in_parts(batches, "ids"):
            texts = batch.column(1).to_pylist()
            sizes = np.fromiter(map(len, texts), np.int64, len(texts)) // 4
            payloads, checkpoints = codes.encode(np.frombuffer(b"".join(texts), "<u4"), sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int64()), pa.array(checkpoints, pa.binary()),
                    pa.array(payloads, pa.binary()), pa.array(map(zlib.crc32, texts), pa.int64()),
                ],
                ["doc_id", "n_tokens", "checkpoints", "payload", "ids_crc32"],
            )

    packed = plain.where("ids is not null").select("doc_id", "ids").mapInArrow(
        pack, "doc_id bigint, n_tokens bigint, checkpoints binary, payload binary, ids_crc32 bigint"
    )
    # Sorting reads its input twice, the first time to find the ranges. So it gets a table.
    packed, packed_path = save(packed, "token-codes")
    discard(spark, plain_path)
    ordered = packed.repartitionByRange("doc_id").sortWithinPartitions(*ORDER).drop("ids_crc32")
    ordered.select(F.spark_partition_id().alias("shard"), "*").write.parquet(f"{folder}/documents")
    discard(spark, packed_path)


def _decoder(spark: SparkSession, folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that turns stored rows into ``shard, doc_id, n_tokens, ids``."""
    rows = spark.read.parquet(f"{folder}/codebook").collect()  # one row for each id of the vocabulary
    lengths = np.zeros(max((r.id for r in rows), default=0) + 1, np.uint8)
    lengths[[r.id for r in rows]] = [r.bits for r in rows]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook(lengths)
        for batch in in_parts(batches, "payload"):
            sizes = batch.column(2).to_numpy()
            data = codes.decode(batch.column(4).to_pylist(), batch.column(3).to_pylist(), sizes).astype("<u4").tobytes()
            ends = 4 * np.cumsum(sizes)
            ids = [data[a:b] for a, b in zip((ends - 4 * sizes).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary())], ["shard", "doc_id", "n_tokens", "ids"])

    return unpack


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents").select("shard", "doc_id", "n_tokens", "checkpoints", "payload")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token folder, decoded: ``shard, doc_id, n_tokens, ids`` (32-bit little-endian integers)."""
    return _stored(spark, folder).mapInArrow(_decoder(spark, folder), "shard int, doc_id bigint, n_tokens bigint, ids binary")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids stand in the corpus, from the files alone.

    Returns ``doc_id``, ``start`` (the number of ids before it), ``n_tokens`` and
    ``ids_crc32`` of its decoded ids.
    """
    unpack = _decoder(spark, folder)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpack(batches):
            found = pa.array([zlib.crc32(ids) for ids in batch.column(3).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], found], ["shard", "doc_id", "n_tokens", "ids_crc32"])

    found = _stored(spark, folder).mapInArrow(check, "shard int, doc_id bigint, n_tokens bigint, ids_crc32 bigint")
    found, _ = save(found, "token-index")
    shards = found.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = shards.select("shard", (F.sum("n").over(W.orderBy("shard")) - F.col("n")).alias("before"))
    order = W.partitionBy("shard").orderBy(*ORDER).rowsBetween(W.unboundedPreceding, 0)
    return found.join(before, "shard").select(
        "doc_id", (F.col("before") + F.sum("n_tokens").over(order) - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"
    )
