"""Passages that repeat across a corpus, found by hashing lines.

Every text is cut into lines, and lines into their sentences, so that a
passage is also found where it stands in the middle of other lines. Short
sentences are joined with their neighbours on either side. Units are
normalised and hashed; the digests are grouped over the whole corpus; the
earliest occurrence stays and every later one is reported with its offsets in
the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from holdnet.llm.scratch import in_parts, save

LINE = re.compile(r"[^\n]+")
SENTENCE = re.compile(r"[^.!?]*[.!?]+|[^.!?]+")
UNITS = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("word", pa.int32()), ("n_words", pa.int32()), ("digest", pa.binary()),
    ("again", pa.bool_()),
])


def units(text: str | None, min_words: int) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Start, end, words before it, number of words and digest of each unit of a text, by start.

    Units are the sentences of a line that have ``min_words`` words or more. A
    shorter one is joined with those after it until there are enough words, and
    also with those before it, so that both ends of a passage are covered
    whatever stands around it. Case and the amount of white space don't count.
    """
    before = 0
    for line in LINE.finditer(text or ""):
        base, parts = line.start(), []
        for part in SENTENCE.finditer(line[0]):
            if words := part[0].lower().split():
                parts.append((base + part.start(), base + part.end(), before, words))
                before += len(words)
        ranges = set()
        for i, (_, _, at, words) in enumerate(parts):
            low = high = i
            while high < len(parts) and parts[high][2] + len(parts[high][3]) - at < min_words:
                high += 1
            while low >= 0 and at + len(words) - parts[low][2] < min_words:
                low -= 1
            if high < len(parts):
                ranges.add((i, high))
            if low >= 0:
                ranges.add((low, i))
        for low, high in sorted(ranges):
            words = [w for part in parts[low : high + 1] for w in part[3]]
            yield parts[low][0], parts[high][1], parts[low][2], len(words), xxhash.xxh3_128_digest(" ".join(words))


def repeated_passages(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """Everything in units that occurred earlier in the corpus, as spans that don't overlap.

    Returns ``doc_id``, ``start`` and ``end`` (code points in the original
    text), ``n_words``, and ``first_doc_id``, the document whose occurrence
    stays: the one with the smallest id, and in it the first place. Documents
    without repeats, empty and null texts give no rows. Rows that repeat a
    ``doc_id`` are one document, and rows without one repeat nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, "text"):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ends = {}
                for unit in units(text, min_words):
                    # Joined sentences can overlap their own repeat; only what follows the first place is one.
                    rows.append((doc, *unit, ends.setdefault(unit[-1], unit[1]) <= unit[0]))
            columns = list(zip(*rows)) or [[]] * len(UNITS)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, UNITS)], schema=UNITS)

    found, _ = save(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            run, "doc_id bigint, start bigint, end bigint, word int, n_words int, digest binary, again boolean"
        ),
        "text-units",
    )
    # Both are combined before the shuffle, so a line that stands in every document costs one row a task.
    first = found.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("n"))
    again = found.join(first.where("n > 1"), "digest").where("again or doc_id <> first_doc_id")
    # What an earlier span of the document covers is taken off the later one.
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    last_word = F.col("word") + F.col("n_words")
    return (
        again.withColumns({"_end": F.max("end").over(earlier), "_word": F.max(last_word).over(earlier)})
        .where("_end is null or end > _end")
        .select(
            "doc_id", F.greatest("start", "_end").alias("start"), "end",
            (last_word - F.greatest("word", "_word")).alias("n_words"), "first_doc_id",
        )
    )


def without_passages(text: str | None, spans: list[Row] | None) -> str | None:
    """The text without the ``(start, end)`` spans; the rest is left as it is."""
    if not text or not spans:
        return text
    kept, at = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        kept.append(text[at:start])
        at = max(at, end)
    return "".join([*kept, text[at:]])


def remove_repeated_passages(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """The documents with later occurrences of repeated passages cut out of ``text``."""
    spans = repeated_passages(docs, min_words).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    cut = F.udf(without_passages, "string")
    return docs.join(spans, "doc_id", "left").withColumn("text", cut("text", "_spans")).select(docs.columns)
