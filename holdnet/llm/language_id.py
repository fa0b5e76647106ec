"""Language of texts, word by word, with spans of mixed-language text.

A model holds log-probabilities of letter trigrams for every language. The
script of a word's letters narrows the languages it can belong to; the
trigrams score it under each of them; and a Viterbi path over a text's words
labels spans, paying a penalty for every switch of language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdnet.llm.scratch import in_parts

BUCKETS = 1 << 16
UNKNOWN = "und"
SPANS = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("lang", pa.string())]))
# First code points of runs of letters of one script: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic,
# Indic scripts, Thai and others of South-East Asia, Latin additions, Kana, Han, Hangul, others.
SCRIPTS = np.array([0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x1E00, 0x3040, 0x3400, 0xAC00, 0xD7B0])
SCRIPT_IDS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 0, 8, 9, 10, 11])


def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def word_grams(text: str, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of a text's words, where each word's trigrams start, and each word's script.

    Words are runs of letters in lower case, with a border mark at both ends.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = is_letter[codes]
    codes = np.where(letter, codes, 32)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one border after each word
    keep[0] = True
    codes, letter = codes[keep].astype(np.int64), letter[keep]
    middle = np.flatnonzero(letter)
    grams = (codes[middle - 1] * 961 + codes[middle] * 31_397 + codes[middle + 1] * 1_299_709) % BUCKETS
    starts = np.flatnonzero(~letter[middle - 1])
    scripts = SCRIPT_IDS[np.searchsorted(SCRIPTS, codes[middle[starts]], side="right") - 1]
    return grams, starts, scripts


@dataclass
class LanguageModel:
    """Languages, and for each trigram bucket and script the log-probability per language."""

    languages: list[str]
    gram_scores: np.ndarray
    script_scores: np.ndarray

    def label(self, text: str | None, is_letter: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Language number of every word of a text, and the number of letters of each word."""
        grams, starts, scripts = word_grams(text or "", is_letter)
        if not len(starts) or not self.languages:
            return np.zeros(0, int), np.zeros(0, int)
        scores = np.add.reduceat(self.gram_scores[grams], starts, axis=0) + self.script_scores[scripts]
        return best_path(scores, penalty), np.diff(starts, append=len(grams))


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labels with the largest sum of scores less ``penalty`` for every switch.

    Most texts are in one language. Leaving it for a while pays only if some
    stretch of words gains more than the switches cost, which running sums show
    for all stretches at once; only texts with such a stretch need the table.
    """
    best = int(scores.sum(axis=0).argmax())
    gains = np.cumsum(scores - scores[:, best : best + 1], axis=0)
    gains = np.vstack([np.zeros(scores.shape[1]), gains])
    if (gains - np.minimum.accumulate(gains)).max() <= penalty:
        return np.full(len(scores), best)
    before = np.empty(scores.shape, int)
    total = scores[0]
    same = np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        top = total.argmax()
        switch = total[top] - penalty > total
        before[i] = np.where(switch, top, same)
        total = np.where(switch, total[top] - penalty, total) + scores[i]
    path = np.empty(len(scores), int)
    path[-1] = total.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = before[i, path[i]]
    return path


def train(docs: DataFrame) -> LanguageModel:
    """Count trigrams and scripts of all labelled texts ``(text, lang)``.

    Counts are summed by Spark; the driver receives at most one number for each
    language and bucket. Rows without text or language are left out.
    """

    known = docs.sparkSession.sparkContext.broadcast(letters())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        is_letter, counts = known.value, {}
        for frame in frames:
            for text, lang in zip(frame.text, frame.lang):
                grams, starts, scripts = word_grams(text, is_letter)
                own = counts.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                np.add.at(own, grams, 1)
                np.add.at(own, BUCKETS + scripts, 1)
        for lang, own in counts.items():
            there = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "feature": there, "n": own[there]})

    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    counted = labelled.mapInPandas(run, "lang string, feature int, n bigint").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()
    languages = sorted(rows.lang.unique())
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    counts[rows.feature, [languages.index(x) for x in rows.lang]] = rows.n
    grams, scripts = counts[:BUCKETS] + 0.1, counts[BUCKETS:] + 0.001
    return LanguageModel(
        languages,
        np.log(grams / grams.sum(axis=0)).astype(np.float32),
        np.log(scripts / scripts.sum(axis=0)).astype(np.float32),
    )


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Languages of every document: ``doc_id, lang_pred, score, spans``.

    ``lang_pred`` is the language with the most letters, ``score`` its share of
    them. ``spans`` lists ``(first_word, n_words, lang)`` along the text. Null
    texts and texts without letters are ``und`` with score 0 and no spans, as is
    everything under a model that saw no labelled text.
    """
    # A fixed number of buckets for each language, and a flag for each code point.
    shared = docs.sparkSession.sparkContext.broadcast((vars(model), letters()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields, is_letter = shared.value
        model = LanguageModel(**fields)
        for batch in in_parts(batches, "text"):
            rows = []
            for text in batch.column(1).to_pylist():
                path, sizes = model.label(text, is_letter, penalty)
                if not len(path):
                    rows.append((UNKNOWN, 0.0, []))
                    continue
                weight = np.bincount(path, sizes, len(model.languages))
                edges = np.flatnonzero(np.diff(path, prepend=-1))
                spans = [
                    {"first_word": int(a), "n_words": int(b - a), "lang": model.languages[path[a]]}
                    for a, b in zip(edges, [*edges[1:], len(path)])
                ]
                rows.append((model.languages[weight.argmax()], weight.max() / weight.sum(), spans))
            found = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.float64(), SPANS))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double, spans array<struct<first_word: int, n_words: int, lang: string>>"
    )


def is_held_out(doc_id: Column | str) -> Column:
    """A fixed third of the documents, by id, that training leaves out."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 3 == 1


def predict_with_held_out(docs: DataFrame) -> DataFrame:
    """Train on two thirds of the labelled documents and label all of them.

    Returns ``doc_id, held_out, lang_pred, score``; accuracy on the rows with
    ``held_out`` tells how well unseen texts are labelled.
    """
    model = train(docs.where(~F.coalesce(is_held_out("doc_id"), F.lit(False))))
    found = identify_languages(docs, model)
    return found.select("doc_id", F.coalesce(is_held_out("doc_id"), F.lit(False)).alias("held_out"), "lang_pred", "score")
