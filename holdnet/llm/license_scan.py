"""Licence notices in texts, found through their rarest words.

Two ways of finding a licence work together. Short phrases that name a licence
are counted wherever their words stand in a row. Longer notices are recognised
by a positional index of licence templates: for each template, those of its words
in the text that have the highest inverse document frequency are looked up, their
positions vote for where the template would start in the text, and the best start
is checked against the phrases that the licence cannot do without.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdnet.llm.scratch import in_parts

# Phrases that name a licence, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The operative part of common notices, and phrases that must stand in a text for the label to hold.
TEMPLATES = {
    "mit-notice": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction including without limitation"
        " the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    "bsd-notice": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that"
        " the following conditions are met redistributions of source code must retain the above copyright notice this"
        " list of conditions and the following disclaimer",
        ("redistribution and use in source and binary forms", "must retain the above copyright notice"),
    ),
    "apache-notice": (
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance"
        " with the license you may obtain a copy of the license at",
        ("licensed under the apache license", "except in compliance with the license"),
    ),
    "gpl-notice": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
        " public license as published by the free software foundation either version 3 of the license or at your"
        " option any later version",
        ("you can redistribute it and or modify it", "gnu general public license"),
    ),
    "isc-notice": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
        " granted provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    "cc-by-notice": (
        "this work is licensed under the creative commons attribution 4 0 international license to view a copy of"
        " this license visit",
        ("licensed under the creative commons attribution",),
    ),
}

# Bytes that end a word become a space, and A-Z become a-z; bytes of other alphabets stay.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
VOCABULARY = frozenset(" ".join(notice for notice, _ in TEMPLATES.values()).encode().split())


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of letters and digits, ASCII letters in lower case."""
    return (text or b"").translate(FOLD).split()


def _starts(words: list[bytes], phrase: list[bytes]) -> list[int]:
    n, starts, at = len(phrase), [], -1
    try:
        while True:
            at = words.index(phrase[0], at + 1)
            if words[at : at + n] == phrase:
                starts.append(at)
    except ValueError:
        return starts


def licence_word_weights(docs: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency, over all texts, of every word that the templates use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = Counter(), 0
        for batch in in_parts(batches, "text"):
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                total += 1
                seen.update(VOCABULARY.intersection(words_of(text)))
        rows = [*seen.items(), (b"", total)]
        yield pa.RecordBatch.from_pydict({"word": [w for w, _ in rows], "n": pa.array([n for _, n in rows], pa.int64())})

    counted = docs.select("text").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    seen = {bytes(r.word): r.n for r in counted.collect()}  # one row for each template word
    total = seen.pop(b"", 0)
    return {w: log((1 + total) / (1 + seen.get(w, 0))) for w in VOCABULARY}


class TemplateIndex:
    """Positions of every word in the licence templates."""

    def __init__(self, weights: dict[bytes, float], min_share: float):
        self.weights, self.min_share = weights, min_share
        self.templates = {
            label: (notice.encode().split(), [p.encode().split() for p in needed])
            for label, (notice, needed) in TEMPLATES.items()
        }
        self.postings = {label: defaultdict(list) for label in self.templates}
        for label, (notice, _) in self.templates.items():
            for at, word in enumerate(notice):
                self.postings[label][word].append(at)

    def rare_words(self, label: str, there: set[bytes]) -> set[bytes]:
        """The rarest words of a template in a text, as many as give every good enough start two votes.

        Words that are not looked up fill fewer places than a notice needs, less
        one, so two of its words in place are always among the others.
        """
        postings, needed = self.postings[label], ceil(self.min_share * len(self.templates[label][0]))
        present = sorted(there.intersection(postings), key=lambda w: (-self.weights[w], w))
        left, rare = sum(len(postings[w]) for w in present), set()
        if left < needed:
            return rare
        for word in present:
            if left <= needed - 2:
                break
            rare.add(word)
            left -= len(postings[word])
        return rare

    def match(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the notices in a text, with the share of the template's words found in place."""
        there = VOCABULARY.intersection(words)
        found = {}
        for label, (notice, needed) in self.templates.items():
            if not all(there.issuperset(p) and _starts(words, p) for p in needed):
                continue
            rare, postings = self.rare_words(label, there), self.postings[label]
            votes = Counter(at - place for at, word in enumerate(words) if word in rare for place in postings[word])
            for start, n in votes.items():
                if n < 2:
                    continue
                here = words[max(0, start) : start + len(notice)]
                share = sum(map(bytes.__eq__, here, notice[max(0, -start) :])) / len(notice)
                if share >= self.min_share and share > found.get(label, 0):
                    found[label] = share
        return found


def scan_licences(docs: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Licences named or quoted in every document.

    Returns per row of ``docs``: ``doc_id``; ``n_words``; ``n_base``, the places
    where a phrase of ``PHRASES`` stands; ``first_word`` and ``last_word``, the
    smallest and largest of these places (null without any); ``base_labels`` and
    ``labels``, comma-joined, the second with the notices recognised by their
    templates; and ``score``, 1 for a phrase in full, else the best template's
    share of words in place, 0 without a licence. Null and empty texts have no
    words. A notice changed by inserted words is found if one unbroken stretch
    holds ``min_share`` of it.
    """
    weights = licence_word_weights(docs)
    phrases = {tuple(p.encode().split()): label for p, label in PHRASES.items()}

    def scan(index: TemplateIndex, text: bytes | None) -> tuple:
        words = words_of(text)
        there, base = set(words), {}
        for phrase, label in phrases.items():
            if there.issuperset(phrase) and (starts := _starts(words, list(phrase))):
                base[label] = starts
        notices = index.match(words) if len(there & VOCABULARY) > 5 else {}
        places = [at for starts in base.values() for at in starts]
        return (
            len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted({*base, *notices})), 1.0 if base else max(notices.values(), default=0.0),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(weights, min_share)
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in in_parts(batches, "text"):
            rows = [scan(index, t) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", *names]
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run,
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint,"
        " base_labels string, labels string, score double",
    )
