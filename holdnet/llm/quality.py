"""Quality rules: repetition, length, and distance from what a language looks like.

Everything here is a column expression. A document passes if it is long enough,
doesn't repeat itself, and its character classes and common words are spread
about as they are in some language of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdnet.llm.scratch import save

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
# Everything but one class of characters: small letters, capitals, other letters, digits, marks of sentences.
OTHERS = [r"\P{Ll}+", r"\P{Lu}+", r"[\p{Ll}\p{Lu}\P{L}]+", r"\P{Nd}+", r"[^.,;:!?'\"()-]+"]
# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "that", "is", "with", "der", "die", "und", "den", "das", "von", "zu", "ist",
    "de", "la", "le", "les", "et", "des", "que", "est", "el", "los", "con", "por",
]
MIN_WORDS = 50
MIN_CHARS = 200
MIN_COMMON = 150
MAX_CHARS_DISTANCE = 0.25
MAX_WORDS_DISTANCE = 0.22
# Below MIN_COMMON words, chance moves the shares of common words further.
MAX_SHORT_WORDS_DISTANCE = 0.24


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many words stand in a window of ``size`` words that the text holds twice or more.

    Windows are hashed, and each hash gives its low bits to the window's place,
    so that one sort of plain numbers brings equal windows together.
    """
    count = F.size(words) - (size - 1)
    columns = [F.slice(words, i + 1, F.greatest(count, F.lit(0))) for i in range(size)]
    hashes = F.transform(F.arrays_zip(*columns), lambda window: F.xxhash64(window))

    def covered(hashes: Column, low: Column) -> Column:
        packed = F.transform(hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("bigint")))

        def repeated(order: Column) -> Column:
            place = lambda i: F.get(order, i).bitwiseAND(low).cast("int")
            equal = lambda x, i: F.get(hashes, x.bitwiseAND(low).cast("int")) == F.get(hashes, place(i))
            twice = F.filter(order, lambda x, i: F.coalesce(equal(x, i + 1), F.lit(False)) | F.coalesce(equal(x, i - 1), F.lit(False)))
            return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(low)))

        start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))
        step = lambda state, at: F.struct(
            (at + size).alias("end"), (state["n"] + at + size - F.greatest(at, state["end"])).alias("n")
        )
        return F.aggregate(_let(F.sort_array(packed), repeated), start, step, lambda state: state["n"])

    # One less than a power of two that no place reaches.
    low = lambda h: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(F.size(h)))) - 1
    return _let(hashes, lambda h: _let(low(h), lambda bits: covered(h, bits)))


def _count(words: Column, word: str) -> Column:
    return F.size(F.filter(words, lambda w: w == word)).cast("bigint")


def document_profile(text: Column) -> Column:
    """Counts that the rules need, as one struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    left_after = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("bigint")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    n_chars = F.length(text).cast("bigint")
    classes = F.array(*(left_after(p) for p in OTHERS))

    def of_words(words: Column) -> Column:
        common = F.filter(words, lambda w: w.isin(COMMON_WORDS))
        counts = _let(common, lambda found: F.array(*(_count(found, word) for word in COMMON_WORDS)))
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            repeated_window_words(words).alias("n_repeat_words"),
            counts.alias("common"),
        )

    return F.struct(
        _let(words_of(text), of_words).alias("words"),
        left_after(SPACE).alias("word_chars"),
        left_after(SYMBOLS).alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _let(classes, lambda c: F.concat(c, F.array(n_chars - F.aggregate(c, F.lit(0).cast("bigint"), lambda a, b: a + b)))).alias("classes"),
    )


def base_failed(profile: Column) -> Column:
    """Too short, or more than half of the words stand in repeated windows."""
    words = profile["words"]
    return (words["n_words"] < MIN_WORDS) | (100 * words["n_repeat_words"] > 50 * words["n_words"])


def with_rest(common: Column, n_words: Column) -> Column:
    """Counts of the common words, then of all other words."""
    return F.concat(common, F.array(n_words - F.aggregate(common, F.lit(0).cast("bigint"), lambda a, b: a + b)))


def shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, b: a + b)
    return _let(F.greatest(total, F.lit(1)), lambda n: F.transform(counts, lambda c: c / n))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two histograms of shares: 0 for equal ones, 1 for disjoint ones."""
    part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def language_references(profiles: DataFrame) -> list[tuple[list[float], list[float]]]:
    """Shares of character classes and of common words in each language of the corpus.

    ``profiles (lang, profile)`` are summed over all documents that pass the
    base rules. The driver receives one row per language.
    """
    good = profiles.where("lang is not null").where(~base_failed(F.col("profile")))
    classes = [F.sum(F.col("profile.classes")[i]) for i in range(len(OTHERS) + 1)]
    common = [F.sum(F.col("profile.words.common")[i]) for i in range(len(COMMON_WORDS))]
    sums = good.groupBy("lang").agg(
        F.array(*classes).alias("classes"), with_rest(F.array(*common), F.sum("profile.words.n_words")).alias("common")
    )
    found = sums.select(shares(F.col("classes")).alias("c"), shares(F.col("common")).alias("w")).orderBy("lang").collect()
    return [(r.c, r.w) for r in found]


def distances(profile: Column, references: list[tuple[list[float], list[float]]]) -> Column:
    """The nearest language's distances, ``chars`` and ``words``; null without references."""
    if not references:
        return F.lit(None).cast("struct<both: double, chars: double, words: double>")
    words = with_rest(profile["words"]["common"], profile["words"]["n_words"])

    def to(classes: Column, common: Column) -> Column:
        found = []
        for c, w in references:
            chars, own = jensen_shannon(classes, F.lit(c)), jensen_shannon(common, F.lit(w))
            found.append(F.struct((chars + own).alias("both"), chars.alias("chars"), own.alias("words")))
        return F.array_min(F.array(*found))

    return _let(shares(profile["classes"]), lambda c: _let(shares(words), lambda w: to(c, w)))


def is_kept(profile: Column, distance: Column, max_chars: float, max_words: float) -> Column:
    """Passes the base rules and is near a language; short texts may be further from its common words."""
    long_text = F.aggregate(profile["classes"], F.lit(0).cast("bigint"), lambda a, b: a + b) >= MIN_CHARS
    far_chars = long_text & (distance["chars"] > max_chars)
    short_words = F.lit(max(max_words, MAX_SHORT_WORDS_DISTANCE))
    far_words = distance["words"] > F.when(profile["words"]["n_words"] >= MIN_COMMON, max_words).otherwise(short_words)
    return ~base_failed(profile) & ~F.coalesce(far_chars | far_words, F.lit(False))


def judge(docs: DataFrame, max_chars: float = MAX_CHARS_DISTANCE, max_words: float = MAX_WORDS_DISTANCE) -> DataFrame:
    """Apply the rules to every document and tell the counts behind the verdict.

    Returns, per row of ``docs``: ``doc_id``; ``n_words``; ``word_chars``;
    ``n_symbols``; ``n_dup_lines``, lines that repeat an earlier one;
    ``n_repeat_words``, words in windows of three that occur twice or more;
    ``base_failed``; ``kept``; and ``chars_distance`` and ``words_distance`` to the
    nearest language. Null and empty texts have no words and fail. Everything in a
    corpus without languages is judged by the base rules alone.
    """
    profiles = docs.select(F.col("doc_id").cast("bigint"), "lang", document_profile(F.col("text")).alias("profile"))
    profiles, _ = save(profiles, "document-profiles")
    near = distances(F.col("profile"), language_references(profiles))
    judged = profiles.withColumn("near", near)
    profile, words = F.col("profile"), F.col("profile.words")
    return judged.select(
        "doc_id", words["n_words"].alias("n_words"), profile["word_chars"].alias("word_chars"),
        profile["n_symbols"].alias("n_symbols"), profile["n_dup_lines"].alias("n_dup_lines"),
        words["n_repeat_words"].alias("n_repeat_words"), base_failed(profile).alias("base_failed"),
        is_kept(profile, F.col("near"), max_chars, max_words).alias("kept"),
        F.col("near.chars").alias("chars_distance"), F.col("near.words").alias("words_distance"),
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules. Rows that repeat a ``doc_id`` stay if one of them passes."""
    good = judge(docs.select("doc_id", "lang", "text")).where("kept").select("doc_id").distinct()
    return docs.alias("d").join(good.alias("g"), F.col("d.doc_id").eqNullSafe(F.col("g.doc_id")), "left_semi")
