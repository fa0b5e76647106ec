"""Company names that are probably one name spelled differently.

Comparing all names with each other is avoided without missing a pair. A name is cut into
several more pieces than there may be edits. An edit spoils one piece at most, so any name
within reach holds all others unchanged, moved by the letters inserted or deleted before
them. Names meet where all these pieces agree; only such names are compared. Names that
merely have a long ending in common don't meet.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdnet.functions.columns import clean_name

EDITS = 1
# With more pieces a name meets fewer others, but under more keys.
SAME_PIECES = 6


def clean_names(firms: DataFrame) -> DataFrame:
    """Each named firm as ``company_id, name``, in upper case and without surplus white space."""
    name = F.upper(clean_name("name"))
    return firms.select("company_id", name.alias("name")).where("name <> ''")


def _shifts(edits: int, longer: int) -> list[tuple[int, ...]]:
    """How far each of ``edits`` spoilt pieces can move what follows it, ``longer`` letters in all."""
    steps = product(range(-edits, edits + 1), repeat=edits)
    return [s for s in steps if sum(s) == longer and sum(map(abs, s)) <= edits]


def _meeting_points(names: DataFrame, edits: int, longer: int) -> DataFrame:
    """Keys under which names meet: all pieces but ``edits`` of them. With ``longer`` the pieces are
    those that a name shorter by so many letters would have in this one."""
    pieces, keys = edits + SAME_PIECES, []
    length = F.length("name") - longer
    start = lambda k: F.floor(length * k / pieces).cast("int")
    for spoilt in combinations(range(pieces), edits):
        for shifts in _shifts(edits, longer):
            parts, fits, move, first = [], length >= 0, 0, 0
            for piece, shift in [*zip(spoilt, shifts), (pieces, 0)]:
                # The pieces between two spoilt ones stand together.
                if piece > first:
                    fits = fits & ((start(first) + move >= 0) | (start(first) == start(piece)))
                    parts.append(F.substring(F.col("name"), start(first) + 1 + move, start(piece) - start(first)))
                first, move = piece + 1, move + shift
            keys.append(F.when(fits, F.xxhash64(length, F.lit(",".join(map(str, spoilt))), *parts)))
    return names.select("name", F.explode(F.array_distinct(F.array(*keys))).alias("key")).where("key is not null")


def similar_names(names: DataFrame, edits: int = EDITS) -> DataFrame:
    """All pairs of different names at most ``edits`` insertions, deletions or replacements apart.

    ``names`` holds each name once. Returns ``name_a, name_b, edits``, ``name_a`` being first
    by code point.
    """
    own = _meeting_points(names, edits, 0).withColumnRenamed("name", "shorter")
    looking = None
    for longer in range(edits + 1):
        found = _meeting_points(names, edits, longer)
        looking = found if looking is None else looking.unionByName(found)
    met = looking.join(own, "key").where("name <> shorter")
    pair = met.select(F.least("name", "shorter").alias("name_a"), F.greatest("name", "shorter").alias("name_b"))
    return pair.withColumn("edits", F.levenshtein("name_a", "name_b", edits)).where("edits >= 0").distinct()


def match_companies(names: DataFrame, edits: int = EDITS) -> DataFrame:
    """Names that are alike, with the firms of each: ``name_a, name_b, edits, firms_a, firms_b``.

    ``names`` comes from :func:`clean_names`. A name that several firms have is listed with itself.
    """
    counted = names.groupBy("name").agg(F.count("*").alias("firms"))
    side = lambda x: counted.select(F.col("name").alias(f"name_{x}"), F.col("firms").alias(f"firms_{x}"))
    pairs = similar_names(counted.select("name"), edits).join(side("a"), "name_a").join(side("b"), "name_b")
    same = counted.where("firms > 1").select(
        F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(0).alias("edits"), F.col("firms").alias("firms_a"), F.col("firms").alias("firms_b")
    )
    return pairs.select("name_a", "name_b", "edits", "firms_a", "firms_b").unionByName(same)
