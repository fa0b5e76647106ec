"""Mixing sources to target weights by a low-discrepancy schedule.

Every source's documents are shuffled, laid end to end and cut into blocks of
equal size. The points of the golden-ratio sequence, mapped through the
cumulative weights, say which source gives the next block, so that every
stretch of the mix is close to the weights. A source that runs out starts over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from holdnet.llm.scratch import save

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 2048
GOLDEN = 0.6180339887498949
# Parts that a running total is cut into, so that a large source is spread over many tasks.
PARTS = 4096


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def with_total_before(rows: DataFrame, name: str, value: Column, order: list[str]) -> DataFrame:
    """Add, as ``name``, the sum of ``value`` over the earlier rows of the same source.

    Rows are ordered by ``part`` and then by ``order``. Sums of whole parts are
    added up first, so that a task sees the rows of one part or one row for each
    part, however large the source is.
    """
    ahead = W.partitionBy("source_no").orderBy("part")
    parts = rows.groupBy("source_no", "part").agg(F.sum(value).alias("own"))
    parts = parts.select("source_no", "part", (F.sum("own").over(ahead) - F.col("own")).alias("ahead"))
    within = F.sum(value).over(W.partitionBy("source_no", "part").orderBy(*order).rowsBetween(W.unboundedPreceding, 0))
    summed = rows.withColumn("within", within - value).join(parts, ["source_no", "part"])
    return summed.withColumn(name, F.col("ahead") + F.col("within")).drop("ahead", "within", "part")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source of ``(source, size)``: ``source_no, source, source_size, target``.

    Sources in order of code points, null last, take the weights in turn and
    share the size of the whole corpus by them. None gives more than
    ``max_repeats`` times its own size; the others share what is left over.
    """
    number = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", number)
    sources = sources.withColumn("weight", weight).withColumn("limit", max_repeats * F.col("source_size"))
    # Sources at their limit come first in this order; from the first that is not, all share one rate.
    everything, before = W.partitionBy(), W.orderBy(F.col("limit") / F.col("weight"), "source_no").rowsBetween(W.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    sources = sources.withColumn("rate", words_left / weight_left)
    shares = F.col("limit") >= F.col("rate") * F.col("weight")
    rate = F.min(F.when(shares, F.struct(F.col("limit") / F.col("weight"), "source_no", "rate"))).over(everything)["rate"]
    target = F.least(F.coalesce(rate * F.col("weight"), F.col("limit")), F.col("limit")).cast("double")
    return sources.withColumn("target", target).select("source_no", "source", "source_size", "target")


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Which source gives each block of the mix: ``slot, source_no, turn``.

    Slot ``t`` goes to the source whose share of the cumulative targets holds the
    fraction of ``t`` times the golden ratio; ``turn`` ranks the slots of a
    source from 0. Slots beyond a source's target are left out, and the few that
    it still lacks follow at the end.
    """
    rows = targets.orderBy("source_no").select("source_no", "target").collect()  # one row for each source
    total, so_far, highs = sum(r.target for r in rows), 0.0, []
    for r in rows[:-1]:
        so_far += r.target
        highs.append(so_far / max(total, 1.0))
    n = int(total / block_words) + 1
    source = F.size(F.filter(F.lit(highs), lambda high: high <= F.col("slot") * GOLDEN % 1)) if highs else F.lit(0)
    slots = targets.sparkSession.range(n).select(F.col("id").alias("slot"))
    slots = slots.select("slot", source.alias("source_no"), F.floor(F.col("slot") / (n // PARTS + 1)).alias("part"))
    turns = with_total_before(slots, "turn", F.lit(1), ["slot"])
    # Blocks that start before the target: those of whole passes over the source, and of the last, partial one.
    whole = F.floor(F.col("target") / F.col("source_size"))
    blocks = whole * F.ceil(F.col("source_size") / block_words)
    needed = (blocks + F.ceil((F.col("target") - whole * F.col("source_size")) / block_words)).cast("bigint")
    needed = targets.where("target > 0").select("source_no", needed.alias("needed"))
    have = needed.join(turns.groupBy("source_no").count(), "source_no", "left").na.fill(0, ["count"])
    late = have.where("count < needed").select(
        (F.lit(n) + F.col("source_no")).alias("slot"), "source_no", F.explode(F.sequence("count", F.col("needed") - 1)).alias("turn")
    )
    return turns.join(needed, "source_no").where("turn < needed").select("slot", "source_no", "turn").unionByName(late)


def lay_out(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """Shuffle each source's documents and lay them end to end.

    Returns the documents ``(doc_id, source_no, size, at, source_size, target)``,
    where ``at`` counts the source's words before a document, and the sources'
    targets. The order follows from ids and sizes alone, so that reruns agree.
    """
    sized = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), count_words(F.col("text")).alias("size"))
    sized, _ = save(sized, "document-sizes")
    targets, _ = save(source_targets(sized, weights), "source-targets")
    known = sized.join(targets, sized.source.eqNullSafe(targets.source)).drop("source")
    key = F.xxhash64(F.lit("shuffle"), "doc_id", "size")
    keyed = known.withColumn("key", key).withColumn("part", F.pmod("key", F.lit(PARTS)))
    laid, _ = save(with_total_before(keyed, "at", F.col("size"), ["key", "doc_id", "size"]).drop("key"), "laid-documents")
    return laid, targets


def mix_pieces(laid: DataFrame, slots: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix, piece by piece: ``slot, source_no, at, doc_id, size, first_word, n_words``.

    A piece is the part of a document that lies in one block; the last block of
    a source ends at its target. In order of ``slot`` and ``at``, the pieces make
    up the mix.
    """
    end = F.col("at") + F.col("size")
    blocks = F.sequence(F.floor(F.col("at") / block_words), F.floor((end - 1) / block_words))
    passes = F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("target") / F.col("source_size")))
    cut = laid.where("size > 0").withColumn("block", F.explode(blocks)).withColumn("pass", F.explode(passes))
    turn = F.col("pass") * F.ceil(F.col("source_size") / block_words) + F.col("block")
    left = F.round(F.col("target") - F.col("pass") * F.col("source_size")).cast("bigint")
    first = F.greatest("at", F.col("block") * block_words)
    last = F.least(end, (F.col("block") + 1) * block_words, left)
    cut = cut.withColumn("turn", turn).withColumn("first_word", first - F.col("at")).withColumn("n_words", last - first)
    return cut.where("n_words > 0").join(slots, ["source_no", "turn"]).select(
        "slot", "source_no", "at", "doc_id", "size", "first_word", "n_words"
    )


def mixed_amounts(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of every document the mix takes: ``doc_id, size, source_size, target, taken``.

    Sizes are words. ``taken`` counts repeats and is at most ``MAX_REPEATS`` times
    the size. Null and empty texts have size 0 and give nothing; a null source is
    a source of its own; every row of ``docs`` gives one row.
    """
    laid, targets = lay_out(docs, weights)
    pieces = mix_pieces(laid, schedule(targets, block_words), block_words)
    # Documents with words differ in place; those without have no piece.
    taken = pieces.groupBy("source_no", "at").agg(F.sum("n_words").alias("taken")).alias("t")
    same = (F.col("l.source_no") == F.col("t.source_no")) & (F.col("l.at") == F.col("t.at")) & (F.col("size") > 0)
    return laid.alias("l").join(taken, same, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
    )


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents as often as the mix takes them, to the nearest whole number.

    Keeps the columns of ``docs``. Rows that repeat a ``doc_id`` are taken alike;
    documents without words are left out.
    """
    amounts = mixed_amounts(docs, weights, block_words).groupBy("doc_id").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"))
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    amounts = amounts.where("size > 0").select("doc_id", copies.alias("copies")).where("copies > 0").alias("m")
    row = docs.select(F.struct("*").alias("row"))
    mixed = row.join(amounts, F.col("row.doc_id").eqNullSafe(F.col("m.doc_id")))
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
