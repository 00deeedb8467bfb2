"""Mix the words of several sources in given proportions.

The order of a mixture is a schedule of slots.  Slot i belongs to the source in
whose share of the unit interval the i-th multiple of the golden ratio falls,
so each source comes up evenly from the first slot on.  A source's documents,
in shuffled order, form one sequence of words that repeats; cut into blocks of
equal length, its n-th slot takes its n-th block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvelab.llm.blocks import without
from curvelab.operators.ordering import with_ordinal
from curvelab.session import cut_lineage

BLOCK_WORDS = 4096
_GOLDEN = 0.6180339887498949
_CELLS = 1024


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, repeats: int) -> DataFrame:
    """One row per source: ``source``, ``k`` (its rank by code point, NULL
    last), ``source_size`` and ``target``.

    Targets share ``budget`` times all words in proportion to the weights,
    which sources take in turn.  None exceeds ``repeats`` times its source;
    what is cut off goes to the others by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("k") % len(weights) + 1).cast("int"))
    # Sources reach their limit in the order of limit over weight.  The level
    # of a source is its target per weight if only those before it are full.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "k")
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(budget))
    level = (total - full) / open_weight
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(Window.partitionBy())
    return (
        per_source.withColumn("k", rank).withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(repeats)))
        .withColumn("level", level)
        .withColumn("target", F.least("limit", F.coalesce(reached * F.col("weight"), F.col("limit"))))
        .select("source", "k", "source_size", "target")
    )


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``slot``, ``k`` and ``block`` of the whole mixture: each source has as
    many blocks as its target fills, numbered in the order of its slots."""
    needed = F.ceil(F.floor("target") / block_words).cast("bigint")
    shares = targets.withColumn("needed", needed)
    slots = int(shares.agg(F.sum("needed")).first()[0] or 0)
    order = Window.orderBy("k")
    share = shares.where("needed > 0").select(
        "k", "needed",
        (F.coalesce(F.sum("needed").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) / F.lit(max(slots, 1))).alias("low"),
        (F.sum("needed").over(order) / F.lit(max(slots, 1))).alias("high"),
    )
    cells = share.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS))))
    high, low = F.floor(F.col("id") / (1 << 24)), F.col("id") % (1 << 24)
    point = (high * F.lit(_GOLDEN * (1 << 24) % 1) + (low + 1) * F.lit(_GOLDEN)) % 1.0
    placed = (
        targets.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
        .withColumn("cell", F.floor(F.col("point") * _CELLS))
        .join(cells, "cell").where("point >= low and point < high").select("slot", "k", "needed")
    )
    ranked = cut_lineage(with_ordinal(placed, ["k"], ["slot"], "block", start=0, span=1 << 16))
    # The points of a source can fall a few short of its share; these slots
    # close the schedule.
    count = ranked.groupBy("k").agg(F.count("*").alias("placed"))
    closing = (
        share.join(count, "k", "left").withColumn("placed", F.coalesce("placed", F.lit(0))).where("placed < needed")
        .select("k", F.explode(F.sequence("placed", F.col("needed") - 1)).alias("block"))
        .select((F.lit(slots) + F.row_number().over(Window.orderBy("block", "k")) - 1).cast("bigint").alias("slot"), "k", "block")
    )
    return ranked.where("block < needed").select("slot", "k", "block").union(closing)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget: float = 1.5,
    repeats: int = 2,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Mix the documents of ``docs`` (``doc_id``, ``source``, ``size`` in words).

    Returns two tables.  The first has the rows of ``docs`` with
    ``source_size``, ``target`` (of its source) and ``taken``, the words the
    mixture takes of it, repeats counted; a source takes its target rounded
    down, a document at most ``repeats`` times its size.  The second is the
    mixture: ``slot``, ``doc_id``, ``first_word`` and ``words`` of each piece.

    The result depends on the rows alone, not on their order.  Documents
    without words are never taken.  Repeated rows count as documents of their
    own, NULL is a source like any other, and a source that has more weight
    than words gives ``repeats`` times its size.
    """
    docs = without(docs, "source_size", "target", "taken")
    # Other columns travel in one, so their names cannot clash with those below.
    others = without(docs, "doc_id", "source", "size").columns
    extra = F.struct(F.lit(0).alias("c"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]).alias("_extra")
    returned = [F.col(f"_extra.c{others.index(c)}").alias(c) if c in others else F.col(c) for c in docs.columns]
    docs = cut_lineage(docs.select("doc_id", "source", "size", extra))
    targets = cut_lineage(source_targets(docs, weights, budget, repeats))
    buckets = max(1, docs.count() // 4096)
    # A source can hold a third of all documents: positions are summed inside
    # buckets of its shuffled order, then over the buckets.
    placed = docs.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = placed.withColumn("_hash", F.xxhash64(F.lit(seed), "doc_id")).withColumn("_part", F.pmod("_hash", F.lit(buckets)))
    order = Window.partitionBy("k", "_part").orderBy("_hash", "doc_id", "size", "_extra")
    placed = cut_lineage(
        placed.withColumn("_row", F.row_number().over(order))
        .withColumn("_start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    )
    sums = placed.groupBy("k", "_part").agg(F.sum("size").alias("_sum"))
    before = Window.partitionBy("k").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("k", "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    placed = placed.join(sums, ["k", "_part"]).withColumn("_start", F.col("_start") + F.col("_before"))

    laps = placed.where("size > 0").withColumn("_lap", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    begin = F.col("_start") + F.col("_lap") * F.col("source_size")
    laps = laps.withColumn("_begin", begin).withColumn("_end", F.least(begin + F.col("size"), F.floor("target"))).where("_begin < _end")
    pieces = laps.withColumn("block", F.explode(F.sequence(F.expr(f"_begin div {block_words}"), F.expr(f"(_end - 1) div {block_words}"))))
    first = F.greatest("_begin", F.col("block") * block_words)
    last = F.least("_end", (F.col("block") + 1) * block_words)
    mixture = pieces.select(
        "k", "_part", "_row", "block", "doc_id", (first - F.col("_begin")).alias("first_word"), (last - first).alias("words")
    ).join(slot_schedule(targets, block_words), ["k", "block"])
    taken = mixture.groupBy("k", "_part", "_row").agg(F.sum("words").alias("taken"))
    return (
        placed.join(taken, ["k", "_part", "_row"], "left")
        .select(*returned, "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")),
        mixture.select("slot", "doc_id", "first_word", "words"),
    )
