"""Mixing sources to target weights by Pareto order sampling.

A source's target over its size says how many copies each document is due.  The
whole part is certain.  For the rest, documents are ranked by random odds over
inclusion odds, and the lowest ranks are taken until the source's target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.llm.storage import settle

#: Ranks are first counted in this many slices, so that no task orders a whole source.
SLICES = 4096


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``number``: each row's place in ``order`` from 0, without one task that sorts all."""
    placed = settle(df.orderBy(*order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    counts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("part", F.coalesce(before, F.lit(0)).alias("offset"))
    return (
        placed.withColumn("part", part)
        .join(offsets, "part")
        .withColumn("number", F.col("offset") + F.col("place") - F.shiftleft("part", 33))
        .drop("place", "part", "offset")
    )


def targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``.

    The sum of all sizes is shared by weight.  No target exceeds ``max_repeats``
    times its source's size; the excess goes to the other sources by weight
    until none is above.
    """
    room = F.col("source_size") * F.lit(float(max_repeats))
    level, total = 0.0, None
    while True:
        full = room <= F.lit(level) * F.col("weight")
        sums = sources.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, room)).alias("full"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        total = sums.total or 0
        if not sums.open:
            break
        raised = (total - (sums.full or 0.0)) / sums.open
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(room, F.lit(level) * F.col("weight")).cast("double"))


def copies(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``source_size, target, copies``.

    ``weights`` has one row ``(source, weight)`` for each source, null included.
    ``copies`` is how often the mix takes the document, at most ``max_repeats``
    rounded up.  A source's taken sizes differ from its target by at most the
    size of the document where the ranking is cut.  The random numbers are hashes
    of the id and ``seed``, so reruns agree and rows that repeat an id share
    their fate.  Documents of size 0 follow the same ranking and add nothing.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(size_col).alias("size"))
    sized = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = sized.join(
        weights.select(F.col("source").alias("named"), "weight"), F.col("source").eqNullSafe(F.col("named"))
    )
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = settle(
        targets(settle(weighed.drop("named")), max_repeats)
        .withColumn("whole", F.floor(due))
        .withColumn("chance", due - F.floor(due))
        .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    ranked = _with_rank(narrow, plan, seed)
    slices = ranked.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    crossing = (
        slices.withColumn("upto", F.sum("size").over(upto))
        .join(plan.select(F.col("source").alias("named"), "extra"), F.col("source").eqNullSafe(F.col("named")))
        .where("upto >= extra and upto - size < extra")
        .groupBy("source", "extra")
        .agg(F.min("slice").alias("cut_slice"), F.min_by(F.col("upto") - F.col("size"), "slice").alias("before"))
        .select(F.col("source").alias("cut_source"), "extra", "cut_slice", "before")
    )
    in_slice = Window.partitionBy("source").orderBy("rank", "id").rowsBetween(Window.unboundedPreceding, 0)
    cuts = settle(
        ranked.drop("extra")
        .join(crossing, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("slice") == F.col("cut_slice")))
        .withColumn("middle", F.col("before") + F.sum("size").over(in_slice) - F.col("size") / 2)
        .where("middle <= extra")
        .groupBy("cut_source", "cut_slice")
        .agg(F.max(F.struct("rank", "id")).alias("cut"))
    )
    slice_cuts = crossing.select("cut_source", "cut_slice").join(
        cuts.select(F.col("cut_source").alias("named"), "cut"), F.col("cut_source").eqNullSafe(F.col("named")), "left"
    )
    final = settle(
        plan.select("source", "source_size", "target", "whole", "chance").join(
            slice_cuts.drop("named"), F.col("source").eqNullSafe(F.col("cut_source")), "left"
        ).withColumnRenamed("source", "plan_source").drop("cut_source")
    )
    rank = _rank(F.col(id_col), F.col("chance"), seed)
    taken = (_slice(rank) < F.col("cut_slice")) | (
        (_slice(rank) == F.col("cut_slice"))
        & (F.struct(rank.alias("rank"), F.col(id_col).alias("id")) <= F.col("cut"))
    )
    return (
        docs.join(final, docs[source_col].eqNullSafe(final.plan_source))
        .withColumn("copies", (F.col("whole") + F.when(taken, 1).otherwise(0)).cast("long"))
        .select(*[docs[c] for c in docs.columns], "source_size", "target", "copies")
    )


def _rank(doc_id: Column, chance: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped from (0, inf) to (0, 1); 1 where nothing is due."""
    u = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    odds = (u / (1 - u)) / (chance / (1 - chance))
    return F.when(chance > 0, odds / (1 + odds)).otherwise(1.0)


def _slice(rank: Column) -> Column:
    return F.floor(rank * SLICES)


def _with_rank(narrow: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    named = plan.select(F.col("source").alias("named"), "chance", "extra")
    rank = _rank(F.col("id"), F.col("chance"), seed)
    return (
        narrow.join(named, F.col("source").eqNullSafe(F.col("named")))
        .where("extra > 0")
        .select("id", "source", "size", "extra", rank.alias("rank"), _slice(rank).alias("slice"))
    )


def rotating_weights(docs: DataFrame, source_col: str = "source", cycle: int = 3) -> DataFrame:
    """``(source, weight)``: sources in code-point order, null last, weigh 1 to ``cycle``, repeating."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    return numbered(sources, F.col("source").asc_nulls_last()).select(
        "source", (F.col("number") % cycle + 1).alias("weight")
    )


def mixed(docs: DataFrame, weights: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: each row as often as :func:`copies` says; columns unchanged."""
    whole = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), F.struct(*docs.columns).alias("row")
    )
    taken = copies(whole, weights, "id").where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
