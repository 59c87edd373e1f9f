"""Mixing sources to target weights by entropy balancing.

Each document offers ``most`` slots, and taking one slot on average keeps the corpus as it is. Entropy balancing
finds the rates closest to that in relative entropy for which the words taken from every source meet its target.
The solution tilts the odds of each slot exponentially, by one multiplier per source times the document's size.
The multipliers minimise a convex dual function; each Newton iteration is one grouped sum over all sizes. Rates
are then rounded to whole copies so that the rounding errors of a source cancel.

All sums are taken over whole numbers or decimals, so their order never matters and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.shared import WORD
from filmlake.store import stored

EXACT = "decimal(38,6)"
#: Documents of one source and size that are numbered in one task.
NUMBERED_TOGETHER = 100_000
#: Up to so many groups of one source and size are sent to the texts; with more, Spark may move the texts instead.
SENT_GROUPS = 200_000


def targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """(source, source_size, target) from (source, size, docs).

    Sources are ordered by code point, null last, and take ``weights`` in turn. Targets are in proportion to the
    weights and add up to all words, but stop at ``most`` times the source's size; what is cut off goes to the
    others by weight until none is above.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size")))
    # A global order without one large task: number the rows inside each sorted partition, then shift each
    # partition by the rows before it. The high bits of the number are the partition.
    ordered = stored(totals.orderBy(F.col("source").asc_nulls_last()).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    shifts = shifts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    turn = (F.col("at").bitwiseAND((1 << 33) - 1) + F.col("shift")) % len(weights)
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (turn + 1).cast("int"))
    weighed = stored(ordered.join(shifts, part == F.col("part")).select("source", "source_size", weight.alias("weight")))

    limit, level, full = F.col("source_size") * most, 0.0, -1
    while True:
        above = limit <= F.col("weight") * level
        row = weighed.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("all"),
            F.coalesce(F.sum(F.when(above, limit)), F.lit(0)).alias("cut"),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0)).alias("rest"),
            F.count_if(above).alias("full"),
        ).first()
        if row["full"] == full or not row["rest"]:
            break
        level, full = (row["all"] - row["cut"]) / row["rest"], row["full"]
    target = F.least(limit.cast("double"), F.col("weight") * F.lit(float(level)))
    return stored(weighed.select("source", "source_size", target.alias("target")))


def _slot(tilt: Column, size: Column, scale: Column, most: int) -> Column:
    """The chance that one slot is taken: the odds of the even mix, 1 to ``most`` - 1, tilted by size."""
    return 1 / (1 + F.exp(-tilt * size / scale) * (most - 1))


def tilts(sizes: DataFrame, wanted: DataFrame, most: int, precision: float = 1e-4) -> DataFrame:
    """``wanted`` with the multiplier ``tilt`` of each source and the ``scale`` its sizes are divided by.

    Newton steps are kept inside a bracket that shrinks with every iteration, so they always converge. They end
    when every source's expected words are within ``precision`` of its target. A source whose target is all its
    slots has no finite multiplier and gets null.
    """
    scale = F.greatest(F.col("source_size") / F.col("docs"), F.lit(1.0))
    state = wanted.join(
        sizes.groupBy(F.col("source").alias("s")).agg(F.sum("docs").alias("docs")), F.col("source").eqNullSafe(F.col("s"))
    ).select("source", "source_size", "target", scale.alias("scale"))
    done = (F.col("target") > 0) & (F.col("target") >= F.col("source_size") * most * (1 - 1e-9))
    state = state.withColumns({"tilt": F.when(~done, F.lit(0.0)), "low": F.lit(None).cast("double"), "high": F.lit(None).cast("double"), "off": F.lit(1.0)})
    state = stored(state)
    while True:
        active = state.where("tilt is not null").select(F.struct("source").alias("key"), "tilt", "scale")
        p = _slot(F.col("tilt"), F.col("size"), F.col("scale"), most)
        words, slots = F.col("size") * F.col("docs"), F.lit(most)
        sums = (
            sizes.join(active, F.struct("source") == F.col("key"))
            .groupBy("key")
            .agg(
                F.sum((slots * words * p).cast(EXACT)).cast("double").alias("taken"),
                F.sum((slots * words * F.col("size") / F.col("scale") * p * (1 - p)).cast(EXACT)).cast("double").alias("slope"),
            )
        )
        short = F.col("taken") < F.col("target")
        low, high = F.when(short, F.col("tilt")).otherwise(F.col("low")), F.when(short, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") + (F.col("target") - F.col("taken")) / F.col("slope")
        # Outside the bracket: halve it, or double the reach while one end is still open.
        reach = F.greatest(F.abs("tilt"), F.lit(0.5)) * 2
        inside = (
            F.when(low.isNull(), F.greatest(F.coalesce(newton, -reach), -reach + F.least("tilt", F.lit(0.0))))
            .when(high.isNull(), F.least(F.coalesce(newton, reach), reach + F.greatest("tilt", F.lit(0.0))))
            .when((newton > low) & (newton < high), newton)
            .otherwise((low + high) / 2)
        )
        off = F.abs(F.col("taken") - F.col("target")) / F.greatest(F.col("target"), F.lit(1.0))
        near = off <= precision
        moved = state.drop("off").join(sums, F.struct("source") == F.col("key"), "left")
        keep = F.col("taken").isNull() | near
        state = stored(
            moved.select(
                "source", "source_size", "target", "scale",
                F.when(keep, F.col("tilt")).otherwise(inside).alias("tilt"),
                F.when(keep, F.col("low")).otherwise(low).alias("low"),
                F.when(keep, F.col("high")).otherwise(high).alias("high"),
                F.when(keep, F.lit(0.0)).otherwise(off).alias("off"),
            )
        )
        # A bracket without room between its ends is as near as doubles come.
        if state.where("off > 0 and (low is null or high is null or high - low > 1e-12 * (abs(low) + abs(high)))").isEmpty():
            return state.select("source", "source_size", "target", "tilt", "scale")


def _whole_copies(rates: DataFrame, most: int, precision: float = 1e-3) -> DataFrame:
    """``rates`` of each (source, size) as a whole number of ``copies`` of all its documents together.

    First the running sum of copies over the sizes of a source is rounded. What a source then lacks or has too
    much is settled with the largest size that fits, again and again, until the source is within ``precision``
    of its target or no size fits.
    """
    upto = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    share = (F.col("rate") * F.col("docs")).cast(EXACT)
    rounded = (F.floor(F.sum("share").over(upto)) - F.floor(F.sum("share").over(upto) - F.col("share"))).cast("long")
    state = rates.withColumn("share", share).withColumn("copies", F.least(rounded, F.col("docs") * most))
    state = stored(state.select("source", "size", "docs", "target", "copies"))
    while True:
        lacks = state.groupBy(F.struct("source").alias("key")).agg(
            (F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("lacks"), F.first("target").alias("goal")
        )
        lacks = lacks.where(F.abs("lacks") > precision * F.col("goal"))
        more = F.col("lacks") > 0
        room = F.when(more, F.col("docs") * most - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("lacks")) & (room > 0)
        step = F.least(F.floor(F.abs("lacks") / F.col("size")), room) * F.when(more, 1).otherwise(-1)
        steps = state.join(lacks, F.struct("source") == F.col("key")).where(fits)
        steps = stored(steps.groupBy("key").agg(F.max(F.struct("size", step.alias("step"))).alias("best")))
        if steps.isEmpty():
            return state
        state = state.join(steps, (F.struct("source") == F.col("key")) & (F.col("size") == F.col("best.size")), "left")
        state = stored(state.withColumn("copies", F.col("copies") + F.coalesce("best.step", F.lit(0))).drop("key", "best"))


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _lot() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col("lots"))


def mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, source: str = "source") -> DataFrame:
    """For each row of ``docs``: doc_id, source, size, source_size, target, copies (0 to ``most``), lots and lot.

    A document's size is its number of words; null and empty texts have size 0 and are taken once. Null sources
    form one source. Repeated rows count as documents of their own. An empty table gives an empty result.

    Documents of one source and size are dealt into ``lots``. In each lot the first ones by doc_id may get one copy more
    than the others.
    """
    sized = stored(docs.select("doc_id", F.col(source).alias("source"), _size().alias("size")))
    sizes = stored(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")))
    wanted = targets(sizes, weights, most)
    solved = tilts(sizes, wanted, most)
    tilted = most * _slot(F.col("tilt"), F.col("size"), F.col("scale"), most)
    rate = F.when(F.col("size") == 0, 1.0).when(F.col("tilt").isNull(), float(most)).otherwise(tilted)
    rates = sizes.join(solved.withColumn("key", F.struct("source")).drop("source"), F.struct("source") == F.col("key"))
    group = F.struct("source", "size")
    rates = stored(_whole_copies(rates.withColumn("rate", rate), most).select(group.alias("group"), "docs", F.col("copies").alias("all")))
    # Every document of a group gets its even share, and the first ones by doc_id one copy more. Large groups are
    # numbered in lots.
    known = sized.join(rates, group == F.col("group"))
    lots = F.ceil(F.col("docs") / NUMBERED_TOGETHER)
    known = known.withColumn("lots", lots).withColumn("lot", _lot())
    nth = F.row_number().over(Window.partitionBy("source", "size", "lot").orderBy("doc_id"))
    extra = F.col("all") % F.col("docs")
    share = F.floor((F.col("lot") + 1) * extra / F.col("lots")) - F.floor(F.col("lot") * extra / F.col("lots"))
    copies = F.floor(F.col("all") / F.col("docs")) + (F.col("nth") <= share).cast("int")
    out = known.withColumn("nth", nth).withColumn("copies", copies.cast("int"))
    wanted = wanted.withColumn("key", F.struct("source")).drop("source")
    return out.join(wanted, F.struct("source") == F.col("key")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", "lots", "lot"
    )


def with_copies(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, source: str = "source") -> DataFrame:
    """``docs`` with the column ``copies`` of ``mix``. Each row needs a doc_id of its own.

    The last document of a lot that gets one copy more tells the copies of all others in the lot. So a table with one
    row per source and size is joined to the texts, and they are not shuffled.
    """
    mixed = mix(docs, weights, most, source)
    lots = mixed.groupBy("source", "size", "lots", "lot").agg(
        F.max(F.struct("copies", "doc_id")).alias("more"), F.min("copies").alias("fewest")
    )
    groups = lots.groupBy(F.struct("source", "size").alias("group"), "lots").agg(
        F.map_from_entries(F.collect_list(F.struct("lot", F.struct("more", "fewest")))).alias("known")
    )
    groups = stored(groups)
    if groups.count() <= SENT_GROUPS:
        groups = F.broadcast(groups)
    own = F.col("known")[_lot()]
    copies = F.when(F.col("doc_id") <= own["more"]["doc_id"], own["more"]["copies"]).otherwise(own["fewest"])
    joined = docs.join(groups, F.struct(F.col(source).alias("source"), _size().alias("size")) == F.col("group"))
    return joined.select(*[docs[c] for c in docs.columns if c != "copies"], copies.alias("copies"))
