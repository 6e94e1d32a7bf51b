"""Mixing of sources to target weights by Pareto order sampling.

Every source gets a target number of words. A source whose target is a multiple of its size first
gives that many whole copies of all its documents. The rest of its target is a fraction of the
source, and is drawn as a sample of fixed size, here in words. Longer documents have better odds of
inclusion, since they are the ones with long contexts. Documents are ranked by random odds divided by
inclusion odds, and are taken in this order up to the size. A few more documents, those that come
nearest to the words still missing, close the gap.

The order is never sorted as a whole. Words are summed in slices of the ranking, then in slices of the
slice in which a source's sample ends, and only the last of these is ordered by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored, unused

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A source's words are repeated this often at most.
MOST_COPIES = 3
#: A document's inclusion probability grows with this power of its length; 0 gives equal odds.
LENGTH_POWER = 0.5
#: Bits of the slice numbers: 4096 slices of the ranking, each with 4096 slices of its own.
SLICE_BITS = 12
#: Up to so many sources, their shares are sent to all tasks; beyond, Spark joins by shuffling.
SMALL_SOURCES = 100_000

_WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """BIGINT count of runs without ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES
) -> DataFrame:
    """Adds each source's ``target`` to rows of (source, source_size), one per source.

    The targets share the sum of all sizes by weight. A target stops at ``most_copies`` times the
    source's size, and what is left over is shared by weight among the others.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * most_copies
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()

    def sums(name: str, window) -> Column:
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    ranked = sizes.select("source", "source_size", weight.alias("weight"), cap.alias("cap"))
    level = (sums("source_size", everything) - sums("cap", before)) / (
        sums("weight", everything) - sums("weight", before)
    )
    capped = ranked.withColumn("full", level * F.col("weight") >= F.col("cap"))
    full = F.when(F.col("full"), F.col("cap")).otherwise(0)
    full_weight = F.when(F.col("full"), F.col("weight")).otherwise(0)
    words = F.sum("source_size").over(everything) - F.sum(full).over(everything)
    left = F.sum("weight").over(everything) - F.sum(full_weight).over(everything)
    shared = F.try_divide(words * F.col("weight"), left)
    target = F.when(F.col("full"), F.col("cap")).otherwise(shared).cast("double")
    return capped.select("source", "source_size", target.alias("target"))


def _preference(size: Column, length_power: float) -> Column:
    """How much likelier than a text of one word a text is drawn; equal for lengths of as many bits."""
    return F.pow(F.lit(2.0), (F.length(F.bin(size)) - 1) * F.lit(length_power))


def inclusion_levels(lengths: DataFrame, shares: DataFrame) -> DataFrame:
    """(source, level): a document is drawn with probability level * preference, but at most 1.

    ``lengths`` holds (source, preference, words), and ``shares`` the words to draw, ``rest``, per source.
    With these levels, the expected words of each source's sample are its ``rest``.
    """
    wanted = shares.select(F.col("source").alias("_source"), "rest")
    rows = lengths.join(wanted, F.col("source").eqNullSafe(F.col("_source")))
    downward = Window.partitionBy("source").orderBy(F.desc("preference"))
    weighted = F.col("preference") * F.col("words")
    longer = F.coalesce(F.sum("words").over(downward.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum(weighted).over(downward.rowsBetween(0, Window.unboundedFollowing))
    # if all longer documents are certain, the level of the others; the highest such level holds for all
    level = F.try_divide(F.col("rest") - longer, others)
    return rows.select("source", level.alias("level")).groupBy("source").agg(F.max("level").alias("level"))


def _place(draw: Column, inclusion: Column) -> Column:
    """Random odds divided by inclusion odds, as a number from 0 to 1; small values come first."""
    drawn, left_out = draw * (1 - inclusion), (1 - draw) * inclusion
    return F.try_divide(drawn, drawn + left_out)


def _draw(doc_id: Column, text: Column, seed: int) -> Column:
    """A number in (0, 1) that depends on the row's id, text and the seed only."""
    bits = F.shiftrightunsigned(F.xxhash64(doc_id, text, F.lit(seed)), 12)
    return (bits.cast("double") + 0.5) / F.lit(float(2**52))


def plan_mix(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    seed: int = 0,
    weights: tuple[int, ...] = WEIGHTS,
    most_copies: int = MOST_COPIES,
    length_power: float = LENGTH_POWER,
) -> DataFrame:
    """One row per document: (doc_id, source, draw, size, source_size, target, copies).

    ``copies`` says how often the mix takes the document whole, from 0 to ``most_copies``. The same
    input and seed give the same copies. Rows equal in id and text are taken alike. A null text has
    no words; null is a source of its own. An empty table gives an empty plan.
    """
    drawn = _draw(F.col(f"`{doc_id}`"), F.col(f"`{text}`"), seed)
    rows = stored(
        docs.select(
            F.col(f"`{doc_id}`").alias("doc_id"),
            F.col(f"`{source}`").alias("source"),
            drawn.alias("draw"),
            n_words(F.col(f"`{text}`")).alias("size"),
        )
    )
    preference = _preference(F.col("size"), length_power)
    lengths = stored(rows.groupBy("source", preference.alias("preference")).agg(F.sum("size").alias("words")))
    sizes = lengths.groupBy("source").agg(F.sum("words").alias("source_size"))
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    whole = F.floor(ratio)
    shares = stored(
        source_targets(sizes, weights, most_copies)
        .withColumn("whole", whole)
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    few = shares.count() <= SMALL_SOURCES

    def with_source(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("source", "_source")
        return left.join(
            F.broadcast(right) if few else right, left["source"].eqNullSafe(F.col("_source")), "left"
        ).drop("_source")

    levels = stored(with_source(shares, inclusion_levels(lengths, shares)))
    inclusion = F.when(F.col("rest") > 0, F.least(F.lit(1.0), F.col("level") * preference))
    place = _place(F.col("draw"), F.col("inclusion"))
    certain = F.col("inclusion") >= 1
    fine = F.when(certain, -1).otherwise(F.floor(place * 2 ** (2 * SLICE_BITS)))
    ranked = (
        with_source(rows, levels)
        .withColumn("inclusion", F.coalesce(inclusion, F.lit(0.0)))
        .withColumn("place", place)
        .withColumn("fine", fine)
    )

    def last_slice(among: DataFrame, slice: Column, before: Column) -> DataFrame:
        """(source, last, before): the slice in which the sample ends, and the words taken before it."""
        words = among.groupBy("source", slice.alias("slice")).agg(
            F.sum("size").alias("words"), F.first("rest").alias("rest"), F.first(before).alias("start")
        )
        upto = F.col("start") + F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
        ends = words.withColumn("upto", upto).where(F.col("upto") > F.col("rest") + 0.001)
        first = F.min(F.struct("slice", (F.col("upto") - F.col("words")).alias("before"))).alias("first")
        return stored(ends.groupBy("source").agg(first).select("source", "first.slice", "first.before")).toDF(
            "source", "last", "before"
        )

    drawn = ranked.where(F.col("inclusion") > 0)
    coarse = F.shiftright("fine", SLICE_BITS)
    ends = last_slice(drawn, coarse, F.lit(0))
    ends = last_slice(with_source(drawn, ends).where(coarse == F.col("last")), F.col("fine"), F.col("before"))
    within = with_source(drawn, ends).where(F.col("fine") == F.col("last"))
    taken = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    ends = (
        within.withColumn("taken", taken)
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("taken") <= F.col("rest"), F.struct("place", "taken"))).alias("end"),
            F.first("last").alias("last"),
            F.first("before").alias("before"),
        )
        .select(
            "source",
            "last",
            F.col("end.place").alias("end_place"),
            F.coalesce("end.taken", "before").alias("words"),
        )
    )
    in_last = (F.col("fine") == F.col("last")) & (F.col("place") <= F.col("end_place"))
    sampled = (F.col("inclusion") > 0) & (
        F.col("last").isNull() | (F.col("fine") < F.col("last")) | F.coalesce(in_last, F.lit(False))
    )
    marked = with_source(ranked, ends).select(
        *rows.columns, "source_size", "target", "whole", "inclusion",
        (F.col("rest") - F.col("words")).alias("gap"),
        F.coalesce(sampled, F.lit(False)).alias("more"),
    )
    for over in (False, False, True):  # the last document may go over the gap
        miss = F.abs(F.col("size") - F.col("gap"))
        fits = (miss < F.col("gap")) if over else F.col("size").between(1, F.col("gap"))
        closing = (
            marked.where(~F.col("more") & (F.col("inclusion") > 0) & fits)
            .groupBy("source")
            .agg(F.min(F.struct(miss.alias("miss"), "draw", "size")).alias("best"))
            .select("source", F.col("best.draw").alias("closing"), F.col("best.size").alias("_size"))
        )
        marked = with_source(marked, stored(closing)).select(
            *(x for x in marked.columns if x not in ("gap", "more")),
            (F.col("gap") - F.coalesce("_size", F.lit(0))).alias("gap"),
            (F.col("more") | F.coalesce(F.col("draw") == F.col("closing"), F.lit(False))).alias("more"),
        )
    copies = F.col("whole") + F.when(F.col("more"), 1).otherwise(0)
    return marked.select(
        "doc_id", "source", "draw", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def mix(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
        seed: int = 0, **options) -> DataFrame:
    """The documents of the mix, each as many times as it is taken, with the columns of ``docs``."""
    plan = plan_mix(docs, text, source, doc_id, seed, **options).where("copies > 0")
    of_id, draw, times = unused(docs, "_id", "_draw", "_copies")
    copies = plan.groupBy("doc_id", "draw").agg(F.max("copies")).toDF(of_id, draw, times)
    ids, texts = F.col(f"`{doc_id}`"), F.col(f"`{text}`")
    names = [F.col(f"`{x}`") for x in docs.columns]
    return (
        docs.join(copies, ids.eqNullSafe(F.col(of_id)) & (_draw(ids, texts, seed) == F.col(draw)))
        .select(*names, F.explode(F.sequence(F.lit(1), F.col(times))).alias(times))
        .select(*names)
    )
