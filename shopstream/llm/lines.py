"""Removal of blocks of lines that other documents hold too, wherever they stand.

A block is two or more lines in a row. It is found by its pairs of neighbouring lines, and each pair
is looked up by itself, so a copied block goes from its first line to its last, whatever stands around
it. Of equal pairs, the first in the document with the smallest id stays and the others go. A line
that is repeated by itself, between others, stays.

Blank lines belong to the line before them: they go with it and make no block of their own.

Everything runs in Spark SQL functions. Texts cross the network grouped by pair, with equal pairs
combined before, and where the decisions meet the documents. All else is hashes and numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored, unused

#: Line feeds before a line that is not blank.
_NEXT_LINE = r"\n(?=[\x20\t\x0B-\r]*+[^\x20\t-\r])"
#: A pair whose first line is blank, as only a document's first lines can be.
_BLANK_START = r"^[\x20\t\x0B-\r]*+\n"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, not at each of its uses."""
    return F.element_at(F.transform(F.array(value), body), 1)


def chunks_of(text: Column) -> Column:
    """ARRAY<STRING> of a text's lines, each with the blank lines after it.

    Joined by line feeds they give the text again. Blank lines at the start are a chunk of their own.
    """
    return F.split(text, _NEXT_LINE, -1)


def _pairs(text: Column) -> Column:
    """ARRAY<STRING> of each line of a text with the next one, without the blank lines after them."""
    lines = F.transform(chunks_of(text), lambda x: F.substring_index(x, "\n", 1))
    return _let(
        lines,
        lambda x: F.zip_with(
            F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1), lambda a, b: F.concat(a, F.lit("\n"), b)
        ),
    )


def drop_repeated_chunks(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents without blocks of lines that occur before, plus ``n_chunks_removed``.

    That column counts the lines that went, without blank ones. Lines are compared byte for byte:
    pairs are grouped by their text, and a hash that stands for two different texts removes nothing.
    Documents stay, even if nothing is left of their text. A null text stays null and a document of
    one line stays whole. Rows that share an id do not remove each other's lines, and rows without an
    id come after all others and never remove anything. A column ``n_chunks_removed`` of the input is
    replaced.
    """
    kept = docs.drop("n_chunks_removed") if text != "n_chunks_removed" else docs
    body = F.col(f"`{text}`")
    key = [F.col(f"`{doc_id}`").alias("_id"), F.xxhash64(body).alias("_text")]
    pairs = (
        kept.where(F.contains(body, F.lit("\n")))
        .select(*key, F.posexplode(_pairs(body)).alias("_no", "_pair"))
        .where(~F.col("_pair").rlike(_BLANK_START))
    )
    # written before it is joined, so Spark can split the rows of a frequent pair
    first = stored(
        pairs.groupBy("_pair")
        .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_count"))
        .groupBy(F.xxhash64("_pair").alias("_hash"))
        .agg(
            F.min("_first").alias("_first"),
            F.sum("_count").alias("_count"),
            F.count(F.lit(1)).alias("_texts"),
        )
        .where("_count > 1 and _texts = 1")
        .select("_hash", "_first")
    )
    places = pairs.select("_id", "_text", "_no", F.xxhash64("_pair").alias("_hash")).distinct()
    again = F.row_number().over(Window.partitionBy("_id", "_text", "_hash").orderBy("_no")) > 1
    later = F.col("_first").isNotNull() & (F.col("_id").isNull() | (F.col("_id") > F.col("_first")))
    both = F.flatten(F.collect_list(F.array("_no", F.col("_no") + 1)))
    flags = (
        places.join(first, "_hash")
        .select("_id", "_text", "_no", "_first", again.alias("_again"))
        .where(later | (F.col("_again") & F.col("_id").isNotNull()))
        .groupBy("_id", "_text")
        .agg(F.array_sort(F.array_distinct(both)).alias("_gone"))
    )
    of_id, of_text, gone = unused(kept, "_id", "_text", "_gone")
    joined = kept.join(
        flags.toDF(of_id, of_text, gone),
        F.col(f"`{doc_id}`").eqNullSafe(F.col(of_id)) & (F.xxhash64(body) == F.col(of_text)),
        "left",
    )
    left = F.when(F.col(gone).isNull(), body).otherwise(_without(chunks_of(body), F.col(gone)))
    names = [F.col(f"`{x}`") if x != text else left.alias(text) for x in kept.columns]
    removed = F.coalesce(F.size(gone), F.lit(0)).cast("long")
    return joined.select(*names, removed.alias("n_chunks_removed"))


def _without(chunks: Column, gone: Column) -> Column:
    """The chunks joined again, without those at the sorted positions ``gone``.

    The positions between neighbours in ``gone`` are taken as slices, so the work is linear.
    """

    def rest(x: Column) -> Column:
        edges = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(x)))
        slices = _let(
            edges,
            lambda e: F.transform(
                F.sequence(F.lit(1), F.size(e) - 1),
                lambda k: F.slice(x, F.get(e, k - 1) + 2, F.get(e, k) - F.get(e, k - 1) - 1),
            ),
        )
        return F.array_join(F.flatten(slices), "\n")

    return _let(chunks, rest)
