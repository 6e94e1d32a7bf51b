"""Phrases whose words stand together far more often than their parts would make likely.

Phrases are counted in stripes: each prefix keys a counter of the words that follow it. Tasks count
their own texts, and Spark merges the counters of equal prefixes elementwise. A merged stripe gives
the phrases that extend its prefix, and the most frequent of them says whether it subsumes the prefix.
Words are the stripe of the empty prefix; each further length is one more pass over the texts.

A phrase can be no more frequent than its parts, so longer phrases are counted only where both their
parts are frequent. Frequent parts are marked in a bitmap of fixed size that every task gets. Two parts
may share a bit; that costs a needless count and changes no result. Within a stripe, the next words are
dealt to different tasks, so that the stripe of a very frequent prefix is merged by many.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .words import mix

#: Most words of a phrase, its least count, and hundredths of its count at which a longer one subsumes it.
LONGEST, LEAST, SUBSUMED = 3, 10, 50
#: Phrases listed for each language.
TOP = 2000
#: Texts counted together hold about so many bytes (a longer text is taken alone).
STEP_BYTES = 5_000_000
#: Words of the corpus for each task that merges stripes, and bits that mark frequent phrases (16 MB).
MERGE_WORDS, BITS = 500_000, 2**27
#: Parts in which a language's phrases are ranked before its best are.
RANKED_APART = 128

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PAGE = 32_768  # bits in a page of Spark's bitmap functions


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words))


def _extended(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each."""
    return mix(hashes * _FACTOR + words)


class _Words:
    """The words of some texts in order, as numbers in a dictionary; ends of pieces count as a word."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        cut = pc.replace_substring_regex(pc.ascii_lower(texts), r"[.,;:!?\x0A-\x0D]+", " . ")
        end, between = pa.scalar(".", texts.type), pa.scalar(" ", texts.type)
        cut = pc.binary_join_element_wise(pc.replace_substring(cut, "\t", " "), end, between)
        lists = pc.split_pattern(cut, " ")
        flat, owners = lists.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(lists))
        full = pc.not_equal(flat, "")
        coded = flat.filter(full).dictionary_encode()
        self.names, self.codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        langs = langs.dictionary_encode()
        self.lang_names = langs.dictionary
        self.langs = langs.indices.to_numpy().astype(np.int64)[owners[full.to_numpy(zero_copy_only=False)]]
        self.is_word = self.codes != pc.index(self.names, ".").as_py()
        self.hashes = _hashes(self.names)

    def runs(self, size: int, frequent: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of the runs of ``size`` words whose parts are frequent; their prefixes' numbers and hashes."""
        fits, numbers = self.is_word, self.langs * len(self.names) + self.codes
        hashes = _extended(_hashes(self.lang_names)[self.langs], self.hashes[self.codes])
        for longer in range(2, size + 1):
            bits = (hashes % np.uint64(BITS)).astype(np.int64)
            fits = fits & (frequent[longer - 2][bits >> 3] >> (bits & 7) & 1).astype(bool)
            fits = fits[:-1] & fits[1:]
            if longer < size:
                last = self.codes[longer - 1 :]
                numbers = np.unique(numbers[:-1] * len(self.names) + last, return_inverse=True)[1]
                hashes = _extended(hashes[:-1], self.hashes[last])
        starts = np.flatnonzero(fits)
        return starts, numbers[starts], hashes[starts]


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    """The words of (lang, text) rows, for texts of a bounded size at a time."""
    for batch in batches:
        texts = batch.column(1).cast(pa.large_string())
        ends, first = np.cumsum(pc.binary_length(texts).to_numpy()), 0
        while first < len(batch):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + STEP_BYTES, side="right")))
            yield _Words(batch.column(0)[first:last], texts[first:last])
            first = last


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, n) of single words; a null phrase has the number of all words."""
    for words in _steps(batches):
        found, counts = np.unique(
            (words.langs * len(words.names) + words.codes)[words.is_word], return_counts=True
        )
        langs = found // max(len(words.names), 1)
        total = np.bincount(langs, counts, len(words.lang_names)).astype(np.int64)
        phrases = words.names.take(pa.array(found % max(len(words.names), 1))).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([words.lang_names.take(pa.array(langs)), words.lang_names]),
                pa.concat_arrays([phrases, pa.nulls(len(total), pa.string())]),
                pa.array(np.append(counts, total)),
            ],
            ["lang", "phrase", "n"],
        )


def _count_stripes(size: int, frequent: list[np.ndarray], parts: int):
    """Stripes of prefixes with ``size - 1`` words, packed into one row for each language and merging task.

    ``prefix`` and ``width`` name the stripes and how many of the next words belong to each. Words are
    joined by spaces and prefixes by line ends, which takes a third of the room of arrays of strings.
    """

    def lists(edges: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values))

    def joined(edges: np.ndarray, words: pa.Array, mark: str) -> pa.Array:
        return pc.binary_join(lists(edges, words), pa.scalar(mark, words.type)).cast(pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _steps(batches):
            starts, prefixes, hashes = words.runs(size, frequent)
            if not len(starts):
                continue
            key = prefixes * len(words.names) + words.codes[starts + size - 1]
            _, at, counts = np.unique(key, return_index=True, return_counts=True)
            starts, prefixes = starts[at], prefixes[at]
            after = words.codes[starts + size - 1]
            part = (_extended(hashes[at], words.hashes[after]) % np.uint64(parts)).astype(np.int64)
            langs = words.langs[starts]
            order = np.lexsort((prefixes, langs, part))
            starts, prefixes, after, counts, part, langs = (
                x[order] for x in (starts, prefixes, after, counts, part, langs)
            )
            row = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (langs[1:] != langs[:-1])))
            stripe = np.union1d(row, np.flatnonzero(prefixes[1:] != prefixes[:-1]) + 1)
            names = [words.names.take(pa.array(words.codes[starts[stripe] + k])) for k in range(size - 1)]
            stripes_of_row = np.append(np.searchsorted(stripe, row), len(stripe))
            words_of_row = np.append(row, len(starts))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(part[row]),
                    words.lang_names.take(pa.array(langs[row])),
                    joined(stripes_of_row, pc.binary_join_element_wise(*names, pa.scalar(" ", pa.large_string())), "\n"),
                    lists(stripes_of_row, np.diff(np.append(stripe, len(starts))).astype(np.int32)),
                    joined(words_of_row, words.names.take(pa.array(after)), " "),
                    lists(words_of_row, counts.astype(np.int32)),
                ],
                ["part", "lang", "prefix", "width", "next", "n"],
            )

    return count


def _merge_stripes(least: int):
    """Adds up the counters of equal prefixes word by word; keeps words that follow often enough."""

    def merge(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        widths, n = (pc.list_flatten(table.column(x)).combine_chunks() for x in ("width", "n"))
        prefixes, after = (
            pc.list_flatten(pc.split_pattern(table.column(x).cast(pa.large_string()), mark)).combine_chunks()
            for x, mark in (("prefix", "\n"), ("next", " "))
        )
        sizes = pc.list_value_length(table.column("n")).to_numpy()
        langs = table.column("lang").take(pa.array(np.repeat(np.arange(len(table)), sizes)))
        prefixes = prefixes.take(pa.array(np.repeat(np.arange(len(prefixes)), widths.to_numpy())))
        flat = pa.table({"lang": langs, "prefix": prefixes, "next": after, "n": n})
        merged = flat.group_by(["lang", "prefix", "next"], use_threads=False).aggregate([("n", "sum")])
        merged = merged.filter(pc.greater_equal(merged.column("n_sum"), least))
        phrases = pc.binary_join_element_wise(merged["prefix"], merged["next"], pa.scalar(" ", pa.large_string()))
        return pa.table({"lang": merged["lang"], "phrase": phrases.cast(pa.string()), "n": merged["n_sum"]})

    return merge


def _bitmap(phrases: DataFrame, size: int) -> np.ndarray:
    """Bytes with a bit set for each phrase (lang, phrase) of ``size`` words, at its hash."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _hashes(pc.split_pattern(batch.column(1), " ").flatten()).reshape(-1, size)
            hashes = reduce(_extended, words.T, _hashes(batch.column(0)))
            # Spark's bitmap functions count from 1
            slot = (hashes % np.uint64(BITS)).astype(np.int64) + 1
            yield pa.RecordBatch.from_arrays([pa.array(slot)], ["slot"])

    pages = (
        phrases.select("lang", "phrase")
        .mapInArrow(slots, "slot long")
        .groupBy(F.bitmap_bucket_number("slot").alias("page"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    )
    found = np.zeros((BITS // _PAGE, _PAGE // 8), np.uint8)
    for row in pages.collect():  # BITS at most
        found[row.page - 1] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def _parts(phrase: str, first: int, last: int) -> tuple[Column, Column]:
    """The first words of a phrase and its last words, that many each."""
    return F.substring_index(phrase, " ", first), F.substring_index(phrase, " ", -last)


def phrase_counts(
    docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST
) -> DataFrame:
    """(lang, phrase, size, n): phrases of up to ``longest`` words that occur ``least`` times or more.

    ``size`` counts the words. Size 0, with a null phrase, has the number of all words of the language.
    """
    rows = docs.select(
        F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"),
    )
    counted = rows.mapInArrow(_count_words, "lang string, phrase string, n long")
    counted = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    size = F.when(F.col("phrase").isNull(), 0).otherwise(1)
    levels = [stored(counted.where((F.col("n") >= least) | F.col("phrase").isNull()).withColumn("size", size))]
    total = levels[0].where("size = 0").agg(F.sum("n")).first()[0] or 0
    parts = total // MERGE_WORDS + 1
    frequent, fields = [], "prefix string, width array<int>, next string, n array<int>"
    for size in range(2, longest + 1):
        frequent.append(_bitmap(levels[-1].where("phrase is not null"), size - 1))
        stripes = rows.mapInArrow(_count_stripes(size, list(frequent), parts), f"part long, lang string, {fields}")
        merged = stripes.groupBy("part").applyInArrow(_merge_stripes(least), "lang string, phrase string, n long")
        levels.append(stored(merged.withColumn("size", F.lit(size))))
    return reduce(DataFrame.unionByName, levels).select("lang", "phrase", "size", "n")


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    longest: int = LONGEST,
    least: int = LEAST,
    subsumed: int = SUBSUMED,
    top: int = TOP,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the ``top`` phrases of each language.

    A phrase has 2 to ``longest`` words within a piece of text between punctuation marks or line ends,
    and occurs ``a`` times, ``least`` at least. Cut in two, its parts occur l and r times; the score is
    a * a / (l * r) in millionths, at the cut where it is lowest. n counts the language's words. A phrase
    is left out if a longer one that holds it has ``subsumed`` hundredths of its count or more. Ties go to
    the more frequent phrase, then to the first in byte order. A null language counts as ``und``. Null and
    empty texts have no words, and repeated rows count each time. No frequent phrase gives no rows.
    """
    counts = stored(phrase_counts(docs, text, lang, longest, least))
    phrases = {k: counts.where(F.col("size") == k).withColumnRenamed("n", "a") for k in range(2, longest + 1)}
    known, cuts, inner = counts.where("size > 0"), [], []
    for size, own in phrases.items():
        ways = [(k, *_parts("phrase", k, size - k)) for k in range(1, size)]
        places = F.array(*(F.struct(F.lit(k).alias("k"), x.alias("head"), y.alias("tail")) for k, x, y in ways))
        cuts.append(own.select("lang", "phrase", "a", F.inline(places)))
        shorter = F.explode(F.array(*_parts("phrase", size - 1, size - 1)))
        inner.append(own.select("lang", shorter.alias("phrase"), "a"))
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    score = F.expr("1000000 * cast(a as decimal(19)) * cast(a as decimal(19)) div (cast(l as decimal(19)) * r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = reduce(DataFrame.unionByName, cuts).join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
    scored = scored.groupBy("lang", "phrase", "a").agg(lowest)
    # a phrase inside a much longer one is also inside one that is a word longer, as frequent or more
    longer = reduce(DataFrame.unionByName, inner).groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("most") < subsumed * F.col("a"), F.lit(True))
    )
    best = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    apart = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART))).orderBy(*best)
    listed = kept.select("lang", "phrase", "a", "cut.*").withColumn("place", F.row_number().over(apart))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).alias("rank")
    ranked = listed.where(F.col("place") <= top).select("*", rank).where(F.col("rank") <= top)
    total = counts.where("size = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
