"""Importance resampling: documents that read like a target text collection are drawn more often.

Words and short runs of words are features, filed in hashed buckets. A bucket's gain is the log of how
much likelier it is in the target texts than in the documents. A document's weight is the sum of its
gains. Weights plus random numbers of a Gumbel distribution, highest first, give a weighted sample
without replacement.

Features are found for many texts at once: the texts are joined with a separator, one regular
expression pass finds all words, and the texts' offsets show which runs of words lie in one text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Buckets, most words in a feature, fewest words of a document that can be drawn, and hundredths drawn.
BUCKETS, LONGEST, LEAST_WORDS, SHARE = 10_000, 1, 20, 10
#: Slices of the ranking, each ordered by itself. Scores are whole numbers with a random part, so that
#: no score holds more than 0.04% of the documents and the slices stay even.
SLICES = 1000
#: Bytes of text joined at once (a longer text is taken alone), and words held at once.
STEP_BYTES, STEP_WORDS = 2_000_000, 200_000

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _joined(texts: pa.Array) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Some texts at a time: the first one's number, their bytes with separators, and their offsets."""
    first, held, size = 0, [], 0
    for text in pc.ascii_lower(pc.fill_null(texts, "")):
        text = text.as_buffer().to_pybytes()
        if held and size + len(text) > STEP_BYTES:
            yield first, b"\0".join(held), np.cumsum([0, *(len(x) + 1 for x in held)])
            first, held, size = first + len(held), [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, b"\0".join(held), np.cumsum([0, *(len(x) + 1 for x in held)])


def features(texts: pa.Array, longest: int = LONGEST) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(words in a feature, text number, CRC-32 of the feature) of all features, some at a time.

    A feature is a run of 1 to ``longest`` words of one text, joined by one space.
    """
    for first, data, offsets in _joined(texts):
        matches, words, owners = _WORD.finditer(data), [], np.zeros(0, np.int64)
        while found := list(islice(matches, STEP_WORDS)):
            starts = np.fromiter((m.start() for m in found), np.int64, len(found))
            # runs that begin in the last words of the step before end in this one
            known = len(words)
            words += [m[0] for m in found]
            owners = np.append(owners, np.searchsorted(offsets, starts, side="right") - 1)
            hashes = [crc32(w) for w in words]
            for size in range(1, longest + 1):
                if size > 1:
                    hashes = list(map(crc32, (b" " + w for w in words[size - 1 :]), hashes))
                new = slice(max(known - size + 1, 0), None)
                left, right = owners[: len(hashes)][new], owners[size - 1 :][new]
                inside = left == right
                yield size, first + left[inside], np.array(hashes[new], np.int64)[inside]
            keep = longest - 1
            words, owners = words[len(words) - keep :], owners[len(owners) - keep :]


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, hashes in features(batch.column(0), longest):
                total += np.bincount(hashes % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = texts.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket
        counts[row.bucket] = row.n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of each bucket's share in the target over its share in the source."""
    all_source, all_target = float(source.sum()) + len(source), float(target.sum()) + len(target)
    pairs = zip(source.tolist(), target.tolist(), strict=True)
    found = [math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target))) for s, t in pairs]
    return np.array(found, np.int64)


def weigh(
    docs: DataFrame, gain: np.ndarray, text: str = "text", doc_id: str = "doc_id", longest: int = LONGEST
) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document, given the gain of each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, count, weight = np.zeros((3, len(batch)), np.int64)
            for size, owners, hashes in features(batch.column(1), longest):
                if len(owners):
                    edges = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
                    own, n = owners[edges], np.diff(np.append(edges, len(owners)))
                    weight[own] += np.add.reduceat(gain[hashes % len(gain)], edges)
                    count[own] += n
                    words[own] += n if size == 1 else 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (words, count, weight))],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    columns = F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`").cast("string")
    return docs.select(*columns).mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    buckets: int = BUCKETS,
    longest: int = LONGEST,
    least_words: int = LEAST_WORDS,
    share: int = SHARE,
    seed: int = 2024,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; drawn documents have a rank.

    Of the documents with ``least_words`` words or more, ``share`` hundredths are drawn, those with
    the highest scores, ties to the smaller id. The same ids, texts and seed give the same draw.
    ``target`` holds the texts to be like, in a column of the same name. A null or empty text has no
    features and weighs 0. Rows without an id get no score, and are neither drawn nor counted. Rows
    that repeat an id are documents of their own, with consecutive ranks if their texts are equal.
    Without target texts, every document is drawn by its length and chance alone.
    """
    gain = gains(*(bucket_counts(x, text, buckets, longest) for x in (docs, target)))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(weigh(docs, gain, text, doc_id, longest).withColumn("score", score))

    able = F.coalesce((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull(), F.lit(False))
    cuts = [k / SLICES for k in range(1, SLICES)]
    n, bounds = scored.where(able).agg(F.count(F.lit(1)), F.percentile_approx("score", cuts, 20 * SLICES)).first()
    bounds = np.unique(np.array(bounds or [], np.int64))

    @F.pandas_udf("int")
    def slice_of(scores: pd.Series) -> pd.Series:
        """Number of the slice, from the highest scores down; equal scores share one."""
        return pd.Series(len(bounds) - np.searchsorted(bounds, scores))

    sliced = scored.where(able).withColumn("slice", slice_of("score"))
    sizes = sliced.groupBy("slice").agg(F.count(F.lit(1)).alias("n"))  # SLICES rows at most
    before = F.sum("n").over(Window.orderBy("slice")) - F.col("n")
    order = Window.partitionBy("slice").orderBy(F.col("score").desc(), "doc_id")
    place = F.col("before") + F.row_number().over(order)
    result = ["doc_id", "n_features", "weight", "score"]
    return (
        sliced.join(F.broadcast(sizes.select("slice", before.alias("before"))), "slice")
        .select(*result, F.when(place <= share * n // 100, place).cast("long").alias("rank"))
        .unionByName(scored.where(~able).select(*result, F.lit(None).cast("long").alias("rank")))
    )
