"""Removal of long word sequences that an earlier document holds too, found by recompression.

Rounds of recompression rename a text's words to ever longer symbols: runs of one symbol become a
symbol, then pairs of a left and a right symbol do. Names and sides come from a fixed hash, so all
tasks name alike without talking to each other, and equal sequences get the same symbols inside,
whatever stands around them. For each symbol, the words that decide it are tracked.

Every window of words is filed under one symbol that its own words decide, the highest it holds. So
equal windows are filed alike, and a window can only repeat where its symbol does. Neighbouring
windows under one symbol form a stretch. Stretches whose symbol occurs in one document only are
done with. Stretches that are equal as a whole are settled together by the first document that
holds them. What is left, one stretch of each kind, is compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .words import Texts, mix, runs_of, texts_of

#: Words of the sequences that count as repeated.
WINDOW = 50
#: A symbol counts if at most so many words decide it.
CONTEXT = 12
ROUNDS = 2

_FAR = 1 << 40
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _next_round(name, low, high, text, salt: int):
    """Symbols after one more round; words ``low`` to ``high`` decide each."""
    # runs: a symbol is known to end where the next one differs
    head = np.append(True, (name[1:] != name[:-1]) | (text[1:] != text[:-1]))
    at = np.flatnonzero(head)
    length = np.diff(np.append(at, len(name))).astype(np.uint64)
    run = np.where(length > 1, mix(name[at] + length * _ODD), name[at])
    where = text[at]
    same = where[1:] == where[:-1]
    run_low = np.append(-_FAR, np.where(same, low[at[1:] - 1], -_FAR))
    run_high = np.append(np.where(same, high[at[1:]], _FAR), _FAR)
    # pairs of a left and a right symbol
    right = (mix(run + np.uint64(salt)) & np.uint64(1)).astype(bool)
    pair = np.append(~right[:-1] & right[1:] & same, False)
    after = np.append(run[1:], run[:1])
    name = np.where(pair, mix(run * _ODD + after), run)
    before_low = np.append(-_FAR, np.where(same, run_low[:-1], -_FAR))
    after_high = np.append(np.where(same, run_high[1:], _FAR), _FAR)
    low = np.where(right, np.minimum(before_low, run_low), run_low)
    high = np.where(right, run_high, np.maximum(after_high, run_high))
    stays = ~np.append(False, pair[:-1])
    return name[stays], low[stays], high[stays], where[stays]


def _anchor_ranks(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the rank of the best symbol decided from there on; small is good."""
    best = (mix(words) >> np.uint64(4)) | np.uint64(ROUNDS << 60)
    place = np.arange(len(words))
    symbols = (words, place, place + 1, text)
    for level in range(1, ROUNDS + 1):
        symbols = _next_round(*symbols, salt=level)
        name, low, high, _ = symbols
        use = np.flatnonzero(high - low <= CONTEXT)
        if len(use):
            ranks = (mix(name[use]) >> np.uint64(4)) | np.uint64((ROUNDS - level) << 60)
            low = low[use]
            heads = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
            best[low[heads]] = np.minimum(
                best[low[heads]], np.minimum.reduceat(ranks, heads)
            )
    return best


def _first_least(ranks: np.ndarray, width: int) -> np.ndarray:
    """Position of the first least rank among ``ranks[i:i + width]``, for each i."""
    found, span = np.arange(len(ranks)), 1
    while span < width:
        step = min(span, width - span)
        left, right = found[:-step], found[step:]
        found = np.where(ranks[right] < ranks[left], right, left)
        span += step
    return found


def _stretches(part: Texts, window: int) -> dict[str, np.ndarray]:
    """The stretches of windows of some texts."""
    words = part.word_hashes()
    text = np.repeat(np.arange(len(part)), np.diff(part.word_edges))
    count = len(words) - window + 1
    if count <= 0:
        return {}
    starts = np.flatnonzero(text[:count] == text[window - 1 :])
    if not len(starts):
        return {}
    anchor = _first_least(_anchor_ranks(words, text), window - CONTEXT + 1)[starts]
    head = np.append(True, (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1))
    heads = np.flatnonzero(head)
    first, last = starts[heads], starts[np.append(heads[1:], len(starts)) - 1]
    spans = (last - first).astype(np.uint64)
    one, two = runs_of(words, window, 1), runs_of(words, window, 2)
    return {
        "text": text[first],
        "symbol": runs_of(words, CONTEXT)[anchor[heads]],
        "all_1": mix(one[first] * _ODD + one[last] + spans),
        "all_2": mix(two[first] * _ODD + two[last] + spans),
        "start": first - part.word_edges[text[first]],
        "more": last - first,
    }


_STRETCH = "_id long, _text long, symbol long, all_1 long, all_2 long, start int, more int"


def _find_stretches(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (batch.column(x).to_numpy(zero_copy_only=False) for x in (0, 1))
            for part in texts_of(batch.column(2)):
                got = _stretches(part, window)
                if got:
                    row = got["text"] + part.first
                    longs = [got[x].view(np.int64) for x in ("symbol", "all_1", "all_2")]
                    ints = [got[x].astype(np.int32) for x in ("start", "more")]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (ids[row], texts[row], *longs, *ints)],
                        ["_id", "_text", "symbol", "all_1", "all_2", "start", "more"],
                    )

    return find


def _lists(column: pa.Array) -> list[np.ndarray]:
    """The integer lists of a column; null gives an empty one."""
    edges, values = column.offsets.to_numpy(), column.values.to_numpy()
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    return [values[a:b] if v else values[:0] for a, b, v in zip(edges[:-1], edges[1:], valid, strict=True)]


def _windows_at(window: int):
    """Fingerprints of the windows in given stretches of each text."""

    @F.arrow_udf("array<struct<w1:long,w2:long,start:int>>")
    def windows(texts: pa.Array, starts: pa.Array, more: pa.Array) -> pa.Array:
        starts, more = _lists(starts), _lists(more)
        sizes, found = [], []
        for part in texts_of(texts):
            words = part.word_hashes()
            one, two = runs_of(words, window, 1), runs_of(words, window, 2)
            for k in range(len(part)):
                first, extra = starts[part.first + k], more[part.first + k]
                at = np.concatenate([np.arange(a, a + b + 1) for a, b in zip(first, extra, strict=True)] or [first])
                row = at + part.word_edges[k]
                sizes.append(len(at))
                found.append((one[row].view(np.int64), two[row].view(np.int64), at.astype(np.int32)))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)]
        edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        values = pa.StructArray.from_arrays([pa.array(x) for x in columns], ["w1", "w2", "start"])
        return pa.ListArray.from_arrays(pa.array(edges), values)

    return windows


def _rest_of():
    """Words of each text, those in given ranges, and the others joined by single spaces."""

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def rest(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        starts, lengths = _lists(starts), _lists(lengths)
        totals, removed, kept = [], [], []
        for k, text in enumerate(texts):
            words = (text.as_py() or "").encode().split()
            marks = np.zeros(len(words) + 1, np.int64)
            np.add.at(marks, starts[k], 1)
            np.add.at(marks, starts[k] + lengths[k], -1)
            gone = np.cumsum(marks)[:-1] > 0
            if gone.any():
                words = [words[i] for i in np.flatnonzero(~gone)]
            totals.append(len(gone))
            removed.append(int(gone.sum()))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays(
            [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["n_words", "n_removed", "kept"],
        )

    return rest


def repeated_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges (_id, _text, start, length) covered by windows of earlier documents.

    ``docs`` has the columns _id, _text (a hash of the text) and text.
    """
    known = docs.where("_id is not null")
    stretches = stored(known.select("_id", "_text", "text").mapInArrow(_find_stretches(window), _STRETCH))
    # counts are written before they are joined, so Spark can split the rows of a frequent symbol
    shared = stored(
        stretches.groupBy("symbol")
        .agg(
            F.min("_id").alias("_least"), F.max("_id").alias("_most"),
            F.min("all_1").alias("_one"), F.max("all_1").alias("_other"),
        )
        .where("_least < _most")
        .select("symbol", (F.col("_one") != F.col("_other")).alias("mixed"))
    )
    again = stored(stretches.join(shared, "symbol"))
    first = stored(again.groupBy("all_1", "all_2").agg(F.min("_id").alias("first")))
    settled = stored(again.join(first, ["all_1", "all_2"]))
    whole = settled.where("first < _id").select(
        "_id", "_text", "start", (F.col("more") + window).alias("length")
    )
    open_ends = (
        settled.where("first = _id and mixed")
        .groupBy("_id", "_text")
        .agg(F.collect_list(F.struct("start", "more")).alias("s"))
    )
    windows = stored(
        known.join(open_ends, ["_id", "_text"])
        .dropDuplicates(["_id", "_text"])
        .select("_id", "_text", F.explode(_windows_at(window)("text", F.col("s.start"), F.col("s.more"))).alias("w"))
        .select("_id", "_text", "w.*")
    )
    earliest = windows.groupBy("w1", "w2").agg(F.min("_id").alias("first"), F.max("_id").alias("last"))
    single = windows.join(stored(earliest.where("first < last")), ["w1", "w2"]).where("first < _id")
    return whole.unionByName(single.select("_id", "_text", "start", F.lit(window).alias("length")))


def drop_repeated_words(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = WINDOW
) -> DataFrame:
    """Per document its id, ``n_words``, ``n_removed`` and ``kept``, the words left of its text.

    A word goes if any window of ``window`` words around it also starts in a document with a smaller
    id. Windows are judged on the input, not on what is left. Kept words are joined by one space.
    Null texts count as empty. Rows without an id neither lose words nor take any from others, and
    rows with the same id do not either. Other columns of the input are left out.
    """
    own = docs.select(
        F.col(f"`{doc_id}`").alias("_id"),
        F.xxhash64(F.col(f"`{text}`")).alias("_text"),
        F.col(f"`{text}`").alias("text"),
    )
    ranges = (
        repeated_ranges(own, window)
        .groupBy("_id", "_text")
        .agg(F.collect_list(F.struct("start", "length")).alias("r"))
    )
    joined = own.join(ranges, ["_id", "_text"], "left")
    rest = _rest_of()("text", F.col("r.start"), F.col("r.length"))
    return joined.select(F.col("_id").alias(doc_id), rest.alias("rest")).select(f"`{doc_id}`", "rest.*")
