"""Near-duplicate documents by Jaccard similarity of word shingles, joined with signature trees.

A document is the set of its distinct shingles. Equal sets are one class from the start. Classes
that may be similar are brought together by min-hash bands: two sets at the least similarity share
no band with a probability below 1e-7, and dissimilar ones rarely share one. Classes connected by
bands form a group. Each group is joined by a signature tree: its nodes hold the combined token
bitmaps and the size range of the sets below, and pairs of nodes are followed down only while the
largest possible overlap can reach the similarity. Pairs that are left are compared set by set,
unless they are already connected.

In a very large group, each set is first compared with one leader, the set that it shares most bands with.
That connects most near copies in one pass. What is connected then forms clusters. Large clusters and
the rest are cut into blocks, and pairs of blocks are joined one by one, so a task holds a bounded number
of shingles. Blocks of the same cluster need no join, so the work for a group of copies grows with its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import stored, unused, with_ids_of
from .words import mix, runs_of, texts_of

#: Defaults of near-duplicate removal: words in a shingle, and least similarity in hundredths.
SHINGLE, SHARE = 5, 80
#: Min-hash bands, hashes at most in each, and how probable it may be that similar sets share none.
BANDS, BAND_ROWS, MISSED = 60, 6, 1e-7
#: Shingles that one block of a group holds, about.
BLOCK_SHINGLES = 2_000_000
#: Sets below a leaf of the tree, and bits of a node's bitmap.
LEAF, BITS = 16, 2048

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.RandomState(7).randint(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * 2 + 1


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A-Z counts as a-z."""
    for part in texts_of(texts, lower=True):
        words = part.word_hashes()
        by_length = {size: runs_of(words, size)}
        for first, last in zip(part.word_edges[:-1], part.word_edges[1:], strict=True):
            length = min(last - first, size)
            if length and length not in by_length:
                by_length[length] = runs_of(words, length)
            yield np.unique(by_length[length][first : last - length + 1]) if length else words[:0]


def band_rows(share: int) -> int:
    """Hashes in a band, as many as sets of this similarity allow; less similar sets need fewer."""
    for rows in range(BAND_ROWS, 0, -1):
        if (1 - (share / 100) ** rows) ** BANDS < MISSED:
            return rows
    raise ValueError(f"sets that share {share}% are too different for {BANDS} bands")


def _bands(sets: list[np.ndarray], rows: int) -> np.ndarray:
    """Band hashes of non-empty sets, one row each; a band has ``rows`` hashes."""
    edges = np.cumsum([0, *map(len, sets[:-1])])
    tokens = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    least = np.empty((BANDS * rows, len(sets)), np.uint32)
    for k, factor in enumerate(_FACTORS[: BANDS * rows]):
        least[k] = np.minimum.reduceat((tokens ^ (factor >> np.uint32(7))) * factor, edges)
    found = np.zeros((len(sets), BANDS), np.uint64)
    for row in range(rows):
        found = mix(found * _ODD + least[row::rows].T)
    return mix(found + np.arange(BANDS, dtype=np.uint64))


def _signatures(size: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
            full = [s for s in sets if len(s)]
            counts = np.array([len(s) for s in sets])
            bands = _bands(full, rows).view(np.int64).ravel() if full else np.zeros(0, np.int64)
            edges = np.append(0, np.cumsum((counts > 0) * BANDS)).astype(np.int32)
            marks = [[mix(s ^ k).sum(dtype=np.uint64) for s in sets] for k in (np.uint64(0), _ODD)]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(counts, pa.int64()),
                    *(pa.array(np.array(m, np.uint64).view(np.int64)) for m in marks),
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(bands)),
                ],
                ["_id", "n_shingles", "set_1", "set_2", "bands"],
            )

        for batch in batches:
            ids, sets, held = batch.column(0).to_pylist(), [], 0
            done = 0
            for s in shingle_sets(batch.column(1), size):
                sets.append(s)
                held += len(s)
                if held > 200_000:
                    yield packed(ids[done : done + len(sets)], sets)
                    done, sets, held = done + len(sets), [], 0
            if sets:
                yield packed(ids[done:], sets)

    return sign


class _Sets:
    """Sets of a group, numbered anew, with the components found so far.

    Sets of the same cluster are connected from the start; those of cluster "" are not.
    """

    def __init__(self, sets: list[np.ndarray], share: int, clusters: list[str]):
        self.share = share
        tokens, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        self.sizes = np.array([len(s) for s in sets])
        edges = np.append(0, np.cumsum(self.sizes))
        order = np.lexsort((self.sizes, numbers[edges[:-1]]))  # similar sets mostly start alike
        self.order, self.sizes = order, self.sizes[order]
        self.sets = [numbers[edges[k] : edges[k + 1]] for k in order]
        self.marks = np.zeros(len(tokens), bool)
        heads: dict[str, int] = {}
        names = (clusters[k] for k in order)
        self.parent = [heads.setdefault(name, k) if name else k for k, name in enumerate(names)]
        self.links: list[tuple[int, int]] = []

    def root(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = k = self.parent[self.parent[k]]
        return k

    def compare(self, left: int, others: np.ndarray) -> None:
        """Link a set to those of the others that are similar and not yet connected to it."""
        others = [k for k in others if self.root(k) != self.root(left)]
        if not others:
            return
        self.marks[self.sets[left]] = True
        for k in others:
            if self.root(k) != self.root(left):
                both = np.count_nonzero(self.marks[self.sets[k]])
                if 100 * both >= self.share * (self.sizes[left] + self.sizes[k] - both):
                    self.links.append((int(self.order[left]), int(self.order[k])))
                    self.parent[self.root(k)] = self.root(left)
        self.marks[self.sets[left]] = False


def _levels(sets: _Sets) -> list[tuple[np.ndarray, ...]]:
    """Bitmaps, least and largest size and slack of the tree's nodes, from single sets to the root.

    The slack is how many tokens of a set share a bit with another of the same set.
    """
    maps = np.zeros((len(sets.sets), BITS // 64), np.uint64)
    for k, tokens in enumerate(sets.sets):
        bits = np.zeros(BITS, bool)
        bits[tokens % BITS] = True
        maps[k] = np.packbits(bits).view(np.uint64)
    slack = sets.sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    levels, width = [(maps, sets.sizes, sets.sizes, slack)], LEAF
    while len(levels[-1][0]) > 1:
        maps, low, high, slack = levels[-1]
        heads = np.arange(0, len(maps), width)
        levels.append(
            (
                np.bitwise_or.reduceat(maps, heads), np.minimum.reduceat(low, heads),
                np.maximum.reduceat(high, heads), np.maximum.reduceat(slack, heads),
            )
        )
        width = 2
    return levels


def similar_links(sets: list[np.ndarray], share: int, clusters: list[str] | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all that similar pairs connect; sets are not empty.

    Sets that are known to be connected can be given the same cluster.
    """
    group = _Sets(sets, share, clusters or [""] * len(sets))
    levels = _levels(group)
    top = len(levels) - 1
    todo = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, left, right = todo.pop()
        maps, low, high, slack = levels[level]
        shared = np.bitwise_count(maps[left] & maps[right]).sum(axis=1, dtype=np.int64)
        most = np.minimum(shared + np.minimum(slack[left], slack[right]), np.minimum(high[left], high[right]))
        fits = (100 + share) * most >= share * (low[left] + low[right])
        fits &= (100 * high[right] >= share * low[left]) & (100 * high[left] >= share * low[right])
        left, right = left[fits], right[fits]
        if level == 0:
            heads = np.flatnonzero(np.append(True, left[1:] != left[:-1])) if len(left) else left
            for a, b in zip(heads, np.append(heads[1:], len(left)), strict=True) if len(left) else ():
                group.compare(int(left[a]), right[a:b].tolist())
            continue
        width, below = (LEAF if level == 1 else 2), len(levels[level - 1][0])
        steps = np.arange(width)
        shape = (len(left), width, width)
        a = np.broadcast_to((left[:, None] * width + steps)[:, :, None], shape).ravel()
        b = np.broadcast_to((right[:, None] * width + steps)[:, None, :], shape).ravel()
        good = (a < below) & (b < below) & ((a < b) if level == 1 else (a <= b))
        a, b = a[good], b[good]
        for k in range(0, len(a), 20_000):
            todo.append((level - 1, a[k : k + 20_000], b[k : k + 20_000]))
    return group.links


def _group_links(size: int, share: int):
    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("_id").to_numpy()
        sets = list(shingle_sets(table.column("text"), size))
        pairs = similar_links(sets, share, table.column("cluster").to_pylist())
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return links


def _leader_links(size: int, share: int):
    def links(leader: pa.Table, members: pa.Table) -> pa.Table:
        """The members that are similar to their leader."""
        found = []
        for own in shingle_sets(leader.column("leader_text"), size):
            for node, s in zip(members.column("a").to_pylist(), shingle_sets(members.column("text"), size), strict=True):
                both = np.isin(s, own, assume_unique=True).sum()
                if 100 * both >= share * (len(s) + len(own) - both):
                    found.append(node)
        leaders = leader.column("b").to_pylist()[:1] * len(found)
        return pa.table({"a": pa.array(found, pa.int64()), "b": pa.array(leaders, pa.int64())})

    return links


def _near_leaders(texts: DataFrame, sized: DataFrame, meets: DataFrame, size: int, share: int) -> DataFrame:
    """Links (a, b) between sets and their leaders; the followers of a leader are dealt out."""
    often = meets.join(sized.select(F.col("node").alias("a"), "weight"), "a").groupBy("a", "b", "weight").count()
    led = stored(often.groupBy("a", "weight").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b")))
    parts = stored(led.groupBy("b").agg(F.ceil(F.sum("weight") / BLOCK_SHINGLES).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("a"), F.col("parts")).cast("int").alias("part")
    members = led.join(parts, "b").select("a", "b", part).join(texts.withColumnRenamed("_id", "a"), "a")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    own = texts.select(F.col("_id").alias("b"), F.col("text").alias("leader_text"))
    leaders = parts.join(own, "b").select("b", "leader_text", every)
    met = leaders.groupBy("b", "part").cogroup(members.groupBy("b", "part"))
    return stored(met.applyInArrow(_leader_links(size, share), "a long, b long"))


def _blocks(sized: DataFrame, links: DataFrame) -> DataFrame:
    """Members of large groups, once for each pair of blocks (low, high) that they are compared in."""
    clusters = components(links).select("node", F.col("root").alias("cluster"))
    known = stored(sized.join(clusters, "node", "left"))
    weights = known.where("cluster is not null").groupBy("cluster").agg(F.sum("weight").alias("all"))
    large = weights.where(F.col("all") > BLOCK_SHINGLES).select("cluster", F.col("cluster").cast("string").alias("name"))
    known = stored(
        known.join(large, "cluster", "left")
        .select("node", "root", "weight", F.coalesce("name", F.lit("")).alias("cluster"))
    )
    blocks = F.ceil(F.sum("weight") / BLOCK_SHINGLES).cast("int")
    counts = stored(known.groupBy("root", "cluster").agg(blocks.alias("blocks")))
    partners = counts.select("root", F.col("cluster").alias("other"), F.col("blocks").alias("others"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (
        known.join(counts, ["root", "cluster"])
        .join(partners, "root")
        .where("cluster != other or cluster = ''")
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
        .withColumn("one", F.concat_ws(":", "cluster", block))
        .withColumn("two", F.concat_ws(":", "other", "with"))
        .where("one != two or blocks = 1")
        .select("node", "root", "cluster", F.least("one", "two").alias("low"), F.greatest("one", "two").alias("high"))
    )


def duplicate_groups(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    size: int = SHINGLE,
    share: int = SHARE,
) -> DataFrame:
    """Per row its id, ``n_shingles`` and ``component_id``, the least id it is connected with.

    Two documents are linked when they share at least ``share`` hundredths of the shingles that they
    hold together. A document with fewer words than a shingle has its whole sequence as the only
    one. Documents without words are linked with nothing. Rows that share an id count as linked, and
    rows without an id are linked with nothing and get no component. Other columns are left out.
    """
    ids, texts = F.col(f"`{doc_id}`").cast("long").alias("_id"), F.col(f"`{text}`").alias("text")
    fields = "_id long, n_shingles long, set_1 long, set_2 long, bands array<long>"
    signed = stored(docs.select(ids, texts).mapInArrow(_signatures(size, band_rows(share)), fields))
    one_set = ["set_1", "set_2", "n_shingles"]
    usable = signed.where("_id is not null and n_shingles > 0")
    classes = stored(usable.groupBy(one_set).agg(F.min("_id").alias("class")))
    bands = usable.join(classes, one_set).where("_id = class").select(
        "class", "n_shingles", F.explode("bands").alias("band")
    )
    heads = bands.groupBy("band").agg(F.min("class").alias("head"), F.max("class").alias("last"))
    meets = (
        bands.join(stored(heads.where("head < last")), "band")
        .where("class != head")
        .select(F.col("class").alias("a"), F.col("head").alias("b"))
    )
    near = components(meets)
    sizes = classes.groupBy(F.col("class").alias("node")).agg(F.sum("n_shingles").alias("weight"))
    sized = near.join(sizes, "node")
    weights = sized.groupBy("root").agg(F.sum("weight").alias("all"))
    large = stored(weights.where(F.col("all") > BLOCK_SHINGLES).select("root"))
    whole = F.lit("")
    members = near.join(large, "root", "left_anti").select(
        "node", "root", whole.alias("cluster"), whole.alias("low"), whole.alias("high")
    )
    texts = docs.select(ids, texts).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    texts = with_ids_of(texts, "_id", near, "node")  # most documents meet no other
    led = None
    if not large.isEmpty():
        sized = stored(sized.join(large, "root", "left_semi"))
        led = _near_leaders(texts, sized, meets, size, share)
        members = members.unionByName(_blocks(sized, led))
    links = (
        texts.join(members.withColumnRenamed("node", "_id"), "_id")
        .groupBy("root", "low", "high")
        .applyInArrow(_group_links(size, share), "a long, b long")
    )
    links = links if led is None else links.unionByName(led)
    same_id = classes.join(usable, one_set).select(F.col("_id").alias("a"), F.col("class").alias("b"))
    repeated = usable.groupBy("_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("_id").alias("a"))
    found = components(links.unionByName(same_id.join(repeated, "a", "left_semi")))
    return (
        signed.join(classes, one_set, "left")
        .join(found, F.coalesce("class", "_id") == F.col("node"), "left")
        .select(
            F.col("_id").alias(doc_id),
            "n_shingles",
            F.when(F.col("_id").isNotNull(), F.coalesce("root", "class", "_id")).alias("component_id"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = SHINGLE, share: int = SHARE
) -> DataFrame:
    """The documents with one of each group of near duplicates, the one with the least id.

    Rows without an id all stay. Of rows that share an id, one stays.
    """
    groups = duplicate_groups(docs, text, doc_id, size, share)
    (first,) = unused(docs, "_first")
    firsts = groups.where(F.col(doc_id) == F.col("component_id")).select(F.col(doc_id).alias(first)).distinct()
    kept = docs.join(firsts, F.col(f"`{doc_id}`") == F.col(first)).drop(first)
    return kept.dropDuplicates([doc_id]).unionByName(docs.where(F.col(f"`{doc_id}`").isNull()))
