"""Nearest vectors by inner product, found in a few random dimensions and verified in all.

Vectors are projected to a few dimensions with normally distributed weights, after one more
dimension has made the nearest vector the one with the largest inner product. In the projection,
a kd-tree gives every vector a place: its upper part deals the vectors out to cells, its lower part
orders the leaves within a cell. A query verifies whole leaves in the order of their projected
distance. A squared projected distance, divided by the true one, has a chi-square distribution.
The search stops when a vector nearer than the last one found would have shown up by now with a
stated probability. It starts in the query's own cell and goes on only to cells that pass the test.

The upper part of the tree grows in steps. The first is fitted on a sample of all vectors, and cells that
are still too large are fitted again, each on a sample of its own. Queries walk down the same steps and
leave out whole branches, so no list of all cells is ever held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Dimensions of the projection.
PROJECTED = 8
#: Standard normal quantile of the probability with which each true neighbour is found (0.98).
CONFIDENCE = 2.054
#: Vectors of a cell and of a leaf, queries that are searched in a cell at once, and vectors (about) that
#: one step of the upper tree is fitted on.
CELL_ROWS, LEAF_ROWS, QUERY_ROWS, SAMPLE_ROWS = 8192, 128, 4096, 20_000
#: Halvings that one step of the upper tree makes at most, and steps at most: 2**50 cells.
HALVINGS, STEPS = 10, 5
#: Vectors that go down one step of the tree in a task at once.
DEALT_ROWS = 50_000
#: A cell is named by its path: one digit, from 1, for each step. This is how many bits a digit has.
_DIGIT = 11

_TINY = 1e-9


def stopping_ratio(dimensions: int = PROJECTED, quantile: float = CONFIDENCE) -> float:
    """Chi-square quantile, by the Wilson-Hilferty formula."""
    spread = 2 / (9 * dimensions)
    return dimensions * (1 - spread + quantile * spread**0.5) ** 3


def usable(vector: Column, length: int) -> Column:
    """Whether a vector has the length, only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (F.size(vector) == length) & finite & F.exists(vector, lambda x: x != 0)


def split(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers of kd-tree leaves with at most ``size`` points, halved at medians."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        widest = int(np.argmax(np.ptp(points[rows], axis=0)))
        order = rows[np.argpartition(points[rows, widest], len(rows) // 2)]
        todo += [order[: len(rows) // 2], order[len(rows) // 2 :]]
    return done


@dataclass
class Cells:
    """Upper part of the tree: per inner node a dimension and a cut; node k has 2k+1 and 2k+2."""

    dimensions: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> Cells:
        count = 2**depth - 1
        dimensions, cuts, rows = np.zeros(count, int), np.zeros(count), {0: points}
        for k in range(count):
            own = rows.pop(k)
            if len(own):
                dimensions[k] = np.argmax(np.ptp(own, axis=0))
                along = own[:, dimensions[k]]
                cuts[k] = np.median(along)
                if cuts[k] == along.max():  # ties above the median; half-way, they leave the rest
                    cuts[k] = along.min() / 2 + along.max() / 2
            right = own[:, dimensions[k]] > cuts[k]
            rows[2 * k + 1], rows[2 * k + 2] = own[~right], own[right]
        return cls(dimensions, cuts)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), int)
        while len(self.cuts) and node[:1].sum() < len(self.cuts) and len(node):
            at = points[np.arange(len(points)), self.dimensions[node]]
            node = 2 * node + 1 + (at > self.cuts[node])
        return node


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box."""
    return (np.maximum(np.maximum(low - points, points - high), 0) ** 2).sum(axis=-1)


class _Best:
    """The nearest vectors of one query so far."""

    def __init__(self, query_id: int, query: np.ndarray, k: int, worst: float | None):
        self.query_id, self.query, self.k = query_id, query, k
        self.worst = -np.inf if worst is None else worst
        self.ids, self.rows = np.zeros(0, np.int64), np.zeros((0, len(query)))
        self.scores = np.zeros(0)

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        scores = rows @ self.query
        good = (scores >= self.worst - _TINY) & (ids != self.query_id)
        if good.any():
            self.ids = np.append(self.ids, ids[good])
            self.rows = np.concatenate([self.rows, rows[good]])
            self.scores = np.append(self.scores, scores[good])
            if len(self.ids) >= self.k:
                least = np.partition(self.scores, -self.k)[-self.k]
                self.worst = max(self.worst, least)
                keep = self.scores >= self.worst - _TINY
                self.ids, self.rows, self.scores = self.ids[keep], self.rows[keep], self.scores[keep]

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores, summed in the order of the components; best first."""
        scores = np.cumsum(self.rows * self.query, axis=1)[:, -1]
        order = np.lexsort((self.ids, -scores))[: self.k]
        return self.ids[order], scores[order]


def _search_cell(k: int, reach: float, ratio: float):
    """Search of some queries among the vectors of one cell."""

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(vectors) and len(queries):
            ids, rows = vectors.column("vec_id").to_numpy(), _matrix(vectors.column("x"))
            points = _matrix(vectors.column("p"))
            leaves = split(points, LEAF_ROWS)
            low = np.array([points[x].min(axis=0) for x in leaves])
            high = np.array([points[x].max(axis=0) for x in leaves])
            leaves = [(ids[x], rows[x]) for x in leaves]
            columns = (queries.column("query_id").to_numpy(), _matrix(queries.column("x")),
                       _matrix(queries.column("p")), queries.column("worst").to_pylist())
            for query_id, query, point, worst in zip(*columns, strict=True):
                best = _Best(query_id, query, k, worst)
                size = query @ query + reach
                distance = _distances(point, low, high)
                for leaf in np.argsort(distance, kind="stable"):
                    if distance[leaf] > ratio * max(size - 2 * best.worst, _TINY):
                        break
                    best.add(*leaves[leaf])
                near, scores = best.result()
                found.append((np.full(len(near), query_id), near, scores))
        empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        columns = [np.concatenate(x) for x in zip(empty, *found, strict=True)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return search


def _top(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _side_by_side(shared: DataFrame, crowd: DataFrame, key: str, most: int):
    """Both frames by cell. Large crowds are dealt out by their key, to copies of what they share."""
    parts = crowd.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("parts"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    copies = shared.join(parts, "cell").withColumn("part", every).drop("parts")
    own = F.pmod(F.xxhash64(key), F.col("parts")).cast("int")
    dealt = crowd.join(parts, "cell").withColumn("part", own).drop("parts")
    return copies.groupBy("cell", "part").cogroup(dealt.groupBy("cell", "part"))


def _search(index: DataFrame, visits: DataFrame, search) -> DataFrame:
    """Neighbours from the cells that the queries visit."""
    vectors = index.select("cell", "vec_id", "x", "p")
    met = _side_by_side(vectors, visits, "query_id", QUERY_ROWS)
    return met.applyInArrow(search, "query_id long, vec_id long, score double")


def _fit_below(sample: pa.Table) -> pa.Table:
    """The next step of the tree below one cell."""
    tree = Cells.fit(_matrix(sample.column("p")), sample.column("depth")[0].as_py())
    columns = {"cell": sample.column("cell").to_pylist()[:1], "dimensions": [tree.dimensions], "cuts": [tree.cuts]}
    return pa.table(columns)


def _step_down(tree: pa.Table, rows: pa.Table) -> pa.Table:
    """Rows of one cell, under the names of the cells below it."""
    cells = Cells(*(tree.column(x).combine_chunks().flatten().to_numpy() for x in ("dimensions", "cuts")))
    names = (rows.column("cell").to_numpy() << _DIGIT) + cells(_matrix(rows.column("p"))) + 1
    rows = rows.drop_columns(["part"])
    return rows.set_column(rows.schema.get_field_index("cell"), "cell", pa.array(names))


def _split_large_cells(index: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Vectors and queries in cells of bounded size, and how many steps the tree has."""
    for steps in range(1, STEPS):
        depth = F.least(F.ceil(F.log2(F.col("n") / CELL_ROWS)), F.lit(HALVINGS)).cast("int").alias("depth")
        sizes = index.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
        large = stored(sizes.where(F.col("n") > 2 * CELL_ROWS).select("cell", "n", depth))
        if large.isEmpty():
            return index, queries, steps
        drawn = F.pmod(F.xxhash64("vec_id", F.lit(steps)), F.col("n")) < SAMPLE_ROWS
        sample = index.join(large, "cell").where(drawn).select("cell", "depth", "p")
        trees = stored(
            sample.groupBy("cell").applyInArrow(_fit_below, "cell long, dimensions array<long>, cuts array<double>")
        )

        def lower(rows: DataFrame, key: str, trees: DataFrame = trees) -> DataFrame:
            names = trees.select("cell")
            met = _side_by_side(trees, rows.join(names, "cell", "left_semi"), key, DEALT_ROWS)
            moved = met.applyInArrow(_step_down, f"cell long, {key} long, x array<double>, p array<double>")
            return stored(moved.unionByName(rows.join(names, "cell", "left_anti")))

        index, queries = lower(index, "vec_id"), lower(queries, "query_id")
    return index, queries, STEPS


def _corners(source: str, high: int) -> Column:
    """Box around points, or around boxes: least values, then greatest, which start at position ``high``."""
    least = [F.min(F.get(source, F.lit(j))) for j in range(PROJECTED)]
    return F.array(*least, *(F.max(F.get(source, F.lit(high + j))) for j in range(PROJECTED))).alias("box")


def _branches(index: DataFrame, steps: int) -> DataFrame:
    """(node, box, inner) for every cell and every branch that was split into cells."""
    cells = index.groupBy("cell").agg(_corners("p", 0))
    above = F.posexplode(F.array(*(F.shiftright("cell", _DIGIT * k) for k in range(steps))))
    nodes = cells.select("box", above.alias("up", "node")).where("node > 0")
    return nodes.groupBy("node").agg(_corners("box", PROJECTED), (F.max("up") > 0).alias("inner"))


def _walk_down(visits: DataFrame, nodes: DataFrame) -> DataFrame:
    """Visits of branches, replaced by those of the nodes below that pass the test."""
    below = nodes.select(
        F.shiftright("node", _DIGIT).alias("cell"), "node", "box", F.col("inner").alias("inner_below")
    )
    distance = F.lit(0.0)
    for j in range(PROJECTED):
        value, low, high = F.get("p", F.lit(j)), F.get("box", F.lit(j)), F.get("box", F.lit(PROJECTED + j))
        distance += F.pow(F.greatest(low - value, value - high, F.lit(0.0)), F.lit(2.0))
    deeper = visits.where("inner").join(below, "cell").where(distance <= F.col("within"))
    return visits.where("not inner").unionByName(
        deeper.select("query_id", "x", "p", F.col("node").alias("cell"), "worst", "home", "within",
                      F.col("inner_below").alias("inner"))
    )


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    vector: str = "embedding",
    vec_id: str = "vec_id",
    seed: int = 0,
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` vectors with the largest inner product.

    Queries are the rows where ``is_query`` holds; candidates are all rows with another id. Ties go
    to the smaller id. Scores are exact; a few neighbours may be missed. Rows that repeat id and
    vector count once. Rows without an id take no part, nor do vectors that are null, zero, hold null
    or non-finite components, or differ in length from most. No usable row gives an empty result.
    """
    value, ids = F.col(f"`{vector}`").cast("array<double>"), F.col(f"`{vec_id}`").cast("long")
    rows = vectors.select(ids.alias("vec_id"), value.alias("x"), is_query.alias("is_query"))
    lengths = rows.where("size(x) > 0").groupBy(F.size("x").alias("n")).count()
    common = lengths.orderBy(F.col("count").desc(), "n").first()
    length = common["n"] if common else 1
    rows = rows.where("vec_id is not null").where(usable(F.col("x"), length))
    square = F.aggregate("x", F.lit(0.0), lambda total, x: total + x * x)
    count, reach = rows.agg(F.count(F.lit(1)), F.max(square)).first()
    reach = reach or 0.0
    weights = np.random.RandomState(seed).standard_normal((length + 1, PROJECTED))

    def projected(x: np.ndarray, lift: bool) -> np.ndarray:
        rest = np.sqrt(np.maximum(reach - (x * x).sum(axis=1), 0)) if lift else np.zeros(len(x))
        return x @ weights[:-1] + rest[:, None] * weights[-1]

    sample = rows.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(SAMPLE_ROWS)
    sample = np.array([r.x for r in sample.select("x").collect()]).reshape(-1, length)
    depth = min(int(np.ceil(np.log2(max(count / CELL_ROWS, 1)))), HALVINGS)
    cells = Cells.fit(projected(sample, True), depth)

    def place(lift: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    points = projected(_matrix(batch.column("x")), lift)
                    flat = pa.array(points.ravel())
                    edges = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * PROJECTED)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.ListArray.from_arrays(edges, flat), pa.array(cells(points) + 1)],
                        [*batch.schema.names, "p", "cell"],
                    )

        return run

    # of equal vectors, only the first k + 1 can be among the k nearest of any query
    copies = F.row_number().over(Window.partitionBy("x").orderBy("vec_id"))
    distinct = rows.groupBy("vec_id", "x").agg(F.max("is_query").alias("is_query"))
    fewer = distinct.withColumn("copy", copies).where(F.col("copy") <= k + 1).select("vec_id", "x")
    fields = "x array<double>, p array<double>, cell long"
    index = stored(fewer.mapInArrow(place(True), f"vec_id long, {fields}"))
    asked = distinct.where("is_query").select(F.col("vec_id").alias("query_id"), "x")
    queries = stored(asked.mapInArrow(place(False), f"query_id long, {fields}"))
    index, queries, steps = _split_large_cells(index, queries)

    ratio = stopping_ratio()
    search = _search_cell(k, reach, ratio)
    home = stored(_search(index, queries.withColumn("worst", F.lit(None).cast("double")), search))
    bounds = home.groupBy("query_id").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("worst")
    )
    nodes = stored(_branches(index, steps))
    first = nodes.where(F.col("node") < 2**_DIGIT).collect()  # 2**HALVINGS at most
    names, inner = np.array([b.node for b in first], np.int64), np.array([b.inner for b in first], bool)
    low, high = np.array([b.box for b in first]).reshape(-1, 2, PROJECTED).transpose(1, 0, 2)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The branches of the first step that may hold a nearer vector than those found."""
        for batch in batches:
            points, limits = _matrix(batch.column("p")), batch.column("within").to_numpy()
            near = [np.flatnonzero(_distances(p, low, high) <= r) for p, r in zip(points, limits, strict=True)]
            picked = np.concatenate([np.zeros(0, np.int64), *near])
            more = batch.take(pa.array(np.repeat(np.arange(len(batch)), [len(x) for x in near])))
            yield pa.RecordBatch.from_arrays(
                [*more.columns, pa.array(names[picked]), pa.array(inner[picked])],
                [*more.schema.names, "cell", "inner"],
            )

    far = ratio * F.greatest(square + reach - 2 * F.col("worst"), F.lit(_TINY))
    limit = F.when(F.col("worst").isNull(), float("inf")).otherwise(far).alias("within")
    known = queries.join(bounds, "query_id", "left").select(
        "query_id", "x", "p", "worst", F.col("cell").alias("home"), limit
    )
    kept = "query_id long, x array<double>, p array<double>, worst double, home long, within double"
    visits = known.mapInArrow(others, f"{kept}, cell long, inner boolean")
    for _ in range(1, steps):
        visits = _walk_down(stored(visits), nodes)
    visits = stored(visits.where("cell != home").select("query_id", "x", "p", "cell", "worst"))
    found = home.unionByName(_search(index, visits, search))
    return _top(found, k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
