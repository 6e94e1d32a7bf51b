"""Groups of nearly equal vectors, by exact joins of cover trees.

Vectors are scaled to length 1, where a least cosine is a largest distance. They are dealt to cells by
their nearest of some sampled centres, and the vectors of a cell are packed into blocks. Each block is
a cover tree, whose levels halve the radius, and one row of a table.

Every two blocks that may hold partners are joined once. Both trees are followed down together. A pair of
nodes is left out when its covering radii keep all vectors apart, and is counted as a whole when they
keep all vectors within the distance.

Without groups in the data, no bound leaves out much in many dimensions, and the work grows with the square
of the table. What is written does not: tasks read the blocks they join from the table, without a shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .neighbours import usable
from .storage import stored

#: Least cosine of a pair.
COSINE = 0.9
#: Vectors of a cell, about, of a block at most, about, and of a leaf; cells at most. The centres of all
#: cells go to every task: 2 MB at 64 dimensions.
CELL_ROWS, BLOCK_ROWS, LEAF_ROWS, MOST_CELLS = 4096, 8192, 64, 4096
#: Vectors at most that a node is covered with before the rest becomes a leaf, and a margin for rounding.
CHILDREN, TINY = 32, 1e-7
#: How far a cosine in single precision may be off.
ROUGH = 1e-3


class _Node(NamedTuple):
    """The vectors from ``first`` to ``last`` of a block, within a radius of one of them."""

    centre: int
    radius: float
    first: int
    last: int
    below: list[_Node]


def _tree(points: np.ndarray, rows: np.ndarray, first: int = 0) -> tuple[_Node, np.ndarray]:
    """The tree over some vectors, and the order that it puts them in."""
    own = points[rows]
    centre = int(np.argmin(((own - own.mean(axis=0)) ** 2).sum(axis=1)))
    radius = float(np.sqrt(((own - own[centre]) ** 2).sum(axis=1)).max())
    below, order = [], rows
    if len(rows) > LEAF_ROWS and radius >= TINY:
        # the next level covers the vectors with balls of half the radius
        left, done = np.arange(len(rows)), []
        while len(left) and len(done) < CHILDREN:
            ball = ((own[left] - own[left[0]]) ** 2).sum(axis=1) <= (radius / 2) ** 2
            done.append(left[ball])
            left = left[~ball]
        if len(left) < len(rows) // 2:
            parts, at = [], first
            for part in (x for x in [*done, left] if len(x)):
                node, part_order = _tree(points, rows[part], at)
                below.append(node)
                parts.append(part_order)
                at += len(part)
            order = np.concatenate(parts)
    place = first + int(np.flatnonzero(order == rows[centre])[0])
    return _Node(place, radius, first, first + len(rows), below), order


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


class _Block:
    """A row of the table of blocks, unpacked."""

    def __init__(self, ids: bytes, copies: bytes, x: bytes, tree: bytes, kind: type):
        self.ids, self.copies = np.frombuffer(ids, np.int64), np.frombuffer(copies, np.int64)
        self.points = _unit(np.frombuffer(x, kind).reshape(len(self.ids), -1))
        self.rough = self.points.astype(np.float32)
        self.tree = pickle.loads(tree)


def _pairs(one: _Block, two: _Block, reach: float, cosine: float):
    """(rows, other rows, which are linked) for pairs of nodes; None if all are."""
    todo = [(one.tree, two.tree)]
    while todo:
        a, b = todo.pop()
        distance = float(np.sqrt(((one.points[a.centre] - two.points[b.centre]) ** 2).sum()))
        if distance > a.radius + b.radius + reach + TINY:
            continue
        if distance + a.radius + b.radius < reach - TINY:
            yield np.arange(a.first, a.last), np.arange(b.first, b.last), None
        elif a.below and (a.radius >= b.radius or not b.below):
            todo += [(x, b) for x in a.below]
        elif b.below:
            todo += [(a, x) for x in b.below]
        else:
            for k in range(a.first, a.last, 1024):
                near = one.rough[k : min(k + 1024, a.last)] @ two.rough[b.first : b.last].T >= cosine - ROUGH
                if near.any():
                    rows, others = k + np.flatnonzero(near.any(axis=1)), b.first + np.flatnonzero(near.any(axis=0))
                    linked = one.points[rows] @ two.points[others].T >= cosine
                    if one is two:
                        linked |= rows[:, None] == others
                    yield rows, others, linked


class _Groups:
    """Connected numbers; each group is known by its least."""

    def __init__(self, count: int):
        self.least = np.arange(count)

    def find(self, members: np.ndarray) -> np.ndarray:
        while True:
            found = self.least[self.least[members]]
            if (found == self.least[members]).all():
                return found
            self.least[members] = found

    def join(self, members: np.ndarray) -> None:
        roots = np.unique(self.find(members))
        self.least[roots] = roots[0]

    def add(self, count: int) -> None:
        self.least = np.append(self.least, np.arange(len(self.least), len(self.least) + count))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _pack(kind: type):
    """One row for the vectors of a block; equal ones are kept once, with their number."""

    def pack(table: pa.Table) -> pa.Table:
        x = np.ascontiguousarray(_matrix(table.column("x")), kind) + kind(0)  # -0 becomes 0
        _, first, number = np.unique(x.view(f"V{x[0].nbytes}").ravel(), return_index=True, return_inverse=True)
        ids = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(ids, number, table.column("id").to_numpy())
        copies = np.zeros(len(first), np.int64)
        np.add.at(copies, number, table.column("copies").to_numpy())
        points = _unit(x[first])
        tree, order = _tree(points, np.arange(len(first)))
        packed = [ids[order], copies[order], x[first][order]]
        row = {"block": table.column("block")[0].as_py(), "centre": points[order][tree.centre].tolist()}
        row |= {"radius": tree.radius, "tree": pickle.dumps(tree)}
        row |= {name: values.tobytes() for name, values in zip(("ids", "copies", "x"), packed, strict=True)}
        return pa.Table.from_pylist([row]).select(["block", "centre", "radius", "ids", "copies", "x", "tree"])

    return pack


def _compare(kind: type, reach: float, cosine: float):
    """Links between the vectors of pairs of blocks: a count per vector, and edges that connect.

    Each vector is told once a task, however many blocks it has links in.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[int, slice] = {}
        ids, links, groups = np.zeros(0, np.int64), np.zeros(0, np.int64), _Groups(0)
        last: dict[str, tuple[int, _Block]] = {}
        for batch in batches:
            for k in range(len(batch)):
                for side in "ab":
                    number = batch.column(f"{side}_block")[k].as_py()
                    if side not in last or last[side][0] != number:
                        values = (batch.column(f"{side}_{x}")[k].as_buffer() for x in ("ids", "copies", "x", "tree"))
                        last[side] = number, _Block(*values, kind)
                    if number not in places:
                        own = last[side][1].ids
                        places[number] = slice(len(ids), len(ids) + len(own))
                        ids, links = np.append(ids, own), np.append(links, np.zeros(len(own), np.int64))
                        groups.add(len(own))
                (a, one), (b, two) = last["a"], last["b"]
                two = one if a == b else two
                first, second = places[a].start, places[b].start
                if a == b:
                    links[places[a]] -= 1  # a vector is no partner of its own
                for rows, others, linked in _pairs(one, two, reach, cosine):
                    if linked is None:
                        links[first + rows] += two.copies[others].sum()
                        links[second + others] += one.copies[rows].sum() if a != b else 0
                        groups.join(np.append(first + rows, second + others))
                        continue
                    links[first + rows] += linked @ two.copies[others]
                    if a != b:
                        links[second + others] += one.copies[rows] @ linked
                    if a == b:
                        linked &= rows[:, None] != others
                    some = linked.any(axis=1)
                    for row, own in zip(rows[some], linked[some], strict=True):
                        groups.join(np.append(second + others[own], first + row))
        heads = ids[groups.find(np.arange(len(ids)))]
        told = np.flatnonzero((links != 0) | (heads != ids))
        for k in range(0, len(told), 100_000):
            some = told[k : k + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[some]) for x in (ids, links, heads)], ["id", "links", "other"]
            )

    return compare


def similar_vectors(
    vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", cosine: float = COSINE
) -> DataFrame:
    """(vec_id, n_links, component_id, kept): how many other vectors each is linked with, and its group.

    Two vectors are linked when their cosine is ``cosine`` or more. A group holds what links connect,
    and is known by its smallest id; the row with that id is kept. Vectors that are null or zero, hold
    null or non-finite components, or differ in length from most are linked with nothing and kept, and so
    are rows without an id, whose group is null. Repeated rows are vectors of their own.
    """
    column = F.col(f"`{vector}`")
    single = vectors.select(column).dtypes[0][1] == "array<float>"
    kind, element = (np.float32, "float") if single else (np.float64, "double")
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), column.cast(f"array<{element}>").alias("x"))
    lengths = rows.where("size(x) > 0").groupBy(F.size("x").alias("n")).count()
    common = lengths.orderBy(F.col("count").desc(), "n").first()
    length = common["n"] if common else 1
    good = F.coalesce(usable(F.col("x"), length) & F.col("vec_id").isNotNull(), F.lit(False))
    same = [F.xxhash64("x").alias("same_1"), F.xxhash64(F.lit(1), "x").alias("same_2")]
    usable_rows = rows.where(good).select("vec_id", "x", *same)
    number = usable_rows.count()
    reach, cells = float(np.sqrt(2 - 2 * cosine)), min(number // CELL_ROWS + 1, MOST_CELLS)
    # vectors with the least hashes are a sample in which copies count once
    least = -(2**63) + min(2**64 * (4 * cells + 64) // max(number, 1), 2**64 - 1)
    sampled = usable_rows.where(F.col("same_1") <= least).groupBy("same_1").agg(F.min("x").alias("x"))
    sample = sampled.orderBy("same_1").limit(cells).collect()
    centres = _unit(np.array([r.x for r in sample])) if sample else np.eye(1, length)

    def cell_of(x: np.ndarray) -> np.ndarray:
        return np.argmax(np.round(_unit(x) @ centres.T, 9), axis=1)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(centres), np.int64)
        for batch in batches:
            if len(batch):
                count += np.bincount(cell_of(_matrix(batch.column("x"))), minlength=len(count))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(count))), pa.array(count)], ["cell", "count"])

    counted = usable_rows.select("x").mapInArrow(sizes, "cell long, count long").groupBy("cell").agg(F.sum("count"))
    blocks = np.ones(len(centres), np.int64)
    for cell, count in counted.collect():  # MOST_CELLS at most
        blocks[cell] = max(-(-count // BLOCK_ROWS), 1)
    before = np.cumsum(blocks) - blocks

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector with its block; the copies in a batch are one row, so that many of them don't fill a block."""
        for batch in batches:
            if len(batch):
                marks, ids = batch.column("same_1").to_numpy(), batch.column("vec_id").to_numpy()
                order = np.lexsort((ids, batch.column("same_2").to_numpy(), marks))
                ends = [batch.column(x).to_numpy()[order] for x in ("same_1", "same_2")]
                new = np.flatnonzero(np.append(True, (ends[0][1:] != ends[0][:-1]) | (ends[1][1:] != ends[1][:-1])))
                copies = np.diff(np.append(new, len(order)))
                some = batch.take(pa.array(order[new]))
                cell = cell_of(_matrix(some.column("x")))
                block = before[cell] + marks[order[new]] % blocks[cell]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block), some.column("vec_id"), pa.array(copies), some.column("x")],
                    ["block", "id", "copies", "x"],
                )

    placed = usable_rows.mapInArrow(place, f"block long, id long, copies long, x array<{element}>")
    fields = "block long, centre array<double>, radius double, ids binary, copies binary, x binary, tree binary"
    packed = stored(placed.groupBy("block").applyInArrow(_pack(kind), fields))
    one, two = (packed.select(*(F.col(x).alias(f"{side}_{x}") for x in packed.columns)) for side in "ab")
    # each pair once, dealt evenly to the two ways round
    once = (F.col("a_block") < F.col("b_block")) == ((F.col("a_block") + F.col("b_block")) % 2 == 0)
    squares = F.zip_with("a_centre", "b_centre", lambda x, y: (x - y) * (x - y))
    apart = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda x, y: x + y))
    meets = apart <= F.col("a_radius") + F.col("b_radius") + reach + TINY
    met = one.hint("shuffle_replicate_nl").join(two, ((F.col("a_block") == F.col("b_block")) | once) & meets)
    needed = [f"{side}_{x}" for side in "ab" for x in ("block", "ids", "copies", "x", "tree")]
    compared = met.select(*needed).mapInArrow(_compare(kind, reach, cosine), "id long, links long, other long")
    linked = stored(compared)
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(linked.where("id != other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    # equal vectors are one class, known by its least id
    classes = usable_rows.groupBy("same_1", "same_2").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    repeated = stored(classes.where("copies > 1").drop("copies"))
    linked_rows = (
        usable_rows.drop("x")
        .join(repeated, ["same_1", "same_2"], "left")
        .select("vec_id", F.coalesce("id", "vec_id").alias("id"))
        .join(links, "id", "left")
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("root", "id").alias("root"))
    )
    alone = rows.where(~good).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("root"))
    found = linked_rows.unionByName(alone).withColumnRenamed("root", "component_id")
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
