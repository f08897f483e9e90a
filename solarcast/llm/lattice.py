"""Near-duplicate vectors by lattice hashing.

Unit vectors are projected at random onto blocks of eight dimensions, and each
block is decoded to its nearest point of the E8 lattice; the points of a few
blocks, with the label, name a cell. In every table a vector looks in its own
cell and in the likeliest neighbouring ones. Vectors that meet in a cell are
compared exactly.

Equal vectors are one class from the start. A group of near copies is never
expanded into pairs: a cell's task compares its members as matrices and returns
one number of links per member and enough edges to connect them. A pair that
meets several times counts only at its first meeting, which each task works out
from the vectors alone. Large cells are split into blocks that meet in tasks
of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.llm.components import connected_components
from solarcast.llm.texts import column
from solarcast.plans.run import Run

# Members of a cell that one task compares with as many others.
BLOCK = 1024


def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8, doubled so that they are whole numbers."""
    whole = []
    for i, j in combinations(range(8), 2):
        for a, b in product((2, -2), repeat=2):
            v = [0] * 8
            v[i], v[j] = a, b
            whole.append(v)
    half = [v for v in product((1, -1), repeat=8) if v.count(-1) % 2 == 0]
    return np.array(whole + half, np.int64)


NEIGHBOURS = _neighbours()


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row, doubled: whole numbers with an even sum, or all shifted by a half."""

    def even(y: np.ndarray) -> np.ndarray:
        r = np.rint(y)
        odd = np.flatnonzero(r.sum(axis=1) % 2)
        off = y[odd] - r[odd]
        worst = np.abs(off).argmax(axis=1)
        r[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
        return r

    whole, half = even(x), even(x - 0.5) + 0.5
    nearer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.rint(2 * np.where(nearer[:, None], half, whole)).astype(np.int64)


@dataclass(frozen=True)
class Lattice:
    """How vectors are dealt to cells.

    More ``blocks`` or a larger ``scale`` make smaller cells, for larger tables;
    more ``tables`` or ``probes`` find more of the pairs.
    """

    tables: int = 3
    blocks: int = 2
    scale: float = 0.6
    probes: int = 8
    seed: int = 11

    def cells(self, units: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Per vector and table the keys of its own cell, first, and of the neighbouring ones it looks in."""
        draw = np.random.default_rng(self.seed)
        n, near = len(units), self.probes
        out = np.empty((n, self.tables, 1 + near), np.int64)
        rows = np.arange(n)[:, None]
        with np.errstate(over="ignore"):
            for t in range(self.tables):
                keys = ((labels * 1_000_003 + units.shape[1]) * np.int64(0x2545F4914F6CDD1D) + t)[:, None]
                moves, costs = np.zeros((n, 1), np.int64), np.zeros((n, 1))
                for _ in range(self.blocks):
                    x = units @ draw.normal(0, self.scale, (units.shape[1], 8))
                    weights = draw.integers(1 << 62, size=8, dtype=np.int64) * 2 + 1
                    point = nearest_point(x)
                    keys = keys + (point @ weights)[:, None]
                    # What each neighbour adds to the squared distance, and to the cell's key.
                    cost = 2 - (2 * x - point) @ NEIGHBOURS.T / 2
                    best = np.argpartition(cost, near, axis=1)[:, :near]
                    step = np.c_[np.zeros((n, 1), np.int64), (NEIGHBOURS @ weights)[best]]
                    cost = np.c_[np.zeros((n, 1)), cost[rows, best]]
                    moves = (moves[:, :, None] + step[:, None, :]).reshape(n, -1)
                    costs = (costs[:, :, None] + cost[:, None, :]).reshape(n, -1)
                    # The cheapest combinations so far; staying is always the cheapest.
                    best = np.argsort(costs, axis=1, kind="stable")[:, :1 + near]
                    moves, costs = moves[rows, best], costs[rows, best]
                out[:, t] = keys + moves
        return out


def unit_rows(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    # Scaled first, so that squares of very small or large entries stay finite.
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def compare(units: np.ndarray, cells: np.ndarray, cell: int, copies: np.ndarray, sides: np.ndarray, cosine: float):
    """Links between the members of one cell: how many each has, and edges that connect them.

    ``sides`` is 0 and 1 for the members of two blocks that are compared with
    each other only, and 2 for members that are compared among themselves. Only
    pairs whose first common cell is this one count.
    """
    left, right = np.flatnonzero(sides != 1), np.flatnonzero(sides != 0)
    a, b = np.nonzero(units[left] @ units[right].T >= cosine)
    a, b = left[a], right[b]
    if sides[0] == 2:
        a, b = a[a < b], b[a < b]
    a, b = np.minimum(a, b), np.maximum(a, b)
    own = cells[:, :, 0]
    first = np.zeros(len(a), bool)
    open_ = np.ones(len(a), bool)
    for t in range(cells.shape[1]):
        # In one table, a pair meets in the cell of either member that the other one looks in.
        there = (cells[b, t] == own[a, t][:, None]).any(axis=1)
        back = (cells[a, t] == own[b, t][:, None]).any(axis=1)
        first |= open_ & np.where(there, own[a, t] == cell, back & (own[b, t] == cell))
        open_ &= ~(there | back)
    a, b = a[first], b[first]
    links = np.bincount(a, copies[b], len(units)) + np.bincount(b, copies[a], len(units))
    root = np.arange(len(units))
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    return links.astype(np.int64), root


def near_duplicates(rows: DataFrame, run: Run, key: str, vector: str, label: str, cosine: float = 0.98,
                    lattice: Lattice = Lattice()) -> DataFrame:
    """Per row ``key``, ``n_links`` (other rows with its label and at least that cosine) and ``component_id``.

    ``component_id`` is the smallest key that can be reached over links.

    Odd input: rows whose label is NULL, or whose vector is NULL, empty, zero or
    holds NULL or non-finite entries, have no links and are components of their
    own; vectors of different lengths never link; repeated rows link like
    others; a row without a key gets the smallest key of its component, if any.
    """
    entries = F.forall(column(vector), lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    usable = column(label).isNotNull() & entries & F.exists(column(vector), lambda c: c != 0)
    prints = rows.select(
        column(key).alias("key"), column(label).cast("long").alias("label"), column(vector).alias("vector"),
        F.when(usable, F.xxhash64(column(vector))).alias("h1"), F.when(usable, F.xxhash64(F.lit(1), column(vector))).alias("h2"),
    )
    same = ["label", "h1", "h2"]
    classes = prints.filter("h1 is not null").groupBy(*same).agg(
        F.min("key").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    # Written, so that the numbers stay the same however often the table is read.
    classes = run.save(classes.withColumn("class", F.monotonically_increasing_id()), "classes")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_length(batch, 2):
                ids = part.column(0).to_numpy()
                cells = lattice.cells(unit_rows(part.column(2)), part.column(1).to_numpy())
                width = cells.shape[1] * cells.shape[2]
                own = np.zeros(cells.shape, bool)
                own[:, :, 0] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.ravel()), pa.array(np.repeat(ids, width)), pa.array(own.ravel())], ["cell", "class", "own"])

    dealt = classes.select("class", "label", "vector").mapInArrow(deal, "cell long, class long, own boolean")
    met = dealt.groupBy("cell").agg(F.count("*").alias("members"), F.bool_or("own").alias("used")).filter("used and members > 1")
    # A cell of several blocks is compared block by block, each pair of blocks in a group of its own.
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    visits = (
        dealt.join(met.select("cell", blocks.alias("blocks")), "cell")
        .select("cell", "class", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("cell", "class", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "mine")
    )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _whole_groups(batches):
            for part in _by_length(groups, 7):
                yield _compare_groups(part, lattice, cosine)

    group = ["cell", "low", "high"]
    met_rows = visits.join(classes.select("class", "label", "copies", "vector"), "class").select(*group, "mine", "class", "label", "copies", "vector")
    found = run.save(
        met_rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(meet, "class long, links long, root long"), "links")
    counts = found.groupBy("class").agg(F.sum("links").alias("links"))
    groups = connected_components(found.filter("class <> root").select(F.col("class").alias("a"), F.col("root").alias("b")), run)
    groups = groups.withColumnRenamed("node", "class").join(classes.select("class", "first"), "class")
    least = groups.groupBy("root").agg(F.min("first").alias("least"))
    linked = counts.join(groups.join(least, "root").select("class", "least"), "class", "left")
    named = classes.join(linked, "class", "left").select(
        *same, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("least", "first").alias("component"))
    return prints.select("key", *same).join(named, same, "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "key").alias("component_id"))


def _by_length(batch: pa.RecordBatch, vector: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, for each length of the vectors in column number ``vector``."""
    lengths = pc.list_value_length(batch.column(vector)).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield batch.take(pa.array(np.flatnonzero(lengths == length)))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows in batches that never cut a group (rows equal in the first three columns)."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
        starts = np.flatnonzero((keys != np.c_[keys[:, :1] if last is None else last, keys[:, :-1]]).any(axis=0))
        last = keys[:, -1:]
        if len(starts):
            yield pa.concat_batches([*held, batch.slice(0, starts[-1])])
            held, batch = [], batch.slice(starts[-1])
        held.append(batch)
    if held:
        yield pa.concat_batches(held)


def _compare_groups(rows: pa.RecordBatch, lattice: Lattice, cosine: float) -> pa.RecordBatch:
    """Links and roots of the members of every group in ``rows``; members without a link are left out."""
    cell, low, high, mine, ids, labels, copies = (rows.column(i).to_numpy() for i in range(7))
    units = unit_rows(rows.column(7))
    cells = lattice.cells(units, labels)
    sides = np.where(low == high, 2, np.where(mine == low, 0, 1))
    cuts = [0, *(np.flatnonzero((np.diff(cell) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1).tolist(), len(cell)]
    out = [(np.zeros(0, np.int64),) * 3]
    for start, end in zip(cuts, cuts[1:]):
        part = slice(start, end)
        links, root = compare(units[part], cells[part], cell[start], copies[part], sides[part], cosine)
        some = np.flatnonzero(links)
        out.append((ids[part][some], links[some], ids[part][root[some]]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["class", "links", "root"])
