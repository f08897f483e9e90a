"""Whitening of embedding vectors by shifted Cholesky QR.

Vectors come as whole numbers (``fixed_point``), so their sums, and with them
the centre, are exact. The centred rows are never stored in orthogonal form:
each pass sends them through the triangular factors found so far and adds up
their Gram matrix, one per task; its Cholesky factor is the next factor. The
first factor is shifted, which keeps it safe for rows in almost fewer
dimensions than they have entries. The factors' product R has the singular
values and right singular vectors of the centred rows, which are the
deviations and directions of their components.

Odd input: vectors that are NULL, empty or hold NULL, non-finite or huge
entries are left out, as are vectors whose length is not the most frequent one;
repeated rows count each time; directions in which the rows do not vary give no
component; without such a direction (one row, or an empty table) no row is returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarcast.llm.texts import column
from solarcast.plans.run import Run

# Tasks that add up the other tasks' matrices before the driver adds up theirs.
ADDING_TASKS = 8
# Entries beyond this many steps are not counted exactly.
LARGEST = 2.0**52
# Directions with a smaller share of the largest deviation are rounding errors.
NEGLIGIBLE = 1e-10
_LOW = (1 << 26) - 1


@dataclass
class Whitening:
    """A fitted transformation of whole-number vectors."""

    n: int                   # vectors that it was fitted to
    centre: np.ndarray       # their mean, rounded to whole numbers
    rest: np.ndarray         # their sum minus n times ``centre``
    components: np.ndarray   # a unit vector per row, by falling variance
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0  # of the whitened vectors' covariance

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) - self.rest / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Per vector the exact sum of ``(n * x - sum)**2``; None where it is no 64-bit number."""
        steps = x - self.centre
        bound = self.n * (float(np.abs(steps).max(initial=0)) + 1)
        if x.shape[1] * bound**2 < 2.0**62:
            return ((self.n * steps - self.rest) ** 2).sum(axis=1).tolist()
        exact = [int(((self.n * row.astype(object) - self.rest) ** 2).sum()) for row in steps]
        return [v if v < 1 << 63 else None for v in exact]


def fixed_point(rows: DataFrame, vector: str, scale: int, offset: int, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and ``levels``: each entry's ``floor(scale * entry) + offset``, for usable vectors."""
    entry = lambda c: c.cast("double") * scale
    usable = F.forall(column(vector), lambda c: F.coalesce(F.abs(entry(c)) < LARGEST, F.lit(False)))
    levels = F.transform(column(vector), lambda c: F.floor(entry(c)) + F.lit(offset).cast("long"))
    return rows.filter(usable & (F.size(column(vector)) > 0)).select(*[column(c) for c in keep], levels.alias("levels"))


def _matrix(levels: pa.Array) -> np.ndarray:
    flat = levels.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(levels), -1)


def _add_up(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum over all vectors of a matrix that ``measure`` takes from a batch of them."""
    row = lambda m: pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(m).tobytes()], pa.binary())], ["part"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                made = measure(_matrix(batch.column(0)))
                total = made if total is None else total + made
        if total is not None:
            yield row(total)

    kind = measure(np.zeros((0, 1), np.int64)).dtype
    flat = lambda cells: sum(np.frombuffer(c, kind) for c in cells)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = [flat(batch.column(0).to_pylist()) for batch in batches if batch.num_rows]
        if cells:
            yield row(sum(cells))

    merged = rows.select("levels").mapInArrow(parts, "part binary").repartition(ADDING_TASKS).mapInArrow(merge, "part binary")
    found = [r["part"] for r in merged.collect()]
    return flat(found) if found else None


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows @ inverse(factor)`` for an upper triangular factor, one column after the other."""
    out = np.empty_like(rows)
    for j in range(factor.shape[0]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def triangular_factor(gram: Callable[[list[np.ndarray]], np.ndarray], n: int) -> np.ndarray:
    """The factor R of the rows behind ``gram``, which gives their Gram matrix after division by factors.

    A tiny multiple of the identity counts as further rows, so that R exists
    for rows of any rank; its share in R is far below ``NEGLIGIBLE``.
    """
    factors: list[np.ndarray] = []
    product = guard = None
    while True:
        g = gram(factors)
        if guard is None:
            size = len(g)
            if not np.trace(g):
                return g
            guard, product = np.eye(size) * 1e-13 * np.sqrt(np.trace(g)), np.eye(size)
        g = g + guard.T @ guard
        done = np.abs(g - np.eye(size)).max() < 1e-7
        spread = np.linalg.eigvalsh(g)
        rows = n if not factors else 1
        safe = factors and spread[0] > 1e-8 * spread[-1]
        shift = 0.0 if safe else 11 * (rows * size + size * (size + 1)) * np.finfo(float).eps / 2 * spread[-1]
        factor = np.linalg.cholesky(g + shift * np.eye(size)).T
        product, guard = factor @ product, solve_rows(guard, factor)
        factors.append(factor)
        if done:
            return product


def fit(rows: DataFrame, components: int = 32) -> Whitening | None:
    """The whitening of all vectors ``levels`` of ``rows``, which all have the same length."""
    sums = _add_up(rows, lambda x: np.stack([x >> 26, x & _LOW, np.ones_like(x)]).sum(axis=1))
    if sums is None:
        return None
    high, low, counts = sums.reshape(3, -1).astype(object)
    n, total = int(counts[0]), high * (1 << 26) + low
    centre = np.array([(2 * t + n) // (2 * n) for t in total], np.int64)
    rest = np.array([t - n * int(c) for t, c in zip(total, centre)], np.int64)
    size = len(centre)
    model = Whitening(n, centre, rest, np.eye(size), np.ones(size), 0.0)

    def gram(factors: list[np.ndarray]) -> np.ndarray:
        def measure(x: np.ndarray) -> np.ndarray:
            if not len(x):
                return np.zeros(0)
            y = model.centred(x)
            for factor in factors:
                y = solve_rows(y, factor)
            return y.T @ y

        return _add_up(rows, measure).reshape(size, size)

    _, deviations, directions = np.linalg.svd(triangular_factor(gram, n))
    kept = min(components, int((deviations > NEGLIGIBLE * deviations[0]).sum()))
    if not kept:
        return None
    variances = deviations**2 / n
    model = Whitening(n, centre, rest, directions[:kept], variances[:kept], float(variances.sum()))
    covariance = _add_up(rows, lambda x: model.whitened(x).T @ model.whitened(x) if len(x) else np.zeros(0)).reshape(kept, kept) / n
    model.identity_error = float(np.abs(covariance - np.eye(kept)).max())
    return model


def whiten(rows: DataFrame, model: Whitening, keep: list[str]) -> DataFrame:
    """Columns ``keep``, each vector's ``deviation`` and its entries along the components, ``whitened``."""
    source = rows.select(*[column(c) for c in keep], "levels")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(len(keep))) if batch.num_rows else np.zeros((0, len(model.centre)), np.int64)
            flat = model.whitened(x)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * flat.shape[1], flat.ravel())
            arrays = [*batch.columns[:len(keep)], pa.array(model.deviations(x), pa.int64()), lists]
            yield pa.RecordBatch.from_arrays(arrays, [*keep, "deviation", "whitened"])

    new = T.StructType.fromDDL("deviation long, whitened array<double>")
    return source.mapInArrow(run, T.StructType([*[source.schema[c] for c in keep], *new.fields]))


def usual_length(rows: DataFrame, run: Run, name: str = "levels") -> DataFrame:
    """``rows`` written, without vectors whose length is not the most frequent one (of ties, the largest)."""
    saved = run.save(rows, name)
    lengths = saved.groupBy(F.size("levels").alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    return saved if usual is None else saved.filter(F.size("levels") == usual["length"])
