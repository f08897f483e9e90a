"""Alpha selection by expanding-window cross-validation, and the refit model.

One history serves any number of runs. A run trains on the rows before its own
day, so the histories of several runs overlap almost wholly; they are cut where
the rows are, instead of being copied per run. Spark brings the rows of a series
together: one per quarter-hour of one site, whatever the fleet's size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarcast.constants import ALPHAS, DROP_LAST_ROWS, FEATURES, N_FOLDS, TARGET, TRAIN_FRACTION
from solarcast.functions.time import before_day_rows
from solarcast.operators.features import complete_features
from solarcast.operators.lasso import REFIT_FOLD, fit_schema, model_rows, moment_solver
from solarcast.session import ship_package

# Rows of whole series that are fitted together; the solver works on all their problems at once.
ROWS_AT_ONCE = 200_000

_NUMBERS = pa.list_(pa.float64())


def history_columns(view: DataFrame, run_days: Sequence[dt.date], keys: Sequence[str],
                    features: Sequence[str] = FEATURES, target: str = TARGET) -> DataFrame:
    """What training reads of ``view``: the rows before the last run, as doubles.

    A column that differs between runs is an array with one value per run.
    """
    rows = before_day_rows(view, "ts", max(run_days))
    listed = {f.name for f in view.schema if isinstance(f.dataType, T.ArrayType)}
    single = [c for c in (*features, target) if c not in listed]
    rows = rows.filter(complete_features(single, None))
    kind = lambda c: "array<double>" if c in listed else "double"
    return rows.select(*keys, "ts", *[F.col(c).cast(kind(c)).alias(c) for c in (*features, target)])


def training_blocks(n: int) -> list[int]:
    """Where the fold blocks of a history of ``n`` rows start, and where the last one ends; none below six training rows.

    The first block takes what is left over by the five test blocks of equal size.
    """
    m = int(np.floor(TRAIN_FRACTION * n))
    size = m // (N_FOLDS + 1)
    return [0, *range(m - N_FOLDS * size, m + 1, size)] if size > 0 else []


def _training_rows(rows: pa.Table, run_days: Sequence[dt.date], columns: Sequence[str],
                   drop_last: int) -> Iterator[tuple[dt.date, np.ndarray, list[int]]]:
    """Each run's usable rows of one series in time order, a column per variable, and their blocks."""
    ts = rows["ts"].to_numpy().astype("datetime64[us]")
    order = np.argsort(ts, kind="stable")
    ts = ts[order]
    values, known = [], []
    for c in columns:
        cells = rows[c].combine_chunks()
        cells = cells.flatten() if pa.types.is_list(cells.type) else cells
        shape = (len(ts), -1)
        values.append(cells.to_numpy(zero_copy_only=False).reshape(shape)[order])
        known.append(cells.is_valid().to_numpy(zero_copy_only=False).reshape(shape)[order])
    shared = all(v.shape[1] == 1 for v in values)
    table = np.column_stack([v[:, 0] for v in values]) if shared else None
    for i, day in enumerate(run_days):
        end = np.searchsorted(ts, np.datetime64(day, "us"))
        if shared:
            seen = table[:end]
        else:
            own = lambda parts: np.column_stack([p[:end, i if p.shape[1] > 1 else 0] for p in parts])
            seen = own(values)[own(known).all(axis=1)]
        blocks = training_blocks(len(seen) - drop_last)
        if blocks:
            yield day, seen, blocks


def _whole_series(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Sorted rows in tables that hold whole series, and where each series starts and the last one ends."""
    held, size = [], 0

    def cut() -> tuple[pa.Table, list[int]]:
        rows = pa.Table.from_batches(held)
        new = np.zeros(max(size - 1, 0), dtype=bool)
        for c in keys:
            ids = rows[c].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
            new |= ids[1:] != ids[:-1]
        return rows, [0, *(np.flatnonzero(new) + 1).tolist(), size]

    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= ROWS_AT_ONCE:
            rows, starts = cut()
            if len(starts) > 2:  # the last series may go on in the next batch
                yield rows.slice(0, starts[-2]), starts[:-1]
                held = rows.slice(starts[-2]).to_batches()
                size -= starts[-2]
    if size:
        yield cut()


def _block_moments(seen: np.ndarray, blocks: list[int]) -> list[dict]:
    upper = np.triu_indices(seen.shape[1])
    rows, starts = seen[:blocks[-1]], blocks[:-1]
    sums, low, high = (f.reduceat(rows, starts, axis=0) for f in (np.add, np.minimum, np.maximum))
    products = [(part.T @ part)[upper] for part in (rows[start:end] for start, end in zip(blocks, blocks[1:]))]
    return [{"block": i, "n": blocks[i + 1] - blocks[i], "sums": sums[i], "products": products[i], "low": low[i, :-1],
             "high": high[i, :-1]} for i in range(len(starts))]


def _fold_errors(seen: np.ndarray, blocks: list[int], fit) -> np.ndarray | None:
    """Mean absolute error of each alpha on the fold's test block; the refit has none."""
    if fit.fold == REFIT_FOLD:
        return None
    part = seen[blocks[fit.fold + 1]:blocks[fit.fold + 2]]
    predicted = fit.intercept + (part[:, :-1] - fit.mean) / fit.scale @ np.array(fit.coefs).T
    return np.abs(part[:, -1:] - predicted).mean(axis=0)


def fold_fits(history: DataFrame, run_days: Sequence[dt.date], keys: Sequence[str], alphas: Sequence[float] = ALPHAS,
              features: Sequence[str] = FEATURES, target: str = TARGET, drop_last: int = DROP_LAST_ROWS) -> DataFrame:
    """All fits of the search: five folds and the refit, every alpha, per series and run (``as_of``).

    ``maes`` has each alpha's mean absolute error on the fold's test block, not
    night-masked. Only series with at least six training rows are fitted. A
    series is fitted and tested where its rows are, so the history is shuffled once.
    """
    solve = moment_solver(["run"], len(features), alphas, True)
    schema = fit_schema([*[history.schema[c] for c in keys], T.StructField("as_of", T.DateType())]).add("maes", T.ArrayType(T.DoubleType()))

    def fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in _whole_series(batches, keys):
            runs = [(start, *run) for start, end in zip(starts, starts[1:])
                    for run in _training_rows(rows.slice(start, end - start), run_days, (*features, target), drop_last)]
            asked = pd.DataFrame({"run": range(len(runs)), "blocks": [_block_moments(seen, blocks) for _, _, seen, blocks in runs]})
            for made in solve([asked]):
                of = [runs[i] for i in made["run"]]
                own = {c: rows[c].take(pa.array([run[0] for run in of], pa.int64())) for c in keys}
                yield from pa.table(own | {
                    "as_of": pa.array([run[1] for run in of], pa.date32()),
                    "fold": pa.array(made["fold"], pa.int32()),
                    "n_train": pa.array(made["n_train"], pa.int64()),
                    "intercept": pa.array(made["intercept"], pa.float64()),
                    "mean": pa.array(made["mean"], _NUMBERS),
                    "scale": pa.array(made["scale"], _NUMBERS),
                    "coefs": pa.array(made["coefs"], pa.list_(_NUMBERS)),
                    "maes": pa.array([_fold_errors(run[2], run[3], fit) for run, fit in zip(of, made.itertuples())], _NUMBERS),
                }).to_batches()

    ship_package(history.sparkSession)  # the functions run in Python workers
    n_parts = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = history.repartition(n_parts, *(keys or [F.lit(0)])).sortWithinPartitions(*keys, "ts")
    return together.mapInArrow(fits, schema)


def cv_scores(fits: DataFrame, keys: Sequence[str], alphas: Sequence[float] = ALPHAS) -> DataFrame:
    """Mean absolute error per (keys, alpha, fold) on each fold's test block.

    ``mean_mae`` is the plain mean of the series' fold errors for that alpha.
    """
    grid = F.array(*[F.lit(float(a)) for a in alphas])
    long = fits.filter(F.col("fold") < REFIT_FOLD).select(*keys, "fold", F.posexplode("maes").alias("alpha_index", "mae"))
    by_alpha = Window.partitionBy(*keys, "alpha_index")
    return long.withColumn("mean_mae", F.avg("mae").over(by_alpha)).select(
        *keys, "alpha_index", grid[F.col("alpha_index")].alias("alpha"), "fold", "mae", "mean_mae"
    )


def best_alpha(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series the alpha with the lowest mean error; exact ties go to the earlier grid entry."""
    best = scores.groupBy(*keys).agg(
        F.min(F.struct("mean_mae", "alpha_index", "alpha")).alias("_b")
    )
    return best.select(
        *keys,
        F.col("_b.alpha_index").alias("alpha_index"),
        F.col("_b.alpha").alias("alpha"),
        F.col("_b.mean_mae").alias("mean_mae"),
    )


def tuned_models(fits: DataFrame, best: DataFrame, keys: Sequence[str],
                 features: Sequence[str] = FEATURES) -> DataFrame:
    """The refit on all training rows at each series' chosen alpha."""
    keys = list(keys)
    refit = fits.filter(F.col("fold") == REFIT_FOLD).join(best.select(*keys, "alpha_index", "alpha"), keys)
    return model_rows(refit, keys, F.col("alpha_index"), F.col("alpha"), features)


def coefficient_rows(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (keys, feature): position, standardised coefficient and whether it survives."""
    return models.select(
        *keys,
        "alpha",
        F.posexplode(F.arrays_zip("features", "coef")).alias("_i", "_fc"),
    ).select(
        *keys,
        (F.col("_i") + 1).cast("int").alias("position"),
        F.col("_fc.features").alias("feature"),
        "alpha",
        F.col("_fc.coef").alias("coef"),
        (F.col("_fc.coef") != 0).alias("kept"),
    )
