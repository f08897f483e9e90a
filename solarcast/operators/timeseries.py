"""Positional operators on each series: numbering, the chronological split and folds.

Positions are computed without sorting a whole series in one task: rows are
numbered within (series, day), and each day is offset by the cumulative row
count of the series' earlier days. The only window over a whole series runs on
the per-day counts, one row per day. A site whose series holds a large share
of all rows is therefore spread over as many tasks as it has days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarcast.constants import (
    DROP_LAST_ROWS,
    FEATURES,
    N_FOLDS,
    SITE_KEYS,
    TARGET,
    TRAIN_FRACTION,
    VALIDATION_FRACTION,
)
from solarcast.operators.features import complete_features
from solarcast.functions.time import before_day_rows, day_lit, day_of, in_day, midnight, shift_day

SPLIT_TRAIN, SPLIT_VALIDATION, SPLIT_TEST = "train", "validation", "test"


def number_rows(
    df: DataFrame,
    keys: Sequence[str] = SITE_KEYS,
    order: str = "ts",
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add ``pos`` (0-based position by ``order`` within ``keys``) and ``n`` (series length)."""
    keys = list(keys)
    base = df.withColumn("_day", day_of(order))
    in_day_order = [F.col(order).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_break]]
    numbered = base.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*keys, "_day").orderBy(*in_day_order))
    )
    daily = numbered.groupBy(*keys, "_day").agg(F.count("*").alias("_cnt"))
    series = Window.partitionBy(*keys)
    before = series.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = daily.select(
        *keys,
        "_day",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(series).alias("n"),
    )
    return (
        numbered.join(offsets, [*keys, "_day"])
        .withColumn("pos", (F.col("_offset") + F.col("_rn") - 1).cast("long"))
        .withColumn("n", F.col("n").cast("long"))
        .drop("_day", "_rn", "_offset")
    )


def history_rows(view: DataFrame, as_of) -> DataFrame:
    """Rows before 00:00 of the run date; today's target is still incomplete."""
    return before_day_rows(view, "ts", as_of)


def split_label(pos="pos", n="n"):
    """'train' below floor(0.8 n), 'validation' below floor(0.9 n), else 'test'."""
    p, cnt = F.col(pos), F.col(n)
    return (
        F.when(p < F.floor(F.lit(TRAIN_FRACTION) * cnt), F.lit(SPLIT_TRAIN))
        .when(p < F.floor(F.lit(VALIDATION_FRACTION) * cnt), F.lit(SPLIT_VALIDATION))
        .otherwise(F.lit(SPLIT_TEST))
    )


def split_rows(
    view: DataFrame,
    as_of,
    keys: Sequence[str] = SITE_KEYS,
    drop_last: int = DROP_LAST_ROWS,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
) -> DataFrame:
    """History rows labelled train, validation or test, with fold blocks for training rows.

    Rows before the run date with a NULL target or feature are dropped, then the
    last ``drop_last`` rows of each series. Adds ``pos``, ``n`` (rows left),
    ``split``, ``m`` (training rows) and ``block``: the expanding-window block
    of a training row (0 for the first, 1..5 for the five test blocks of equal
    size ``m div 6``; every training row is in block 0 when ``m < 6``).
    """
    usable = history_rows(view, as_of).filter(complete_features(features, target))
    return _label_rows(number_rows(usable, keys), drop_last)


def split_runs(
    view: DataFrame,
    run_days: Sequence[dt.date],
    keys: Sequence[str] = SITE_KEYS,
    drop_last: int = DROP_LAST_ROWS,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
) -> DataFrame:
    """``split_rows`` for several runs at once, told apart by ``as_of``.

    A row has the same position in every run's history, so rows are numbered
    once and repeated per run only afterwards.
    """
    usable = history_rows(view, max(run_days)).filter(complete_features(features, target))
    seen = [F.struct(day_lit(d).alias("as_of"), F.count_if(F.col("ts") < midnight(d)).alias("n")) for d in run_days]
    runs = usable.groupBy(*keys).agg(F.array(*seen).alias("_runs"))
    numbered = number_rows(usable, keys).drop("n").join(runs, list(keys))
    repeated = numbered.select("*", F.inline("_runs")).drop("_runs")
    return _label_rows(repeated.filter(F.col("pos") < F.col("n")), drop_last)


def _label_rows(numbered: DataFrame, drop_last: int) -> DataFrame:
    kept = numbered.filter(F.col("pos") < F.col("n") - drop_last).withColumn(
        "n", F.col("n") - drop_last
    )
    m = F.floor(F.lit(TRAIN_FRACTION) * F.col("n")).cast("long")
    t = (F.col("m") / (N_FOLDS + 1)).cast("long")
    first = F.col("m") - N_FOLDS * F.col("_t")
    labelled = kept.withColumn("split", split_label()).withColumn("m", m).withColumn("_t", t)
    block = (
        F.when(F.col("split") != SPLIT_TRAIN, F.lit(None))
        .when((F.col("_t") == 0) | (F.col("pos") < first), F.lit(0))
        .otherwise(((F.col("pos") - first) / F.col("_t")).cast("int") + 1)
    )
    return labelled.withColumn("block", block.cast("int")).drop("_t")


def expanding_folds(split: DataFrame, keys: Sequence[str] = SITE_KEYS) -> DataFrame:
    """Fold membership of training rows: one row per (keys, fold, ts) with a role.

    Fold f trains on blocks 0..f and tests on block f + 1, so the training
    window expands and always precedes its test block. Series with fewer than
    six training rows get no folds.
    """
    train = split.filter((F.col("split") == SPLIT_TRAIN) & (F.col("m") >= N_FOLDS + 1))
    first_fold = F.greatest(F.col("block") - 1, F.lit(0))
    exploded = train.withColumn("fold", F.explode(F.sequence(first_fold, F.lit(N_FOLDS - 1))))
    role = F.when(F.col("fold") == F.col("block") - 1, F.lit("test")).otherwise(F.lit("train"))
    return exploded.select(*keys, F.col("fold").cast("int"), "ts", "pos", role.alias("role"))


def load_counts(view: DataFrame, as_of, drop_last: int = DROP_LAST_ROWS) -> DataFrame:
    """Per site: rows loaded, for tomorrow, of history, dropped for NULLs, and entering the split."""
    hist = F.col("ts") < midnight(as_of)
    counts = view.groupBy("site_id").agg(
        F.count("*").alias("n_loaded"),
        F.count_if(in_day("ts", shift_day(as_of, 1))).alias("n_tomorrow"),
        F.count_if(hist).alias("n_history"),
        F.count_if(hist & ~complete_features()).alias("n_null_dropped"),
    )
    return counts.withColumn(
        "n_split",
        F.greatest(
            F.col("n_history") - F.col("n_null_dropped") - F.lit(drop_last), F.lit(0)
        ).cast("long"),
    )


def forecast_day_check(view: DataFrame, sites: DataFrame, as_of) -> DataFrame:
    """Per site in the register: rows for tomorrow, rows of history, and readiness.

    A site is ready when it has at least one feature row for tomorrow; a
    partial day passes. Sites missing from the view have zero counts.
    """
    counts = view.groupBy("site_id").agg(
        F.count_if(in_day("ts", shift_day(as_of, 1))).alias("n_rows"),
        F.count_if(F.col("ts") < midnight(as_of)).alias("n_history"),
    )
    out = sites.select("site_id").distinct().join(counts, "site_id", "left")
    return out.select(
        "site_id",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_history", F.lit(0)).cast("long").alias("n_history"),
        (F.coalesce("n_rows", F.lit(0)) > 0).alias("ready"),
    )
