"""Per-series training: split, cross-validated alpha search, refit and holdout accuracy."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.constants import ALPHAS, DROP_LAST_ROWS, FEATURES, SITE_KEYS, TARGET
from solarcast.functions.solar import night_mask
from solarcast.functions.time import to_date_value
from solarcast.operators import tuning
from solarcast.operators.lasso import predict
from solarcast.operators.metrics import regression_metrics
from solarcast.operators.timeseries import SPLIT_TEST, SPLIT_VALIDATION, split_rows
from solarcast.plans.run import Run


@dataclass
class Training:
    """Results of one training, by series, or by run (``as_of``) and series."""

    keys: list
    split: DataFrame | None  # history rows with pos, n, split, m, block; computed when used
    fits: DataFrame    # every (keys, fold) fit, all alphas
    scores: DataFrame  # cross-validation error per (keys, alpha, fold)
    best: DataFrame    # chosen alpha per series
    models: DataFrame  # the refit model per series
    features: Sequence[str] = FEATURES


def train_runs(view: DataFrame, run_days: Sequence[dt.date], keys: Sequence[str] = SITE_KEYS, alphas: Sequence[float] = ALPHAS,
               features: Sequence[str] = FEATURES, target: str = TARGET, run: Run | None = None,
               drop_last: int = DROP_LAST_ROWS) -> Training:
    """Train one model per series and run, each on the history before the day of its run.

    Columns of ``view`` that the runs saw differently hold an array with each
    run's value. The history is read where it is, not copied per run. Series
    with fewer than six training rows cannot be cross-validated and get no
    model. ``drop_last`` rows at the end of each history are left out.
    """
    series, keys = list(keys), ["as_of", *keys]
    run = run or Run(view.sparkSession, "training")
    history = tuning.history_columns(view, run_days, series, features, target)
    # The fits (a few rows per series) feed both the search and the refit;
    # writing them to the shared folder runs the solver once for both.
    fits = run.save(tuning.fold_fits(history, run_days, series, alphas, features, target, drop_last), "fits")
    scores = run.save(tuning.cv_scores(fits, keys, alphas), "cv_scores")
    fits = fits.drop("maes")
    best = tuning.best_alpha(scores, keys)
    return Training(keys, None, fits, scores, best, tuning.tuned_models(fits, best, keys, features), features)


def train(view: DataFrame, as_of, keys: Sequence[str] = SITE_KEYS, alphas: Sequence[float] = ALPHAS,
          features: Sequence[str] = FEATURES, target: str = TARGET, run: Run | None = None,
          drop_last: int = DROP_LAST_ROWS) -> Training:
    """Train one model per series on history before ``as_of``: ``train_runs`` for a single run."""
    made = train_runs(view, [to_date_value(as_of)], keys, alphas, features, target, run, drop_last)
    split = split_rows(view, as_of, keys, features=features, target=target, drop_last=drop_last)
    return Training(list(keys), split, *[t.drop("as_of") for t in (made.fits, made.scores, made.best, made.models)], features)


def score(rows: DataFrame, models: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES,
          out: str = "prediction") -> DataFrame:
    """Predict ``rows`` with their series' model, night mask applied.

    The model table has one small row per series; Spark broadcasts it when
    its measured size allows and otherwise shuffles both sides on the keys.
    """
    keys = list(keys)
    m = models.select(*keys, "intercept", "mean", "scale", "coef")
    raw = predict(features)
    return (
        rows.join(m, keys)
        .withColumn(out, night_mask(raw, "sun_elevation_deg"))
        .drop("intercept", "mean", "scale", "coef")
    )


def holdout_predictions(training: Training, target: str = TARGET) -> DataFrame:
    """Validation and test rows scored by the refit model, night-masked."""
    keys, features = training.keys, training.features
    rows = training.split.filter(F.col("split").isin(SPLIT_VALIDATION, SPLIT_TEST))
    scored = score(rows, training.models, keys, features)
    return scored.select(
        *keys,
        "ts",
        "split",
        F.col(target).cast("double").alias("actual"),
        "prediction",
        (F.col("prediction") - F.col(target)).alias("error"),
        "sun_elevation_deg",
        *[c for c in features if c != "sun_elevation_deg"],
    )


def holdout_metrics(training: Training, target: str = TARGET) -> DataFrame:
    """MAE, MSE and R^2 per series and split ('Validation', 'Test')."""
    keys = training.keys
    preds = holdout_predictions(training, target=target)
    label = F.when(F.col("split") == SPLIT_VALIDATION, F.lit("Validation")).otherwise(F.lit("Test"))
    metrics = regression_metrics(preds.withColumn("split", label), [*keys, "split"])
    return metrics.join(training.models.select(*keys, "alpha"), keys).select(
        *keys, "split", "alpha", "n_rows", "mae", "mse", "r2"
    )
