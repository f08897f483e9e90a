"""Jobs exposing each step of training: split, folds, scaler, fits, search and accuracy."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.constants import FEATURES, SITE_KEYS, SNAPSHOT_DATE
from solarcast.operators import lasso, tuning
from solarcast.operators import timeseries as tsr
from solarcast.plans.features import materialized_view
from solarcast.plans.inputs import feature_view
from solarcast.plans.run import Run
from solarcast.plans.training import Training, holdout_metrics, holdout_predictions as _holdout, train


def _split(spark, tables_dir, as_of):
    return tsr.split_rows(feature_view(spark, tables_dir), as_of, SITE_KEYS)


def chronological_split(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """History rows per site labelled train, validation or test in time order."""
    return _split(spark, tables_dir, as_of).select("site_id", "ts", "pos", "n", "split")


def expanding_folds(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Training rows per site assigned to five expanding-window folds."""
    return tsr.expanding_folds(_split(spark, tables_dir, as_of), SITE_KEYS)


def _train_rows(spark, tables_dir, as_of):
    return _split(spark, tables_dir, as_of).filter(F.col("split") == tsr.SPLIT_TRAIN)


def standardize(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Per site and feature: training mean and population deviation (1 where 0)."""
    rows = _train_rows(spark, tables_dir, as_of)
    aggs = [F.count("*").alias("n")]
    for i, c in enumerate(FEATURES):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_pop(x).alias(f"_s{i}"), F.min(x).alias(f"_l{i}"), F.max(x).alias(f"_h{i}")]
    wide = rows.groupBy("site_id").agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"_m{i}").alias("mean"),
            F.when(F.col(f"_l{i}") == F.col(f"_h{i}"), F.lit(1.0)).otherwise(F.col(f"_s{i}")).alias("scale"),
        )
        for i, c in enumerate(FEATURES)
    ]
    return wide.select("site_id", "n", F.inline(F.array(*entries))).select(
        "site_id", "feature", "n", "mean", "scale"
    )


def lasso_fit(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE, alpha: float = 1.0) -> DataFrame:
    """One Lasso model per site at ``alpha`` on all its training rows."""
    return lasso.lasso_fit(_train_rows(spark, tables_dir, as_of), SITE_KEYS, alpha)


def global_lasso_fit(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE,
                     alpha: float = 1.0) -> DataFrame:
    """One Lasso model over the pooled training rows of every site.

    The pooled moments are one global aggregate (partial per partition,
    merged once), so the fit costs one pass over the rows however large the
    fleet is.
    """
    return lasso.lasso_fit(_train_rows(spark, tables_dir, as_of), [], alpha)


def _training(spark, tables_dir, as_of) -> Training:
    run = Run(spark, "training")
    return train(materialized_view(spark, tables_dir, run), as_of, SITE_KEYS, run=run)


def alpha_grid_search(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Cross-validated MAE per site, alpha and fold, with the per-alpha mean."""
    return _training(spark, tables_dir, as_of).scores.select("site_id", "alpha", "fold", "mae", "mean_mae")


def best_alpha(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Per site the alpha with the lowest mean cross-validated MAE."""
    return _training(spark, tables_dir, as_of).best.select("site_id", "alpha", "mean_mae")


def site_models(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE,
                out_path: str | None = None) -> DataFrame:
    """The tuned and refitted model per site, written as the model table."""
    run = Run(spark, "site_models", out_path)
    view = materialized_view(spark, tables_dir, run)
    models = train(view, as_of, SITE_KEYS, run=run).models
    return run.save(models, "models")


def coefficient_report(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Each site's refit coefficients per feature, in standardised units."""
    return tuning.coefficient_rows(_training(spark, tables_dir, as_of).models, SITE_KEYS)


def holdout_predictions(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Validation and test rows scored by the refit model, night-masked."""
    preds = _holdout(_training(spark, tables_dir, as_of))
    return preds.select("site_id", "ts", "split", "actual", "prediction", "error")


def train_and_validate(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE,
                       out_path: str | None = None) -> DataFrame:
    """Split, tune, refit and score per site; writes the model and CV-score tables.

    The feature table, the labelled history and the fits are written to the
    run folder first, so the search, the refit and the holdout scoring all
    start from stored rows.
    """
    run = Run(spark, "train_and_validate", out_path)
    view = materialized_view(spark, tables_dir, run)
    training = train(view, as_of, SITE_KEYS, run=run)
    models = run.save(training.models, "models")
    training = replace(training, models=models)
    return run.save(holdout_metrics(training), "metrics")


def _test_rows_with_features(spark, tables_dir, as_of):
    preds = _holdout(_training(spark, tables_dir, as_of)).filter(F.col("split") == tsr.SPLIT_TEST)
    return preds


def error_by_condition(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Test-split error per weather condition code over all sites."""
    preds = _test_rows_with_features(spark, tables_dir, as_of)
    return preds.groupBy("weather_condition_text").agg(
        F.count("*").alias("n_rows"), F.avg(F.abs("error")).alias("mae"), F.avg("error").alias("bias")
    )


def error_by_hour(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Test-split error per hour of day over all sites, with night-masked counts."""
    preds = _test_rows_with_features(spark, tables_dir, as_of)
    return preds.groupBy(F.hour("ts").alias("hour")).agg(
        F.count("*").alias("n_rows"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg("error").alias("bias"),
        F.count_if(F.col("sun_elevation_deg") <= 0).alias("n_masked"),
    )
