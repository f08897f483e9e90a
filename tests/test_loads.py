"""Repeated loads, interrupted swaps, streams over folders, and replaced reports."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from solarcast.operators import lasso
from solarcast.operators.metrics import regression_metrics
from solarcast.plans import publish
from solarcast.plans.features import NoSiteReady, materialized_view, require_ready
from solarcast.plans.resume import check_settings
from solarcast.plans.run import Run
from solarcast.plans.training import holdout_metrics, holdout_predictions, train
from solarcast.sources import report_store as rs

from .conftest import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def logs(spark):
    """The reading log cut into three folders of several files, and the whole log."""
    whole = data_dir("sf0.001")
    log = spark.read.parquet(f"{whole}/pv_quarters.parquet")
    parts = []
    for k in range(3):
        folder = tempfile.mkdtemp(prefix="solarcast-log-")
        log.filter(F.pmod(F.xxhash64("inverter_id", "ts", "recorded_at"), F.lit(3)) == k).repartition(3).write.parquet(
            f"{folder}/pv_quarters.parquet")
        parts.append(folder)
    return parts, whole


def test_constant_features_have_scale_one_and_no_coefficient(spark):
    rows = spark.range(5000, numPartitions=7).select(
        F.lit(1).alias("site_id"), F.lit(48.7).alias("a"), (F.col("id") % 13).cast("double").alias("b"),
        ((F.col("id") % 13) * 3.0 + 1).alias("y"))
    model = lasso.lasso_fit(rows, ["site_id"], 0.1, ["a", "b"], "y").first()
    assert model["scale"][0] == 1.0 and model["coef"][0] == 0.0 and model["coef"][1] > 0
    flat = rows.select("site_id", F.col("a").alias("actual"), (F.col("a") + 1).alias("prediction"))
    assert regression_metrics(flat, ["site_id"]).first()["r2"] == 0.0


def test_unverified_solution_is_an_error():
    import numpy as np

    with pytest.raises(ArithmeticError):
        lasso.feature_sign_search(np.eye(2), np.array([3.0, 2.0]), 0.1, max_steps=1)


@pytest.fixture(scope="module")
def view(spark):
    return materialized_view(spark, data_dir("sf0.001"), Run(spark, "shared-view"))


def test_a_report_rewritten_without_rows_is_empty(spark, view):
    store, day = Run(spark, "store").table_path("reports"), dt.date(2025, 6, 20)
    rows = rs.report_rows(view.limit(5), "Utfall", day)
    for kind in ("Utfall", "Prediction"):
        rs.write_reports(rows.withColumn("kind", F.lit(kind)), store, [(kind, day)])
    rs.write_reports(rows.limit(0), store, [("Utfall", day)])
    assert {r["kind"]: r["n_rows"] for r in rs.catalog(rs.read_store(spark, store)).collect()} == {"Prediction": 5}


def test_resuming_with_other_settings_is_refused(spark):
    run = Run(spark, "settings")
    check_settings(spark, run, "2025-06-29", 8)
    check_settings(spark, run, "2025-06-29", 8)
    with pytest.raises(ValueError):
        check_settings(spark, run, "2025-06-29", 2)


def test_other_feature_lists_are_trained_scored_and_published(spark, view):
    features = ["sun_elevation_deg", "weather_cloud_pct"]
    training = train(view, "2025-06-29", features=features, drop_last=0)
    predicted = holdout_predictions(training).filter("split = 'test' and prediction is not null").toPandas()
    site = int(predicted["site_id"].iloc[0])
    error = predicted[predicted["site_id"] == site]["error"].abs().mean()
    metrics = holdout_metrics(training).filter((F.col("site_id") == site) & (F.col("split") == "Test")).first()
    assert metrics["mae"] == pytest.approx(error)
    assert len(training.models.first()["coef"]) == 2
    sites = spark.read.parquet(f"{data_dir('sf0.001')}/sites.parquet")
    assert publish.publish_forecast(spark, view, sites, "2025-06-29", Run(spark, "two"), features=features).forecast.count() > 0


def test_no_ready_site_is_an_error(spark):
    with pytest.raises(NoSiteReady):
        require_ready(spark.createDataFrame([(1, False)], "site_id long, ready boolean"))
