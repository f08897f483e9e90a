"""Plan shapes that matter at scale, read from ``explain``."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from pyspark.sql import functions as F

from solarcast.constants import SITE_KEYS
from solarcast.operators import lasso
from solarcast.operators import timeseries as tsr
from solarcast.operators import tuning
from solarcast.plans.features import materialized_view
from solarcast.plans.forecast import forecast_rows
from solarcast.plans.inputs import feature_view
from solarcast.plans.run import Run

from .conftest import data_dir


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_feature_view_runs_without_python_and_prunes_columns(spark):
    text = plan_text(feature_view(spark, data_dir("sf0.01")))
    assert "EvalPython" not in text and "PythonUDF" not in text
    scans = text.split("Scan parquet")[1:]
    sites_scan = [b for b in scans if "sites.parquet" in b][0]
    read_schema = [line for line in sites_scan.splitlines() if line.startswith("ReadSchema")][0]
    assert "price_area" in read_schema and "notes" not in read_schema and "site_name" not in read_schema


def test_history_filter_reaches_the_scan(spark):
    split = tsr.split_rows(feature_view(spark, data_dir("sf0.01")), "2025-06-29", SITE_KEYS)
    text = plan_text(split)
    assert "PushedFilters" in text and "LessThan(ts,2025-06-29" in text


def test_forecast_reads_only_the_forecast_day(spark):
    run = Run(spark, "plan-test")
    view = materialized_view(spark, data_dir("sf0.001"), run)
    models = spark.createDataFrame(
        [(s, 1.0, [0.0] * 6, [1.0] * 6, [0.0] * 6) for s in range(3)],
        "site_id long, intercept double, mean array<double>, scale array<double>, coef array<double>",
    )
    text = plan_text(forecast_rows(view, models, "2025-06-30"))
    assert "PartitionFilters: [isnotnull(day" in text and "(day#" in text and "= 2025-06-30)" in text


def test_moment_aggregate_is_code_generated(spark):
    df = spark.range(5000).select(
        (F.col("id") % 19).alias("site_id"), (F.col("id") % 6).cast("int").alias("block"),
        *[F.rand(i).alias(c) for i, c in enumerate(
            ["weather_cloud_pct", "weather_condition_text", "sun_azimuth_sin", "sun_azimuth_cos",
             "sun_elevation_deg", "is_daylight", "pv_power_w_avg"])],
    )
    moments = lasso.block_moments(df, ["site_id"], "block")
    moments.collect()
    final = plan_text(moments, "simple")
    assert "isFinalPlan=true" in final
    assert "*(" in final.split("HashAggregate")[0].splitlines()[-1]


def test_feature_view_moves_site_quarters_once(spark):
    text = plan_text(feature_view(spark, data_dir("sf0.001")))
    assert re.search(r"hashpartitioning\(site_id#\d+L?, _hour#", text)
    assert not re.search(r"hashpartitioning\(site_id#\d+L?, ts#", text)


def test_models_and_their_scores_come_from_one_pass(spark):
    view, day = feature_view(spark, data_dir("sf0.001")), dt.date(2025, 6, 25)
    fits = tuning.fold_fits(tuning.history_columns(view, [day], SITE_KEYS), [day], SITE_KEYS)
    assert plan_text(tuning.cv_scores(fits, ["as_of", *SITE_KEYS]), "simple").count("pv_quarters.parquet") == 1
