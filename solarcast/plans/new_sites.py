"""Forecasts for sites without a history of their own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from solarcast.constants import SNAPSHOT_DATE
from solarcast.functions.time import before_day_rows, on_day_rows, to_date_value
from solarcast.operators import new_sites as ns
from solarcast.plans.features import materialized_view
from solarcast.plans.forecast import forecast_day
from solarcast.plans.inputs import table
from solarcast.plans.run import Run
from solarcast.plans.training import train


def _as_new(view: DataFrame, sites: DataFrame, day: dt.date, wanted: DataFrame) -> DataFrame:
    """``wanted`` sites on ``day``, forecast from the others' rows before the day of the run."""
    rows = ns.with_yield_features(view, sites)
    models = ns.models_of_others(before_day_rows(rows, "ts", day - dt.timedelta(days=1)), wanted)
    return ns.forecast_as_new(on_day_rows(rows, "ts", day).join(wanted.select("site_id"), "site_id", "left_semi"), models)


def new_site_forecast(spark: SparkSession, tables_dir: str, day: str = "2025-06-28", as_of: str = SNAPSHOT_DATE,
                      out_path: str | None = None) -> DataFrame:
    """Every site on a past day, forecast as if it were new, beside what it then produced.

    Also stores tomorrow's forecast for the sites whose history is too short
    for a model of their own, in the run's table ``new_sites``.
    """
    run = Run(spark, "new_site_forecast", out_path)
    view, sites = materialized_view(spark, tables_dir, run), table(spark, tables_dir, "sites").filter("capacity_kw > 0")
    trained = train(view, as_of, run=run).models
    without = run.save(sites.join(trained, "site_id", "left_anti").select("site_id"), "sites_without_model")
    run.save(_as_new(view, sites, forecast_day(as_of), without).drop("actual_w"), "new_sites")
    return _as_new(view, sites, to_date_value(day), sites)
