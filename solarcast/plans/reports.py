"""Published reports: daily outcomes, the dated store, CSV export and store checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.constants import (
    KIND_OUTCOME,
    KIND_PREDICTION,
    REPORT_COLUMNS,
    SITE_KEYS,
    SNAPSHOT_DATE,
    SPAN_START,
    TARGET,
)
from solarcast.functions.solar import slot_energy_kwh, sum_or_zero
from solarcast.functions.time import clock_window, day_lit, day_of, days_between, midnight, on_day_rows, to_date_value
from solarcast.operators.features import quarter_feature_view
from solarcast.operators.readings import reading_versions, site_power_then_and_now
from solarcast.plans.backtest import rolling_forecasts, rows_of_days
from solarcast.plans.features import materialized_view
from solarcast.plans.forecast import forecast_day, forecast_rows, report_from_forecast
from solarcast.plans.inputs import accepted_readings, feature_view, latest_weather, table
from solarcast.plans.run import Run
from solarcast.plans.training import train
from solarcast.sources import report_store as rs
from solarcast.sources.csv_export import csv_lines, write_csv


def outcome_rows(view: DataFrame, day) -> DataFrame:
    """The measured report of ``day``: its rows with clock time in [00:00, 23:59)."""
    rows = on_day_rows(view, "ts", day).filter(clock_window("ts"))
    return rows.select("site_id", "ts", *REPORT_COLUMNS)


def daily_actuals(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE,
                  store_path: str | None = None, out_path: str | None = None,
                  view: DataFrame | None = None) -> DataFrame:
    """Today's measured rows per site, published as the Utfall report and as CSV.

    They come from ``view``, an existing feature table, or are built from the
    raw tables, for that day only.
    """
    run = Run(spark, "daily_actuals", out_path)
    day = to_date_value(as_of)
    rows = run.save(outcome_rows(feature_view(spark, tables_dir) if view is None else view, day), "outcome")
    store = store_path or run.table_path("reports")
    rs.write_reports(rs.report_rows(rows, KIND_OUTCOME, day), store, [(KIND_OUTCOME, day)])
    published = _report(spark, store, KIND_OUTCOME, as_of)
    write_csv(published, run.table_path(f"csv/{KIND_OUTCOME}_{to_date_value(as_of).isoformat()}"))
    return published.select("site_id", "ts", *REPORT_COLUMNS)


def _report(spark, store, kind, day):
    d = F.lit(to_date_value(day).isoformat()).cast("date")
    return rs.read_store(spark, store).filter((F.col("kind") == kind) & (F.col("report_date") == d))


def dated_report_sink(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE,
                      out_path: str | None = None) -> DataFrame:
    """Write tomorrow's Prediction, today's Utfall, then the Prediction again; return the store.

    Shows the store's contract: each (kind, report_date) holds the rows of
    its last write, and repeating a write changes nothing.
    """
    run = Run(spark, "dated_report_sink", out_path)
    view = materialized_view(spark, tables_dir, run)
    day = forecast_day(as_of)
    models = run.save(train(view, as_of, SITE_KEYS, run=run).models, "models")
    forecast = run.save(forecast_rows(view, models, day, SITE_KEYS), "forecast")
    prediction = rs.report_rows(report_from_forecast(forecast, view, day), KIND_PREDICTION, day)
    store = run.table_path("reports")
    rs.write_reports(prediction, store, [(KIND_PREDICTION, day)])
    rs.write_reports(rs.report_rows(outcome_rows(view, as_of), KIND_OUTCOME, as_of), store, [(KIND_OUTCOME, to_date_value(as_of))])
    rs.write_reports(prediction, store, [(KIND_PREDICTION, day)])
    return rs.read_store(spark, store)


def report_catalog(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """The reports held in the store that ``dated_report_sink`` leaves, with labels and sizes."""
    return rs.catalog(dated_report_sink(spark, tables_dir, as_of))


def report_csv_export(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE,
                      out_path: str | None = None) -> DataFrame:
    """Today's outcome report written as ';' CSV with decimal commas; one row per data line."""
    run = Run(spark, "report_csv_export", out_path)
    report = outcome_rows(feature_view(spark, tables_dir), as_of)
    saved = run.save(report, "report")
    write_csv(saved, run.table_path("csv"))
    return csv_lines(saved)


def backfill_rows(view: DataFrame, first_day, last_day) -> DataFrame:
    """Outcome rows of every day in ``[first_day, last_day]`` with their report date.

    One scan and one filter: each row belongs to the report of its own day.
    """
    rows = view.filter(
        (F.col("ts") >= midnight(first_day)) & (F.col("ts") < midnight(last_day, 1)) & clock_window("ts")
    )
    return rows.withColumn("report_date", day_of("ts"))


def actuals_backfill(spark: SparkSession, tables_dir: str, first_day: str = SPAN_START,
                     last_day: str = SNAPSHOT_DATE, store_path: str | None = None,
                     out_path: str | None = None) -> DataFrame:
    """Publish the Utfall report of every day from ``first_day`` to ``last_day`` in one job.

    A single dynamic-overwrite write replaces exactly those days' partitions;
    a day that has lost all its rows becomes an empty report.
    """
    run = Run(spark, "actuals_backfill", out_path)
    view = materialized_view(spark, tables_dir, run)
    rows = backfill_rows(view, first_day, last_day)
    store = store_path or run.table_path("reports")
    days = [(KIND_OUTCOME, day) for day in days_between(first_day, last_day)]
    rs.write_reports(rs.report_rows(rows, KIND_OUTCOME, date_col="report_date"), store, days)
    stored = rs.read_store(spark, store).filter(F.col("kind") == KIND_OUTCOME)
    return stored.select(
        "report_date", "site_id", "ts", "pv_power_w_avg", "weather_cloud_pct", "sun_elevation_deg", "is_daylight"
    )


def compare_store(store: DataFrame) -> DataFrame:
    """Pair stored forecasts with stored outcomes of the same day, site and quarter."""
    pred = store.filter(F.col("kind") == KIND_PREDICTION).select(
        "report_date", "site_id", "ts", F.col(TARGET).alias("_f")
    )
    act = store.filter(F.col("kind") == KIND_OUTCOME).select(
        "report_date", "site_id", "ts", F.col(TARGET).alias("_a")
    )
    pairs = pred.join(act, ["report_date", "site_id", "ts"]).filter(
        F.col("_f").isNotNull() & F.col("_a").isNotNull()
    )
    err = F.col("_f") - F.col("_a")
    return pairs.groupBy("site_id", "report_date").agg(
        F.count("*").alias("n_pairs"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.avg(err).alias("bias"),
        F.sum(slot_energy_kwh("_f")).alias("forecast_kwh"),
        F.sum(slot_energy_kwh("_a")).alias("actual_kwh"),
    )


def forecast_vs_actual_store(spark: SparkSession, tables_dir: str, first_target: str = "2025-06-22",
                             last_target: str = "2025-06-28", out_path: str | None = None) -> DataFrame:
    """Score stored forecasts against stored outcomes, per site and report date.

    Fills a store with the Prediction reports of the rolling backtest and the
    Utfall reports of the backfill, then pairs them from the store alone.
    """
    run = Run(spark, "forecast_vs_actual_store", out_path)
    view = materialized_view(spark, tables_dir, run)
    store = run.table_path("reports")
    forecasts = run.save(rolling_forecasts(view, first_target, last_target, run), "forecasts")
    days = days_between(first_target, last_target)
    reports = report_from_forecast(forecasts, rows_of_days(view, first_target, last_target)).withColumn("target_day", day_of("ts"))
    rs.write_reports(rs.report_rows(reports, KIND_PREDICTION, date_col="target_day"), store, [(KIND_PREDICTION, d) for d in days])
    outcomes = backfill_rows(view, SPAN_START, SNAPSHOT_DATE)
    rs.write_reports(rs.report_rows(outcomes, KIND_OUTCOME, date_col="report_date"), store)
    return compare_store(rs.read_store(spark, store))


def published_and_current(spark: SparkSession, tables_dir: str, run: Run, minute_of_day: int = 23 * 60 + 59) -> tuple[DataFrame, DataFrame]:
    """The feature table with the power known at that minute of each quarter's own day, and with today's.

    Every quarter has one such moment, so one pass over the reading versions
    gives all days. Both are views of one table stored in ``run``.
    """
    moment = midnight(day_of("ts")) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minute_of_day))
    power = site_power_then_and_now(reading_versions(accepted_readings(spark, tables_dir)), [moment])
    power = power.withColumn(TARGET, F.col(TARGET)[0])
    view = quarter_feature_view(
        power, latest_weather(spark, tables_dir), table(spark, tables_dir, "sun_hourly"),
        table(spark, tables_dir, "sites"), table(spark, tables_dir, "spot_prices"), ["actual"])
    stored = run.save(view.withColumn("day", day_of("ts")), "features")
    return stored.drop("actual"), stored.drop(TARGET).withColumnRenamed("actual", TARGET)


def revise_outcomes(store_path: str, view: DataFrame, first_day, last_day, run: Run) -> DataFrame:
    """Compare stored Utfall reports with ``view`` and publish the rows of sites that changed anew.

    One row per report and site with a quarter whose power differs by more than
    0.01 W (missing and negative power counting as 0). Other sites' rows stay
    as published; run again, it finds nothing.
    """
    spark, key = view.sparkSession, ["report_date", "site_id", "ts"]
    stored = rs.read_store(spark, store_path).filter(
        (F.col("kind") == KIND_OUTCOME) & F.col("report_date").between(day_lit(first_day), day_lit(last_day)))
    now = rs.report_rows(backfill_rows(view, first_day, last_day), KIND_OUTCOME, date_col="report_date")
    power = lambda c: F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0))
    both = stored.select(*key, F.col(TARGET).alias("_old")).join(now.select(*key, F.col(TARGET).alias("_new")), key, "full")
    sites = both.groupBy("report_date", "site_id").agg(
        F.count_if(F.abs(power("_old") - power("_new")) > 0.01).alias("n_changed"),
        sum_or_zero(slot_energy_kwh("_old")).alias("published_kwh"), sum_or_zero(slot_energy_kwh("_new")).alias("revised_kwh"))
    revised = run.save(sites.filter("n_changed > 0"), "revisions")
    site = ["report_date", "site_id"]
    dates = revised.select("report_date").distinct()
    kept = stored.join(dates, "report_date", "left_semi").join(revised, site, "left_anti")
    # Staged first: the reports are read and replaced.
    merged = run.save(kept.unionByName(now.join(revised, site, "left_semi")), "revised_reports")
    rs.write_reports(merged, store_path, [(KIND_OUTCOME, r.report_date) for r in dates.collect()])
    return revised


def outcome_report_revisions(spark: SparkSession, tables_dir: str, first_day: str = SPAN_START, last_day: str = "2025-06-28",
                             store_path: str | None = None, out_path: str | None = None) -> DataFrame:
    """The published outcome reports that later readings have made wrong, published anew.

    First stores every day's report as it was known at 23:59 of the day.
    """
    run = Run(spark, "outcome_report_revisions", out_path)
    then, view = published_and_current(spark, tables_dir, run)
    store = store_path or run.table_path("reports")
    days = [(KIND_OUTCOME, day) for day in days_between(first_day, last_day)]
    rs.write_reports(rs.report_rows(backfill_rows(then, first_day, last_day), KIND_OUTCOME, date_col="report_date"), store, days)
    return revise_outcomes(store, view, first_day, last_day, run)
