"""The daily forecast job and the reports derived from tomorrow's forecast."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarcast.constants import FEATURES, KIND_PREDICTION, SITE_KEYS, SNAPSHOT_DATE, TARGET
from solarcast.functions.solar import slot_energy_kwh
from solarcast.functions.text import area_or_unknown
from solarcast.functions.time import on_day_rows
from solarcast.operators import battery
from solarcast.operators import timeseries as tsr
from solarcast.plans.features import materialized_view, require_ready
from solarcast.plans.forecast import forecast_day, forecast_hourly_energy as _hourly
from solarcast.plans.forecast import forecast_rows, report_from_forecast
from solarcast.plans.inputs import table
from solarcast.plans.run import Run
from solarcast.plans.training import train
from solarcast.sources.csv_export import write_csv
from solarcast.sources.report_store import read_store, report_rows, write_reports

FORECAST_COLUMNS = ("site_id", "ts", "pv_power_w_avg", "energy_kwh", "day_energy_kwh")


@dataclass
class Published:
    forecast: DataFrame   # one row per (site_id, ts) of the forecast day
    readiness: DataFrame  # per registered site: rows for the day, history, ready
    models: DataFrame
    hourly: DataFrame
    daily: DataFrame
    store_path: str
    csv_path: str


def publish_forecast(spark: SparkSession, view: DataFrame, sites: DataFrame, as_of, run: Run,
                     store_path: str | None = None, features=FEATURES, drop_last: int = 96) -> Published:
    """Train, forecast tomorrow, and publish the Prediction report.

    Steps, each writing a table into the run folder: readiness per site (the
    run fails when no site is ready; unready sites are skipped and listed),
    models, the forecast rows, the report in the dated store under
    (Prediction, tomorrow), its CSV export, and hourly and daily kWh.
    """
    day = forecast_day(as_of)
    readiness = run.save(tsr.forecast_day_check(view, sites, as_of), "readiness")
    require_ready(readiness)
    models = run.save(train(view, as_of, SITE_KEYS, features=features, run=run, drop_last=drop_last).models, "models")
    forecast = run.save(forecast_rows(view, models, day, SITE_KEYS, features), "forecast")
    store = store_path or run.table_path("reports")
    write_reports(report_rows(report_from_forecast(forecast, view, day), KIND_PREDICTION, day), store, [(KIND_PREDICTION, day)])
    published = read_store(spark, store).filter(
        (F.col("kind") == KIND_PREDICTION) & (F.col("report_date") == F.lit(day.isoformat()).cast("date"))
    )
    csv_path = run.table_path(f"csv/{KIND_PREDICTION}_{day.isoformat()}")
    write_csv(published, csv_path)
    hourly = run.save(_hourly(forecast), "hourly_energy")
    daily = run.save(
        forecast.groupBy("site_id").agg(F.max("day_energy_kwh").alias("energy_kwh")), "daily_energy"
    )
    return Published(forecast, readiness, models, hourly, daily, store, csv_path)


def day_ahead_forecast(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE,
                       store_path: str | None = None, out_path: str | None = None) -> DataFrame:
    """Tomorrow's forecast power and energy per site and quarter-hour, published.

    Builds and writes the feature table, then runs ``publish_forecast``.
    """
    run = Run(spark, "day_ahead_forecast", out_path)
    view = materialized_view(spark, tables_dir, run)
    result = publish_forecast(spark, view, table(spark, tables_dir, "sites"), as_of, run, store_path)
    return result.forecast.select(*FORECAST_COLUMNS)


def forecast_frame(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_DATE):
    """Tomorrow's forecast rows and the feature table, nothing published.

    The feature table is written once into a run folder, so training, the
    forecast and any pricing join read it instead of rebuilding it from the
    reading log each time.
    """
    run = Run(spark, "forecast_frame")
    view = materialized_view(spark, tables_dir, run)
    models = train(view, as_of, SITE_KEYS, run=run).models
    return forecast_rows(view, models, forecast_day(as_of), SITE_KEYS), view


def forecast_hourly_energy(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Tomorrow's forecast energy per site and clock hour."""
    forecast, _ = forecast_frame(spark, tables_dir, as_of)
    return _hourly(forecast)


def _site_totals(forecast: DataFrame) -> DataFrame:
    return forecast.groupBy("site_id").agg(F.max("day_energy_kwh").alias("day_energy_kwh"))


def area_forecast_energy(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Tomorrow's forecast energy per bidding area."""
    forecast, _ = forecast_frame(spark, tables_dir, as_of)
    sites = table(spark, tables_dir, "sites").select("site_id", area_or_unknown("price_area").alias("price_area"))
    totals = _site_totals(forecast).join(sites, "site_id", "left")
    return totals.groupBy(F.coalesce("price_area", F.lit("UNKNOWN")).alias("price_area")).agg(
        F.count("*").alias("n_sites"), F.sum("day_energy_kwh").alias("energy_kwh")
    )


def _priced_forecast(spark, tables_dir, as_of):
    forecast, view = forecast_frame(spark, tables_dir, as_of)
    prices = on_day_rows(view, "ts", forecast_day(as_of)).select("site_id", "ts", "price_sek_kwh")
    return forecast.join(prices, ["site_id", "ts"], "left")


def forecast_value_sek(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Tomorrow's forecast production per site valued at each quarter's spot price."""
    rows = _priced_forecast(spark, tables_dir, as_of)
    priced = F.col("energy_kwh").isNotNull() & F.col("price_sek_kwh").isNotNull()
    return rows.groupBy("site_id").agg(
        F.max("day_energy_kwh").alias("energy_kwh"),
        F.coalesce(F.sum(F.when(priced, F.col("energy_kwh") * F.col("price_sek_kwh"))), F.lit(0.0)).alias(
            "value_sek"
        ),
        F.count_if(priced).alias("n_priced"),
    )


def price_area_forecast_value(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Tomorrow's forecast production and sale value per bidding area.

    The per-site values are summed by the site's area ('UNKNOWN' when it has
    none); ``value_sek_per_kwh`` is the energy-weighted price the forecast
    would fetch, NULL when the area expects no energy.
    """
    per_site = forecast_value_sek(spark, tables_dir, as_of)
    sites = table(spark, tables_dir, "sites").select("site_id", area_or_unknown("price_area").alias("price_area"))
    rows = per_site.join(sites, "site_id", "left")
    totals = rows.groupBy(F.coalesce("price_area", F.lit("UNKNOWN")).alias("price_area")).agg(
        F.count("*").alias("n_sites"),
        F.sum("energy_kwh").alias("energy_kwh"),
        F.sum("value_sek").alias("value_sek"),
        F.sum("n_priced").alias("n_priced"),
    )
    return totals.withColumn(
        "value_sek_per_kwh", F.when(F.col("energy_kwh") > 0, F.col("value_sek") / F.col("energy_kwh"))
    )


def best_sell_quarters(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE,
                       top: int = 8) -> DataFrame:
    """Per site, tomorrow's ``top`` quarter-hours with the highest forecast sale value.

    Ranked within each site's forecast day, a window of at most one day of
    quarters per site.
    """
    rows = _priced_forecast(spark, tables_dir, as_of).filter(
        F.col("energy_kwh").isNotNull() & F.col("price_sek_kwh").isNotNull()
    )
    valued = rows.withColumn("value_sek", F.col("energy_kwh") * F.col("price_sek_kwh"))
    w = Window.partitionBy("site_id").orderBy(F.col("value_sek").desc(), F.col("ts").asc())
    ranked = valued.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select(
        "site_id", F.col("rank").cast("int"), "ts", "energy_kwh", "price_sek_kwh", "value_sek"
    )


def battery_day_plan(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE,
                     battery_kwh: float = 10) -> DataFrame:
    """Per site, when to store and when to sell tomorrow's forecast energy for the highest income."""
    return battery.day_plan(_priced_forecast(spark, tables_dir, as_of), battery_kwh)


def top_sites_by_forecast(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE,
                          top: int = 10) -> DataFrame:
    """The ``top`` sites with the most forecast energy tomorrow, ties to the smaller id.

    A global top-k: Spark keeps ``top`` rows per partition and merges them,
    so no full sort of the fleet takes place.
    """
    forecast, _ = forecast_frame(spark, tables_dir, as_of)
    best = _site_totals(forecast).orderBy(F.col("day_energy_kwh").desc(), F.col("site_id").asc()).limit(top)
    w = Window.orderBy(F.col("day_energy_kwh").desc(), F.col("site_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "site_id", "day_energy_kwh")


def forecast_report_energy(store: DataFrame, day) -> DataFrame:
    """The Prediction report of ``day`` with each quarter's energy."""
    d = F.lit(str(day)[:10]).cast("date")
    rows = store.filter((F.col("kind") == KIND_PREDICTION) & (F.col("report_date") == d))
    return rows.select("site_id", "ts", TARGET, slot_energy_kwh(TARGET).alias("energy_kwh"))
