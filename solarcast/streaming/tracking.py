"""Following a published forecast through its day while readings stream in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarcast.constants import SNAPSHOT_DATE, TARGET
from solarcast.functions.solar import slot_energy_kwh, sum_or_zero
from solarcast.functions.time import hour_start, on_day_rows, to_date_value
from solarcast.plans.publish import day_ahead_forecast
from solarcast.plans.run import Run
from solarcast.sources import paths
from solarcast.streaming.readings import ReadingsSink, reading_stream, run_stream


def tracked_hours(current: DataFrame, forecast: DataFrame) -> DataFrame:
    """Measured and forecast energy per site and hour, and both since midnight.

    A quarter counts when it has power and forecast energy, and at least one
    inverter's value was written after the quarter ended: values written ahead
    are placeholders. Hours without such a quarter have zeros, so that an hour
    whose readings are all withdrawn is overwritten like any other.
    """
    written = F.col("recorded_at") >= F.col("ts") + F.expr("INTERVAL 15 MINUTES")
    power = current.groupBy("site_id", "ts").agg(
        F.sum(TARGET).alias("power"), F.bool_or(F.col(TARGET).isNotNull() & written).alias("measured"))
    rows = power.join(forecast.select("site_id", "ts", "energy_kwh"), ["site_id", "ts"], "left")
    counts = F.col("measured") & F.col("energy_kwh").isNotNull()
    hours = rows.groupBy("site_id", hour_start("ts").alias("hour_start")).agg(
        F.count_if(counts).alias("n_quarters"),
        sum_or_zero(F.when(counts, slot_energy_kwh("power"))).alias("measured_kwh"),
        sum_or_zero(F.when(counts, F.col("energy_kwh"))).alias("forecast_kwh"),
    )
    so_far = Window.partitionBy("site_id", F.col("hour_start").cast("date")).orderBy("hour_start")
    return hours.select(
        "*", F.sum("measured_kwh").over(so_far).alias("day_measured_kwh"), F.sum("forecast_kwh").over(so_far).alias("day_forecast_kwh"))


def track_forecast(spark: SparkSession, stream: DataFrame, forecast: DataFrame, day, run: Run) -> DataFrame:
    """Read what ``stream`` holds now and return the hours of ``day`` that have a counting quarter.

    Progress, current readings and tracked hours are kept in ``run``. Starting
    again there goes on where the last start ended; late and corrected readings
    revise the hours, and the totals after them, whatever order they come in.
    """
    derive = lambda current: tracked_hours(on_day_rows(current, "ts", day), forecast)
    run_stream(spark, stream, run, ReadingsSink(run, None, "tracked", derive))
    schema = ("site_id long, hour_start timestamp_ntz, n_quarters long, measured_kwh double, forecast_kwh double, "
              "day_measured_kwh double, day_forecast_kwh double")
    path = run.table_path("tracked")
    if not paths.exists(spark, path):  # nothing has streamed in yet
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).filter("n_quarters > 0")


def forecast_tracking_stream(spark: SparkSession, tables_dir: str, day: str = SNAPSHOT_DATE,
                             out_path: str | None = None) -> DataFrame:
    """How each site's measured energy keeps up with the forecast published the day before.

    The forecast is made once per ``out_path``; a restart follows the same one.
    """
    run = Run(spark, "forecast_tracking", out_path)
    published = run.table_path("published")
    if not paths.exists(spark, f"{published}/forecast/_SUCCESS"):
        eve = to_date_value(day) - dt.timedelta(days=1)
        day_ahead_forecast(spark, tables_dir, eve.isoformat(), out_path=published)
    return track_forecast(spark, reading_stream(spark, tables_dir), spark.read.parquet(f"{published}/forecast"), day, run)
