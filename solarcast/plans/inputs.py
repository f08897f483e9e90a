"""The shared front of every job: readings, site power, weather and the feature view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solarcast.operators import features as feat
from solarcast.operators import readings as rd
from solarcast.operators import weather as wx
from solarcast.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def accepted_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading-log rows that pass the ingest checks, copies kept."""
    return rd.ingest(table(spark, tables_dir, "pv_quarters")).accepted


def current_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (inverter_id, ts): the latest write of each slot."""
    return rd.latest_writes(accepted_readings(spark, tables_dir))


def site_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-level power per quarter-hour from the current readings."""
    return rd.site_quarter_power(current_readings(spark, tables_dir))


def latest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weather row per (site_id, hour_ts), the latest issue, code decoded."""
    return wx.latest_issue(
        table(spark, tables_dir, "weather_hourly"), table(spark, tables_dir, "condition_codes")
    )


def feature_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-site quarter-hour feature table built from all six input tables."""
    return feat.quarter_feature_view(
        rd.site_power_by_hour(current_readings(spark, tables_dir)),
        latest_weather(spark, tables_dir),
        table(spark, tables_dir, "sun_hourly"),
        table(spark, tables_dir, "sites"),
        table(spark, tables_dir, "spot_prices"),
    )
