"""Jobs over the weather forecast issues and the condition lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solarcast.operators import weather as wx
from solarcast.plans.inputs import table

# Default moment for picking the weather a past run would have seen.
DEFAULT_ISSUE_CUTOFF = "2025-06-27 15:00:00"


def weather_hour_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weather row with its hour text parsed; malformed text gives NULL."""
    w = wx.with_parsed_hour(table(spark, tables_dir, "weather_hourly"))
    return w.select("site_id", "hour_ts", "issued_at", "parsed_hour")


def condition_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weather row with its numeric condition code (NULL when unknown)."""
    w = wx.with_condition_code(
        table(spark, tables_dir, "weather_hourly"), table(spark, tables_dir, "condition_codes")
    )
    return w.select("site_id", "hour_ts", "issued_at", "weather_symbol", "weather_condition_text")


def weather_latest_issue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weather row per site and hour: the latest issue."""
    return wx.latest_issue(
        table(spark, tables_dir, "weather_hourly"), table(spark, tables_dir, "condition_codes")
    )


def weather_as_of_issue(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_ISSUE_CUTOFF) -> DataFrame:
    """One weather row per site and hour: the latest issue made by ``cutoff``."""
    return wx.issue_as_of(
        table(spark, tables_dir, "weather_hourly"), table(spark, tables_dir, "condition_codes"), cutoff
    )


def weather_revision_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and day: how much reissues changed the cloud-cover forecast."""
    return wx.revision_spread(table(spark, tables_dir, "weather_hourly"))


def unknown_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather symbols the condition lookup cannot translate."""
    return wx.unknown_symbols(
        table(spark, tables_dir, "weather_hourly"), table(spark, tables_dir, "condition_codes")
    )
