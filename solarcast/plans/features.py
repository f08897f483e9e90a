"""Jobs that build and inspect the per-site quarter-hour feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.constants import SNAPSHOT_DATE
from solarcast.functions.text import area_key, strip_space
from solarcast.operators import features as feat
from solarcast.operators import timeseries as tsr
from solarcast.plans.inputs import feature_view, table
from solarcast.plans.run import Run


def quarter_feature_view(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the feature table and write it, partitioned by day, for later runs.

    Returns the written table, so the result is read from storage rather
    than recomputed.
    """
    run = Run(spark, "quarter_feature_view", out_path)
    view = feature_view(spark, tables_dir).withColumn("day", F.col("ts").cast("date"))
    run.save(view, "features", partition_by=["day"])
    return spark.read.parquet(run.table_path("features")).select(*feat.FEATURE_VIEW_COLUMNS)


def materialized_view(spark: SparkSession, tables_dir: str, run: Run) -> DataFrame:
    """The feature table written into ``run``, partitioned by day, and read back.

    The ``day`` column is kept so that date slices prune partitions.
    """
    view = feature_view(spark, tables_dir).withColumn("day", F.col("ts").cast("date"))
    run.save(view, "features", partition_by=["day"])
    return spark.read.parquet(run.table_path("features")).select(*feat.FEATURE_VIEW_COLUMNS, "day")


def feature_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and day: quarters lacking weather, sun or a full feature set."""
    return feat.feature_coverage(feature_view(spark, tables_dir))


def daylight_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: how often the daylight flag contradicts the sun elevation."""
    return feat.daylight_disagreement(feature_view(spark, tables_dir))


def load_counts(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Per site: rows loaded, for tomorrow, of history, dropped for NULLs and split."""
    return tsr.load_counts(feature_view(spark, tables_dir), as_of)


def forecast_day_check(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE,
                       fail_when_none_ready: bool = True) -> DataFrame:
    """Per registered site: tomorrow's rows, history rows and readiness.

    Raises when no site is ready, since a fleet run would then publish
    nothing. The check is one aggregate row, not the table, on the driver.
    """
    check = tsr.forecast_day_check(feature_view(spark, tables_dir), table(spark, tables_dir, "sites"), as_of)
    check = Run(spark, "forecast_day_check").save(check, "readiness")  # read by the test below and by the caller
    if fail_when_none_ready:
        require_ready(check)
    return check


class NoSiteReady(RuntimeError):
    """No site has feature rows for the forecast day."""


def require_ready(check: DataFrame) -> int:
    """The number of ready sites; raises ``NoSiteReady`` when it is zero."""
    n_ready = check.agg(F.count_if("ready").alias("n")).first()["n"]
    if not n_ready:
        raise NoSiteReady("no site has feature rows for the forecast day")
    return n_ready


def sites_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site register with trimmed names, a case-free name key and clean areas."""
    sites = table(spark, tables_dir, "sites")
    name = strip_space("site_name")
    return sites.select(
        "site_id",
        name.alias("site_name"),
        F.lower(name).alias("name_key"),
        area_key("price_area").alias("price_area"),
        "capacity_kw",
        "commissioned_on",
    )
