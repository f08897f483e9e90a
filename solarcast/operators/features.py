"""The per-site quarter-hour feature table and its coverage diagnostics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.constants import FEATURES, TARGET
from solarcast.functions.solar import azimuth_cos, azimuth_sin
from solarcast.functions.text import area_key
from solarcast.functions.time import day_of, hour_start

FEATURE_VIEW_COLUMNS = (
    "site_id",
    "ts",
    "pv_power_w_avg",
    "is_daylight",
    "weather_cloud_pct",
    "weather_temperature",
    "weather_precip_mm",
    "weather_pressure_hpa",
    "weather_condition_text",
    "sun_azimuth_deg",
    "sun_elevation_deg",
    "sun_azimuth_sin",
    "sun_azimuth_cos",
    "price_sek_kwh",
)


def sun_positions(sun: DataFrame) -> DataFrame:
    """One sun row per (site_id, hour_ts); copies of a row count once."""
    return sun.groupBy("site_id", "hour_ts").agg(
        F.max("sun_azimuth_deg").alias("sun_azimuth_deg"),
        F.max("sun_elevation_deg").alias("sun_elevation_deg"),
    )


def quarter_prices(prices: DataFrame) -> DataFrame:
    """One price per (price_area, ts); copies count once."""
    return prices.groupBy(
        area_key("price_area").alias("price_area"), "ts"
    ).agg(F.max("price_sek_kwh").alias("price_sek_kwh"))


def quarter_feature_view(
    site_power: DataFrame,
    weather: DataFrame,
    sun: DataFrame,
    sites: DataFrame,
    prices: DataFrame,
    also: Sequence[str] = (),
) -> DataFrame:
    """Site power per quarter with the hour's weather and sun, and the spot price.

    ``also`` names more columns of ``site_power`` to keep.

    ``weather`` is one row per (site_id, hour_ts) (the latest issue) and
    ``sun`` the raw sun table. Every row of ``site_power`` appears exactly
    once: all joins are left joins on keys that are unique on the right.
    The weather and sun joins share the key (site_id, hour of ts), so the
    quarters are shuffled once for both, or not at all when ``site_power``
    comes grouped by ``_hour``; the site register and the prices are
    small per-site and per-area tables that Spark broadcasts when their
    measured size allows.
    """
    areas = sites.select("site_id", area_key("price_area").alias("_area"))
    price = quarter_prices(prices).withColumnRenamed("price_area", "_area")
    hourly_weather = weather.select(
        "site_id",
        F.col("hour_ts").alias("_hour"),
        "weather_cloud_pct",
        "weather_temperature",
        "weather_precip_mm",
        "weather_pressure_hpa",
        "weather_condition_text",
    )
    hourly_sun = sun_positions(sun).withColumnRenamed("hour_ts", "_hour")
    hour = "_hour" if "_hour" in site_power.columns else hour_start("ts").alias("_hour")
    q = site_power.select("site_id", "ts", "pv_power_w_avg", "is_daylight", *also, hour)
    joined = (
        q.join(hourly_weather, ["site_id", "_hour"], "left")
        .join(hourly_sun, ["site_id", "_hour"], "left")
        .join(areas, "site_id", "left")
        .join(price, ["_area", "ts"], "left")
        .withColumn("sun_azimuth_sin", azimuth_sin("sun_azimuth_deg"))
        .withColumn("sun_azimuth_cos", azimuth_cos("sun_azimuth_deg"))
    )
    return joined.select(*FEATURE_VIEW_COLUMNS, *also)


def complete_features(features=FEATURES, target: str | None = TARGET):
    """True when the target (if given) and every feature are non-NULL."""
    cols = list(features) + ([target] if target else [])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def feature_coverage(view: DataFrame) -> DataFrame:
    """Per site and day: quarters lacking weather, sun or a complete feature set."""
    return view.groupBy("site_id", day_of("ts").alias("day")).agg(
        F.count("*").alias("n_quarters"),
        F.count_if(
            F.col("weather_cloud_pct").isNull() | F.col("weather_condition_text").isNull()
        ).alias("n_no_weather"),
        F.count_if(
            F.col("sun_elevation_deg").isNull() | F.col("sun_azimuth_deg").isNull()
        ).alias("n_no_sun"),
        F.count_if(complete_features(target=None)).alias("n_usable"),
    )


def daylight_disagreement(view: DataFrame) -> DataFrame:
    """Per site: how often the calendar daylight flag contradicts sun elevation."""
    flag, elev = F.col("is_daylight"), F.col("sun_elevation_deg")
    both = flag.isNotNull() & elev.isNotNull()
    disagree = ((flag == 1) & (elev <= 0)) | ((flag == 0) & (elev > 0))
    out = view.groupBy("site_id").agg(
        F.count_if(both).alias("n_rows"),
        F.count_if(both & disagree).alias("n_disagree"),
    )
    return out.withColumn(
        "share",
        F.when(F.col("n_rows") > 0, F.col("n_disagree") / F.col("n_rows")),
    )
