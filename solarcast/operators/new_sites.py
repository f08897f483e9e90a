"""Forecasting a site from the rest of the fleet.

What a panel yields per kilowatt depends on how the sun falls on it and on the
clouds. That relation is learned from all other sites: the fleet's moments less
the site's own. Both are sums, so one pass over the history serves every site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.constants import TARGET
from solarcast.operators.features import complete_features
from solarcast.operators.lasso import block_moments, fit_from_moments, merge_moments, model_rows, predict

# Assumed tilt of panels whose tilt is unknown, in degrees.
USUAL_TILT = 30.0
# Readings above this many watts per kilowatt of capacity are logger errors.
HIGHEST_YIELD = 1500.0
PENALTY = 0.01
YIELD_FEATURES = ("height", "facing", "cloud_height", "cloud_facing", "overcast_height", "overcast_facing")


def with_yield_features(view: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows of sites with a capacity, with ``capacity_kw`` and how the sun falls on level ground and on the panel.

    ``height`` and ``facing`` are the shares of full sun on both, 0 at night;
    the others weaken them by cloud cover and by its square.
    """
    panel = sites.filter(F.col("capacity_kw") > 0).select("site_id", "capacity_kw", "panel_azimuth_deg", "panel_tilt_deg")
    up, tilt = F.radians("sun_elevation_deg"), F.radians(F.coalesce("panel_tilt_deg", F.lit(USUAL_TILT)))
    turn = F.radians(F.col("sun_azimuth_deg") - F.col("panel_azimuth_deg"))
    day = lambda c: F.when(F.col("sun_elevation_deg") <= 0, 0.0).otherwise(F.when(c < 0, 0.0).otherwise(c))
    rows = view.join(panel, "site_id").withColumns({
        "height": day(F.sin(up)), "facing": day(F.sin(up) * F.cos(tilt) + F.cos(up) * F.sin(tilt) * F.cos(turn))})
    cloud = F.col("weather_cloud_pct") / 100
    weaker = {f"{name}_{c}": F.col(c) * by for name, by in (("cloud", cloud), ("overcast", cloud * cloud)) for c in ("height", "facing")}
    return rows.withColumns(weaker).drop("panel_azimuth_deg", "panel_tilt_deg")


def models_of_others(history: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per site of ``wanted`` (``site_id``) the model of yield fitted to all other sites of ``history``.

    Sites get no model when no other site has a usable row. Yields that no
    panel can have are left out, and so cannot spoil the subtraction.
    """
    per_kw = F.col(TARGET) / F.col("capacity_kw")
    usable = history.withColumn("yield", per_kw).filter(complete_features() & (F.abs("yield") <= HIGHEST_YIELD))
    own = block_moments(usable, ["site_id"], None, YIELD_FEATURES, "yield")
    fleet = merge_moments(own, [], len(YIELD_FEATURES)).first()  # one row of fixed size
    if fleet is None or not fleet.n:
        return wanted.sparkSession.createDataFrame([], "site_id long, intercept double, mean array<double>, scale array<double>, coef array<double>")
    less = lambda c: F.transform(c, lambda x: -x)
    taken = own.select("site_id", F.lit(1).alias("block"), (-F.col("n")).alias("n"), less("sums").alias("sums"), less("products").alias("products"), "low", "high")
    others = wanted.select("site_id").join(own.select("site_id", F.col("n").alias("_own")), "site_id", "left")
    others = others.filter(F.coalesce("_own", F.lit(0)) < fleet.n)
    whole = others.select("site_id", F.lit(0).alias("block"), *[F.lit(fleet[c]).alias(c) for c in ("n", "sums", "products", "low", "high")])
    blocks = whole.unionByName(taken.join(others.select("site_id"), "site_id", "left_semi"))
    fits = fit_from_moments(blocks, ["site_id"], (PENALTY,), len(YIELD_FEATURES), with_folds=False)
    return model_rows(fits, ["site_id"], 0, PENALTY, YIELD_FEATURES).select("site_id", "intercept", "mean", "scale", "coef")


def forecast_as_new(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``site_id``, ``ts`` and forecast power of every row: NULL without a model or a complete feature set."""
    power = F.greatest(predict(YIELD_FEATURES), F.lit(0.0)) * F.col("capacity_kw")
    known = complete_features(target=None) & F.col("intercept").isNotNull()
    power = F.when(known, F.when(F.col("sun_elevation_deg") <= 0, 0.0).otherwise(power))
    return rows.join(models, "site_id", "left").select("site_id", "ts", power.alias(TARGET), F.col(TARGET).alias("actual_w"))
