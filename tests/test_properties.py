"""Laws the jobs must obey on the real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from solarcast.constants import SITE_KEYS
from solarcast.operators import timeseries as tsr
from solarcast.plans import energy, publish
from solarcast.plans.inputs import feature_view
from solarcast.plans.training import train

from .conftest import data_dir


def test_hourly_energy_adds_up_to_daily(spark):
    folder = data_dir("sf0.01")
    hourly = energy.actual_hourly_energy(spark, folder).groupBy(
        "site_id", F.col("hour_start").cast("date").alias("day")).agg(F.sum("energy_kwh").alias("h"))
    daily = energy.actual_daily_energy(spark, folder).select("site_id", "day", F.col("energy_kwh").alias("d"))
    rows = hourly.join(daily, ["site_id", "day"], "full").collect()
    assert rows and all(r.h == pytest.approx(r.d, rel=1e-9, abs=1e-12) for r in rows)


def test_forecast_hours_add_up_to_the_day(spark):
    folder = data_dir("sf0.01")
    forecast, _ = publish.forecast_frame(spark, folder)
    day = forecast.groupBy("site_id").agg(F.max("day_energy_kwh").alias("d"))
    hours = publish.forecast_hourly_energy(spark, folder).groupBy("site_id").agg(F.sum("energy_kwh").alias("h"))
    rows = day.join(hours, "site_id").collect()
    assert rows and all(r.h == pytest.approx(r.d, rel=1e-9, abs=1e-12) for r in rows)


def test_holdout_targets_do_not_change_the_model(spark):
    view = feature_view(spark, data_dir("sf0.01"))
    split = tsr.split_rows(view, "2025-06-29", SITE_KEYS).select("site_id", "ts", "split")

    def holdout_scaled(scale, shift):
        # Both frames pass through the same join, so the moments are summed in the same order.
        return view.join(split, ["site_id", "ts"], "left").withColumn(
            "pv_power_w_avg",
            F.when(F.col("split").isin("validation", "test"), F.col("pv_power_w_avg") * scale + shift)
            .otherwise(F.col("pv_power_w_avg")),
        ).drop("split")

    a = {r.site_id: r for r in train(holdout_scaled(1, 0), "2025-06-29").models.collect()}
    b = {r.site_id: r for r in train(holdout_scaled(3, 17), "2025-06-29").models.collect()}
    assert a.keys() == b.keys() and a
    for k in a:
        assert a[k].alpha == b[k].alpha and a[k].coef == pytest.approx(b[k].coef, rel=1e-12, abs=1e-12)


def test_area_forecast_value_equals_quarters_summed_by_area(spark):
    folder = data_dir("sf0.01")
    forecast, view = publish.forecast_frame(spark, folder)
    quarters = forecast.join(view.select("site_id", "ts", "price_sek_kwh"), ["site_id", "ts"], "left").toPandas()
    sites = spark.read.parquet(f"{folder}/sites.parquet").toPandas()
    area = sites.set_index("site_id")["price_area"].str.strip().str.upper().fillna("UNKNOWN")
    quarters["area"] = quarters["site_id"].map(area)
    priced = quarters["energy_kwh"].notna() & quarters["price_sek_kwh"].notna()
    quarters["value"] = (quarters["energy_kwh"] * quarters["price_sek_kwh"]).where(priced, 0.0)
    quarters["priced"] = priced
    per_site = quarters.groupby(["area", "site_id"]).agg(
        day=("day_energy_kwh", "max"), value=("value", "sum"), priced=("priced", "sum"))
    expected = per_site.groupby(level="area").agg(
        n=("day", "size"), energy=("day", "sum"), value=("value", "sum"), priced=("priced", "sum"))
    got = {r.price_area: r for r in publish.price_area_forecast_value(spark, folder).collect()}
    assert sorted(got) == sorted(expected.index) and got
    for a, row in expected.iterrows():
        g = got[a]
        assert g.n_sites == row.n and g.n_priced == row.priced
        assert g.energy_kwh == pytest.approx(row.energy, rel=1e-9, abs=1e-9)
        assert g.value_sek == pytest.approx(row.value, rel=1e-9, abs=1e-9)
        assert g.value_sek_per_kwh == (pytest.approx(row.value / row.energy, rel=1e-9) if row.energy > 0 else None)
