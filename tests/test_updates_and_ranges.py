"""Daily model updates, new sites, ranges, quarter-hour sun, morning forecasts and revised reports."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from solarcast.operators import battery, new_sites
from solarcast.operators import readings as rd
from solarcast.plans import new_sites as new_site_jobs
from solarcast.plans import features, reports
from solarcast.plans.inputs import accepted_readings, feature_view, table
from solarcast.plans.run import Run
from solarcast.sources.report_store import read_store

from .conftest import data_dir
from .helpers import assert_same_rows

START = dt.datetime(2025, 6, 1)
QUARTER = dt.timedelta(minutes=15)


def test_new_sites_are_forecast_without_their_own_power(spark):
    folder = data_dir("sf0.01")
    found = [r for r in new_site_jobs.new_site_forecast(spark, folder).collect()]
    view, sites = features.materialized_view(spark, folder, Run(spark, "new-site-test")), table(spark, folder, "sites")
    rows = new_sites.with_yield_features(view, sites)
    one = found[0].site_id
    changed = rows.withColumn("pv_power_w_avg", F.when(F.col("site_id") == one, 7.0).otherwise(F.col("pv_power_w_avg")))
    wanted = spark.createDataFrame([(one,)], "site_id long")
    before = "ts < '2025-06-27'"
    a, b = (new_sites.models_of_others(r.filter(before), wanted).first() for r in (rows, changed))
    assert a.intercept == pytest.approx(b.intercept) and a.coef == pytest.approx(b.coef, rel=1e-6, abs=1e-6)
    assert new_sites.models_of_others(rows.filter(before).filter(F.col("site_id") == one), wanted).count() == 0

    capacity = {r.site_id: r.capacity_kw for r in sites.collect()}
    usual = defaultdict(list)
    for r in rows.filter(before).filter("pv_power_w_avg is not null").select("ts", "pv_power_w_avg", "capacity_kw").collect():
        usual[r.ts.time()].append(r.pv_power_w_avg / r.capacity_kw)
    median = {t: sorted(v)[len(v) // 2] for t, v in usual.items()}
    scored = [r for r in found if r.pv_power_w_avg is not None and r.actual_w is not None]
    error = sum(abs(r.pv_power_w_avg - r.actual_w) / capacity[r.site_id] for r in scored)
    plain = sum(abs(median[r.ts.time()] - r.actual_w / capacity[r.site_id]) for r in scored)
    assert error < 0.85 * plain


def test_followed_plan_equals_stepping_by_hand(spark):
    draw = random.Random(4)
    maybe = lambda top: None if draw.random() < 0.15 else draw.uniform(0, top)
    days = {site: [(maybe(3), maybe(2), draw.uniform(0, 3), draw.uniform(0, 3)) for _ in range(draw.randint(1, 96))] for site in range(20)}
    rows = [(site, START + i * QUARTER, *q) for site, day in days.items() for i, q in enumerate(day)]
    plan = spark.createDataFrame(rows, "site_id long, ts timestamp_ntz, energy_kwh double, price_sek_kwh double, planned_store_kwh double, planned_release_kwh double")
    found = {(r.site_id, r.ts): r for r in battery.follow_plan(plan.repartition(5), 4, ["site_id"]).collect()}
    assert len(found) == len(rows)
    for site, day in days.items():
        level = 0.0
        for i, (energy_kwh, price, store, release) in enumerate(day):
            open_ = energy_kwh is not None and price is not None
            stored, released = (min(store, energy_kwh, 4 - level), min(release, level)) if open_ else (0.0, 0.0)
            level += stored - released
            r = found[site, START + i * QUARTER]
            assert (r.stored_kwh, r.released_kwh, r.level_kwh) == pytest.approx((stored, released, level))


def test_revisions_store_one_feature_table_with_both_powers(spark, scratch):
    run, folder = Run(spark, "both-powers", f"{scratch}/both-powers"), data_dir("odd")
    then, now = reports.published_and_current(spark, folder, run)
    assert_same_rows(now.select("site_id", "ts", "pv_power_w_avg", "is_daylight"),
                     feature_view(spark, folder).select("site_id", "ts", "pv_power_w_avg", "is_daylight").toPandas())
    for day in ("2025-06-10", "2025-06-20"):
        known = rd.site_quarter_power(rd.readings_as_of(accepted_readings(spark, folder), dt.datetime.fromisoformat(f"{day}T23:59")))
        own = lambda rows: rows.filter(F.to_date("ts") == day).filter("pv_power_w_avg is not null").select("site_id", "ts", "pv_power_w_avg")
        assert_same_rows(own(then), own(known).toPandas())


def test_revised_reports_need_no_second_revision(spark, scratch):
    folder, out = data_dir("sf0.001"), f"{scratch}/revisions"
    rows = reports.outcome_report_revisions(spark, folder, "2025-06-20", "2025-06-28", out_path=out).collect()
    assert rows and all(r.n_changed > 0 for r in rows)
    view = features.materialized_view(spark, folder, Run(spark, "revision-test"))
    again = reports.revise_outcomes(f"{out}/reports", view, "2025-06-20", "2025-06-28", Run(spark, "revision-again"))
    assert again.count() == 0
    stored = read_store(spark, f"{out}/reports").filter(F.col("site_id") == rows[0].site_id).filter(F.col("report_date") == rows[0].report_date)
    kwh = sum(max(r.pv_power_w_avg or 0, 0) * 0.25 / 1000 for r in stored.collect())
    assert kwh == pytest.approx(rows[0].revised_kwh)


def test_backfilled_day_without_rows_becomes_empty(spark, scratch):
    """The second set of tables is made up: one day has lost its readings."""
    folder, other, store = data_dir("sf0.001"), f"{scratch}/day-lost", f"{scratch}/lost-store"
    for name in ("pv_quarters", "weather_hourly", "condition_codes", "sun_hourly", "sites", "spot_prices"):
        rows = table(spark, folder, name)
        rows = rows.filter("cast(ts as date) <> '2025-06-10' or ts is null") if name == "pv_quarters" else rows
        rows.write.parquet(f"{other}/{name}.parquet")
    days = lambda: {str(r.report_date) for r in read_store(spark, store).select("report_date").distinct().collect()}
    reports.actuals_backfill(spark, folder, "2025-06-09", "2025-06-11", store)
    assert days() == {"2025-06-09", "2025-06-10", "2025-06-11"}
    reports.actuals_backfill(spark, other, "2025-06-09", "2025-06-11", store)
    assert days() == {"2025-06-09", "2025-06-11"}
