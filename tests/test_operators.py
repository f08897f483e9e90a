"""Small hand-built cases for the scalar functions, positional operators and sinks.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarcast.functions.solar import azimuth_cos, azimuth_sin, night_mask, slot_energy_kwh, sum_or_zero
from solarcast.functions.time import clock_window, in_day, midnight, parse_hour_text
from solarcast.operators import readings as rd
from solarcast.operators import timeseries as tsr
from solarcast.operators import tuning
from solarcast.operators import weather as wx
from solarcast.operators.metrics import regression_metrics
from solarcast.plans.forecast import forecast_hourly_energy
from solarcast.sources import report_store as rs
from solarcast.sources.csv_export import csv_lines, write_csv

TS = T.TimestampNTZType()


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_hour_text_parsing_never_fails(spark):
    rows = [("2024-01-01 00:15:00",), ("bad",), (None,), ("",), (" 2025-06-01 01:00:00",),
            ("2025-06-31 00:00:00",), ("2025-06-01 25:00:00",), ("2025-06-01T01:00:00",)]
    out = spark.createDataFrame(rows, "t string").select(parse_hour_text("t").alias("p")).collect()
    assert [r.p for r in out] == [ts("2024-01-01 00:15:00")] + [None] * 7


def test_history_cutoff_and_day_slice(spark):
    df = spark.createDataFrame(
        [(ts("2024-01-28 23:45:00"),), (ts("2024-01-29 00:00:00"),), (ts("2024-01-29 23:45:00"),),
         (ts("2024-01-30 00:00:00"),), (ts("2024-01-30 23:45:00"),), (ts("2024-01-31 00:00:00"),)],
        T.StructType([T.StructField("ts", TS)]),
    )
    hist = [r.ts for r in df.filter(F.col("ts") < midnight("2024-01-29")).collect()]
    assert hist == [ts("2024-01-28 23:45:00")]
    day = [r.ts for r in df.filter(in_day("ts", "2024-01-30")).orderBy("ts").collect()]
    assert day == [ts("2024-01-30 00:00:00"), ts("2024-01-30 23:45:00")]


def test_clock_window_is_half_open(spark):
    df = spark.createDataFrame(
        [(ts("2024-01-01 00:00:00"),), (ts("2024-01-01 23:58:59"),), (ts("2024-01-01 23:59:00"),),
         (ts("2024-01-01 23:59:30"),)],
        T.StructType([T.StructField("ts", TS)]),
    )
    kept = [r.ts for r in df.filter(clock_window("ts")).orderBy("ts").collect()]
    assert kept == [ts("2024-01-01 00:00:00"), ts("2024-01-01 23:58:59")]


def test_cyclic_encoding(spark):
    df = spark.createDataFrame([(float(d),) for d in (0, 90, 180, 270, 360)], "d double")
    got = df.select(azimuth_sin("d").alias("s"), azimuth_cos("d").alias("c")).collect()
    want = [(0, 1), (1, 0), (0, -1), (-1, 0), (0, 1)]
    for r, (s, c) in zip(got, want):
        assert abs(r.s - s) < 1e-12 and abs(r.c - c) < 1e-12


def test_night_mask_boundaries(spark):
    df = spark.createDataFrame([(-5.0, 120.0), (0.0, 120.0), (0.1, 120.0), (10.0, -40.0), (None, 120.0)],
                               "e double, p double")
    got = [r.m for r in df.select(night_mask("p", "e").alias("m")).collect()]
    assert got == [0.0, 0.0, 120.0, -40.0, 120.0]


def test_slot_energy_and_daily_total(spark):
    df = spark.createDataFrame([(1000.0,), (2000.0,), (-500.0,), (None,)], "p double")
    got = [r.e for r in df.select(slot_energy_kwh("p").alias("e")).collect()]
    assert got == [0.25, 0.5, 0.0, None]
    assert df.agg(sum_or_zero(slot_energy_kwh("p")).alias("t")).first().t == 0.75
    nulls = spark.createDataFrame([(None,), (None,)], "p double")
    assert nulls.agg(sum_or_zero(slot_energy_kwh("p")).alias("t")).first().t == 0.0


def _series(spark, n, site=1, start="2024-01-01 00:00:00"):
    t0 = ts(start)
    rows = [(site, t0 + dt.timedelta(minutes=15 * i), float(i)) for i in range(n)]
    return spark.createDataFrame(rows, T.StructType([
        T.StructField("site_id", T.LongType()), T.StructField("ts", TS), T.StructField("v", T.DoubleType())
    ]))


def test_positions_are_gapless_across_days(spark):
    df = _series(spark, 300).unionByName(_series(spark, 7, site=2))
    out = tsr.number_rows(df, ["site_id"]).orderBy("site_id", "ts").collect()
    assert [r.pos for r in out if r.site_id == 1] == list(range(300))
    assert {r.n for r in out if r.site_id == 1} == {300}
    assert [r.pos for r in out if r.site_id == 2] == list(range(7))


@pytest.mark.parametrize("n,expected", [(100, 4), (96, 0), (3, 0)])
def test_drop_last_rows(spark, n, expected):
    df = tsr.number_rows(_series(spark, n), ["site_id"])
    assert df.filter(F.col("pos") < F.col("n") - 96).count() == expected


def _feature_rows(spark, n, start="2024-01-01 00:00:00"):
    t0 = ts(start)
    rows = [(1, t0 + dt.timedelta(minutes=15 * i), float(i % 7), 1.0, 2, 0.5, 0.5, 10.0, 1) for i in range(n)]
    return spark.createDataFrame(rows, (
        "site_id long, ts timestamp_ntz, pv_power_w_avg double, weather_cloud_pct double, "
        "weather_condition_text int, sun_azimuth_sin double, sun_azimuth_cos double, "
        "sun_elevation_deg double, is_daylight int"
    ))


def test_chronological_split_and_folds(spark):
    split = tsr.split_rows(_feature_rows(spark, 25 + 96), "2030-01-01", ["site_id"])
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 20, "validation": 2, "test": 3}
    folds = tsr.expanding_folds(split, ["site_id"]).filter(F.col("role") == "test")
    blocks = {r.fold: (r.lo, r.cnt) for r in folds.groupBy("fold").agg(
        F.min("pos").alias("lo"), F.count("*").alias("cnt")).collect()}
    assert blocks == {0: (5, 3), 1: (8, 3), 2: (11, 3), 3: (14, 3), 4: (17, 3)}
    train_max = tsr.expanding_folds(split, ["site_id"]).groupBy("fold").agg(
        F.max(F.when(F.col("role") == "train", F.col("pos"))).alias("tmax"),
        F.min(F.when(F.col("role") == "test", F.col("pos"))).alias("smin"),
    ).collect()
    assert all(r.tmax < r.smin for r in train_max)


def test_best_alpha_tie_goes_to_earlier_grid_entry(spark):
    rows = [(1, i, a, 0, m, m) for i, (a, m) in enumerate(zip((0.001, 0.01, 0.1, 1.0, 10.0), (5.0, 4.0, 3.0, 3.0, 6.0)))]
    scores = spark.createDataFrame(rows, "site_id long, alpha_index int, alpha double, fold int, mae double, mean_mae double")
    best = tuning.best_alpha(scores, ["site_id"]).first()
    assert best.alpha == 0.1 and best.mean_mae == 3.0


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (1, 100.0, 110.0), (1, 200.0, 190.0), (1, 300.0, 330.0)],
                               "g int, actual double, prediction double")
    r = regression_metrics(df, ["g"]).first()
    assert r.mae == 12.5 and r.mse == 275.0 and abs(r.r2 - 0.978) < 1e-12
    const = spark.createDataFrame([(1, 0.0, 0.0)] * 3 + [(2, 0.0, 1.0)] * 3 + [(3, 5.0, 5.0)],
                                  "g int, actual double, prediction double")
    got = {r.g: r.r2 for r in regression_metrics(const, ["g"]).collect()}
    assert got == {1: 1.0, 2: 0.0, 3: None}


def test_latest_write_wins_with_ties(spark):
    schema = "site_id long, inverter_id long, ts timestamp_ntz, pv_power_w_avg double, is_daylight int, recorded_at timestamp_ntz"
    t, r1, r2 = ts("2025-06-01 12:00:00"), ts("2025-06-01 12:20:00"), ts("2025-06-03 09:00:00")
    rows = [
        (1, 10, t, 0.0, 1, ts("2025-05-31 14:00:00")),  # placeholder written the day before
        (1, 10, t, 500.0, 1, r1),
        (1, 10, t, 500.0, 1, r1),                       # exact re-delivery
        (1, 10, t, None, 1, r2),                        # a later correction to NULL still wins
        (1, 11, t, None, 1, r1),
        (1, 11, t, 300.0, 1, r1),                       # same-moment conflict: larger power wins
        (1, 12, None, 1.0, 1, r1),                      # NULL ts: quarantined
        (1, 12, ts("2025-06-01 12:07:00"), 1.0, 1, r1),  # off the grid: quarantined
    ]
    log = spark.createDataFrame(rows, schema)
    split = rd.ingest(log)
    assert sorted(r.reason for r in split.quarantine.collect()) == ["null_ts", "off_grid"]
    cur = {r.inverter_id: r.pv_power_w_avg for r in rd.latest_writes(split.accepted).collect()}
    assert cur == {10: None, 11: 300.0}
    # Merging in any batches and order, or twice, gives the same table.
    a, b = split.accepted.limit(3), split.accepted.subtract(split.accepted.limit(3))
    twice = rd.merge_readings(rd.merge_readings(rd.latest_writes(b), a), split.accepted)
    assert sorted(twice.collect()) == sorted(rd.latest_writes(split.accepted).collect())


def test_hourly_energy_of_four_quarters(spark):
    df = _series(spark, 4).select("site_id", "ts", F.lit(1000.0).alias("energy_w")).select(
        "site_id", "ts", slot_energy_kwh("energy_w").alias("energy_kwh"))
    r = forecast_hourly_energy(df).first()
    assert r.energy_kwh == 1.0 and r.n_quarters == 4


def test_csv_line_format(spark, scratch):
    df = spark.createDataFrame([(1, ts("2024-01-01 00:00:00"), 1.5, None, 3, 1.0e-5)],
                               "site_id long, ts timestamp_ntz, a double, b double, c int, d double")
    line = csv_lines(df, ["a", "b", "c", "d"]).first().line
    assert line.startswith("1;2024-01-01 00:00:00;1,5;;3;")
    assert float(line.split(";")[-1].replace(",", ".")) == 1.0e-5
    out = os.path.join(scratch, "csv")
    write_csv(df, out, ["a", "b", "c", "d"])
    files = [open(os.path.join(out, f)).read().splitlines() for f in os.listdir(out) if f.endswith(".csv")]
    assert all(lines[0] == "site_id;ts;a;b;c;d" for lines in files)
    data = [x for lines in files for x in lines[1:]]
    assert data == [line]


def test_report_store_replaces_only_its_partition(spark, scratch):
    store = os.path.join(scratch, "store")
    cols = {c: F.lit(None).cast("double") for c in ("weather_temperature", "weather_cloud_pct", "weather_precip_mm",
                                                    "weather_pressure_hpa", "sun_azimuth_sin", "sun_azimuth_cos",
                                                    "sun_elevation_deg")}
    base = _series(spark, 3).withColumnRenamed("v", "pv_power_w_avg").withColumns(cols).withColumns(
        {"weather_condition_text": F.lit(None).cast("int"), "is_daylight": F.lit(1)})
    rs.write_reports(rs.report_rows(base, "Prediction", "2024-01-01"), store)
    rs.write_reports(rs.report_rows(base.limit(2), "Utfall", "2024-01-01"), store)
    again = base.withColumn("pv_power_w_avg", F.col("pv_power_w_avg") + 100)
    rs.write_reports(rs.report_rows(again, "Prediction", "2024-01-01"), store)
    rs.write_reports(rs.report_rows(again, "Prediction", "2024-01-01"), store)
    got = rs.read_store(spark, store)
    assert {(r.kind, r.n) for r in got.groupBy("kind").agg(F.count("*").alias("n")).collect()} == {
        ("Prediction", 3), ("Utfall", 2)}
    assert got.filter("kind = 'Prediction'").agg(F.min("pv_power_w_avg")).first()[0] == 100.0
    cat = {r.label: r.n_rows for r in rs.catalog(got).collect()}
    assert cat == {"Prediction_2024-01-01": 3, "Utfall_2024-01-01": 2}


def _gap_runs_by_scanning(readings, sun, sites, first_day, as_of, min_quarters):
    """Every inverter, site day and quarter checked one by one."""
    first, last = dt.date.fromisoformat(first_day), dt.date.fromisoformat(as_of) - dt.timedelta(days=1)
    light = {}
    for site, hour, elev in sun:
        key = (site, hour)
        light[key] = max(light.get(key, elev), elev)
    measured = {(inv, t) for _, inv, t, p, rec in readings
                if p is not None and rec >= t + dt.timedelta(minutes=15)}
    commissioned = dict(sites)
    out = []
    for site, inv in sorted({(s, i) for s, i, *_ in readings}):
        start = max(commissioned[site] or first, first)
        day = start
        while day <= last:
            run = []
            for q in range(97):
                t = dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=15 * q)
                hour = t.replace(minute=0)
                silent = q < 96 and light.get((site, hour), 0) > 0 and (inv, t) not in measured
                if silent:
                    run.append(t)
                    continue
                if len(run) >= min_quarters:
                    out.append((site, inv, day, run[0], run[-1] + dt.timedelta(minutes=15), len(run)))
                run = []
            day += dt.timedelta(days=1)
    return sorted(out)


@pytest.mark.parametrize("min_quarters", [1, 3])
def test_inverter_gap_runs_match_a_quarter_by_quarter_scan(spark, min_quarters):
    import random

    from solarcast.operators.energy import inverter_gap_alerts

    rnd = random.Random(7)
    # Made-up fleet: three sites, one commissioned inside the span, one with no date.
    sites = [(1, dt.date(2025, 6, 1)), (2, dt.date(2025, 6, 3)), (3, None)]
    inverters = {1: [11, 12], 2: [21], 3: [31, 32]}
    days = [dt.date(2025, 6, d) for d in (1, 2, 3, 4)]
    sun = []
    for site in inverters:
        for day in days:
            for h in range(24):
                if rnd.random() < 0.05:
                    continue  # hour missing from the sun table
                elev = 10.0 if 4 <= h <= 20 or site == 3 else -5.0
                hour = dt.datetime.combine(day, dt.time(h))
                sun.append((site, hour, elev))
                if rnd.random() < 0.05:
                    sun.append((site, hour, elev))  # exact copy
    readings = []
    for site, invs in inverters.items():
        for inv in invs:
            for day in days:
                for q in range(96):
                    t = dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=15 * q)
                    r = rnd.random()
                    if r < 0.15:
                        continue  # never written
                    power = None if r < 0.2 else round(rnd.uniform(-3, 4000), 1)
                    late = r < 0.3
                    recorded = t - dt.timedelta(hours=10) if late else t + dt.timedelta(minutes=20)
                    readings.append((site, inv, t, power, recorded))
    current = spark.createDataFrame(
        readings, "site_id long, inverter_id long, ts timestamp_ntz, pv_power_w_avg double, recorded_at timestamp_ntz")
    sun_df = spark.createDataFrame(sun, "site_id long, hour_ts timestamp_ntz, sun_elevation_deg double").withColumn(
        "sun_azimuth_deg", F.lit(180.0))
    sites_df = spark.createDataFrame(sites, "site_id long, commissioned_on date")
    got = inverter_gap_alerts(current, sun_df, sites_df, "2025-06-01", "2025-06-04", min_quarters)
    rows = sorted(tuple(r) for r in got.collect())
    expected = _gap_runs_by_scanning(readings, sun, sites, "2025-06-01", "2025-06-04", min_quarters)
    assert rows == expected and expected


def test_versions_are_sorted_only_once_they_are_together(spark):
    """Sorting before the shuffle would hold whole input splits in memory."""
    log = spark.createDataFrame([], "site_id long, inverter_id long, ts timestamp_ntz, pv_power_w_avg double, is_daylight int, recorded_at timestamp_ntz")
    measures = ", ".join(f"{c} double" for c in wx.MEASURES)
    weather = spark.createDataFrame([], f"site_id long, hour_ts string, issued_at timestamp_ntz, {measures}, weather_symbol string")
    codes = spark.createDataFrame([], "symbol string, code int")
    for chosen, key in ((rd.latest_writes(log), "inverter_id"), (wx.latest_issue(weather, codes), "site_id")):
        plan = chosen._jdf.queryExecution().executedPlan().toString()
        sorted_last, before = plan.split(f"Exchange hashpartitioning({key}")
        assert "DESC NULLS LAST" in sorted_last and "DESC NULLS LAST" not in before
