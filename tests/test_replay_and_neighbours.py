"""Runs replayed with past knowledge, nearest sites, forecast tracking and database ranges."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from solarcast.operators import neighbours as nb
from solarcast.plans import energy, publish
from solarcast.plans.inputs import table
from solarcast.sources.report_store import read_store
from solarcast.sources.tables import ts_predicates
from solarcast.streaming.tracking import forecast_tracking_stream

from .conftest import data_dir

TABLES = ("pv_quarters", "weather_hourly", "condition_codes", "sun_hourly", "sites", "spot_prices")


def _distance(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h))))


@pytest.mark.parametrize("n", [0, 1, 4, 400])
def test_nearest_sites_equal_comparison_of_all(spark, n):
    """Made-up places: a crowded town, equal places, the date line, a pole and far islands."""
    draw = random.Random(n)
    places = [(59.3 + draw.randint(0, 9) / 100, 18.0 + draw.randint(0, 9) / 100) for _ in range(n // 2)]
    places += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(n // 4)]
    places += [(10.0, draw.choice([-179.99, 179.99])) for _ in range(n // 8)]
    places += [(89.9, draw.uniform(-180, 180)) for _ in range(n - len(places))]
    sites = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "site_id long, latitude double, longitude double")
    found = defaultdict(list)
    for r in nb.nearest_sites(sites).orderBy("site_id", "distance_m", "neighbour_id").collect():
        found[r.site_id].append((r.distance_m, r.neighbour_id))
    for i, p in enumerate(places):
        assert found[i] == sorted((_distance(p, q), j) for j, q in enumerate(places) if j != i)[:5]


def test_few_pairs_are_left_to_rank(spark):
    """Made-up sites on a grid: of all that the cells around a site hold, only a part can be its nearest."""
    sites = spark.range(1600).selectExpr("id as site_id", "55 + (id % 40) / 20 as latitude", "15 + floor(id / 40) / 12 as longitude")
    fewest, mean = nb.near_pairs(sites).groupBy("site_id").count().agg(F.min("count"), F.avg("count")).first()
    assert fewest >= 5 and mean < 1600 / 4


def test_neighbour_comparison_by_hand(spark):
    day = dt.date(2025, 6, 1)
    factors = spark.createDataFrame([(1, day, 0.1), (2, day, 0.2), (3, day, 0.3), (4, day, 0.0)], "site_id long, day date, capacity_factor double")
    pairs = [(1, 2), (1, 3), (1, 9), (2, 4), (3, 8)]
    neighbours = spark.createDataFrame(pairs, "site_id long, neighbour_id long")
    found = {r.site_id: r for r in nb.compare_with_neighbours(factors, neighbours).collect()}
    assert set(found) == {1, 2}
    assert (found[1].n_neighbours, found[1].neighbour_median, found[1].flagged) == (2, 0.25, True)
    assert (found[2].ratio, found[2].flagged) == (None, False)


def test_fleet_is_compared_with_its_neighbours(spark):
    folder = data_dir("sf0.01")
    rows = energy.site_vs_neighbours(spark, folder).collect()
    known = energy.capacity_factor(spark, folder).filter("capacity_factor is not null").count()
    assert 0 < len(rows) <= known and all(1 <= r.n_neighbours <= 5 for r in rows) and any(r.flagged for r in rows)


@pytest.mark.parametrize("parts", [1, 2, 7])
def test_database_ranges_cover_every_row_once(spark, parts):
    moments = [None, "1970-01-01 00:00:00", "2025-06-01 00:00:00", "2025-06-11 00:00:00", "2025-06-30 23:59:59.999", "2025-07-01 00:00:00", "2999-01-01 00:00:00"]
    moments += [f"2025-06-{d:02d} {h:02d}:15:00" for d in range(1, 31) for h in range(0, 24, 5)]
    rows = spark.createDataFrame([(m,) for m in moments], "ts string").select(F.col("ts").cast("timestamp_ntz").alias("ts"))
    ranges = ts_predicates("2025-06-01", "2025-06-30", parts)
    assert len(ranges) == parts
    hits = sum(F.when(F.expr(r), 1).otherwise(0) for r in ranges)
    assert rows.filter(hits != 1).count() == 0
    assert all(rows.filter(r).count() > 10 for r in ranges)
    with pytest.raises(ValueError):
        ts_predicates("2025-06-02", "2025-06-01", parts)
