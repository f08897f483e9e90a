"""Battery plans against an exhaustive search, and forecast comparisons by hand; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from solarcast.operators import battery

START = dt.datetime(2025, 6, 1)
QUARTER = dt.timedelta(minutes=15)


def decimal(value: int | None) -> float | None:
    return None if value is None else float(value)


def best_income(day, size: int) -> float:
    """The best income over all whole-kWh plans of a day of (energy, price)."""
    best = {0: 0.0}
    for energy, price in day:
        if energy is None or price is None:
            continue
        after = defaultdict(lambda: float("-inf"))
        for level, income in best.items():
            for new in range(min(size, level + energy) + 1):
                after[new] = max(after[new], income + (energy + level - new) * price)
        best = after
    return max(best.values())


@pytest.fixture(scope="module")
def days():
    draw = random.Random(3)
    pick = lambda low, high: None if draw.random() < 0.1 else draw.randint(low, high)
    return {site: [(pick(0, 4), pick(-3, 6)) for _ in range(draw.randint(1, 14))] for site in range(80)} | {99: [(None, 1), (2, None)]}


def test_day_plan_is_valid_and_earns_the_most(spark, days):
    rows = [(s, START + i * QUARTER, decimal(e), decimal(p)) for s, day in days.items() for i, (e, p) in enumerate(day)]
    table = spark.createDataFrame(rows, "site_id long, ts timestamp_ntz, energy_kwh double, price_sek_kwh double")
    planned = defaultdict(list)
    for r in battery.day_plan(table, 5).orderBy("site_id", "ts").collect():
        planned[r["site_id"]].append(r)
    assert {s: len(p) for s, p in planned.items()} == {s: len(d) for s, d in days.items()}
    for site, plan in planned.items():
        level = income = 0.0
        for r in plan:
            tradable = r["energy_kwh"] is not None and r["price_sek_kwh"] is not None
            assert 0 <= r["stored_kwh"] <= (r["energy_kwh"] if tradable else 0) and r["released_kwh"] >= 0
            assert not (r["stored_kwh"] and r["released_kwh"]) and (tradable or not r["released_kwh"])
            level += r["stored_kwh"] - r["released_kwh"]
            assert r["level_kwh"] == pytest.approx(level) and 0 <= r["level_kwh"] <= 5
            if tradable:
                income += (r["energy_kwh"] - r["stored_kwh"] + r["released_kwh"]) * r["price_sek_kwh"]
        assert plan[0]["plan_value_sek"] == pytest.approx(income) == pytest.approx(best_income(days[site], 5)), site
        assert plan[0]["plain_value_sek"] == sum(e * p for e, p in days[site] if None not in (e, p))


def test_size_study_adds_up_the_best_days(spark, days):
    rows = [(s % 7, dt.date(2025, 1, 1) + dt.timedelta(s), START + i * QUARTER, decimal(e), decimal(p))
            for s, day in days.items() for i, (e, p) in enumerate(day)]
    table = spark.createDataFrame(rows, "site_id long, day date, ts timestamp_ntz, energy_kwh double, price_sek_kwh double")
    found = {(r["site_id"], r["battery_kwh"]): r for r in battery.size_study(table, [1, 6]).collect()}
    assert len(found) == 14
    for (site, size), r in found.items():
        own = [day for s, day in days.items() if s % 7 == site]
        assert r["n_days"] == len(own) and r["gain_sek"] >= 0
        assert r["value_sek"] == pytest.approx(sum(best_income(day, int(size)) for day in own))


def test_sizes_are_planned_side_by_side(spark):
    schema = "site_id long, day date, ts timestamp_ntz, energy_kwh double, price_sek_kwh double"
    plan = battery.size_study(spark.createDataFrame([], schema), [1, 6])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Window")  # rows are repeated per size only once a day is one row
