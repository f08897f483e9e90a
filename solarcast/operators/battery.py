"""The most valuable use of a home battery over one day of known quarters.

The battery starts the day empty, takes only the site's own production and
loses nothing; what it holds at midnight earns nothing. In each quarter it pays
to hold back as much as a later, better-priced quarter can still sell without
the battery overflowing before then. That amount depends on the day's prices
and the energy made until that quarter only, so a day is planned by window
functions over its at most 96 quarters. The cumulated limits then give the
level of the battery directly, without stepping from quarter to quarter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _tradable() -> Column:
    return F.col("energy_kwh").isNotNull() & F.col("price_sek_kwh").isNotNull()


def with_sale_outlook(quarters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``quarters`` with what a plan for any battery size needs.

    ``keys`` identify one site's day. Adds ``_energy`` (0 in a quarter without
    energy or price), ``_made`` (the day's energy up to and with the quarter)
    and ``_until_better``: the energy made between the quarter and the next one
    with a higher price, NULL when none follows. Midnight counts as a price of
    0, since energy may be kept rather than sold at a negative price.
    """
    day = Window.partitionBy(*keys)
    ordered = day.orderBy("ts")
    rows = quarters.withColumn("_energy", F.when(_tradable(), F.col("energy_kwh")).otherwise(0.0))
    rows = rows.withColumn("_made", F.sum("_energy").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    offer = F.struct(F.col("price_sek_kwh").alias("price"), (F.col("_made") - F.col("_energy")).alias("made"))
    later = F.collect_list(F.when(_tradable(), offer)).over(ordered.rowsBetween(1, Window.unboundedFollowing))
    rows = rows.withColumn("_later", later).withColumn("_total", F.sum("_energy").over(day))
    better = F.get(F.filter("_later", lambda q: q["price"] > F.col("price_sek_kwh")), F.lit(0))["made"]
    midnight = F.when(F.col("price_sek_kwh") < 0, F.col("_total"))
    return rows.withColumn("_until_better", F.coalesce(better, midnight) - F.col("_made")).drop("_later", "_total")


def with_battery_plan(outlook: DataFrame, keys: Sequence[str], battery_kwh: Column) -> DataFrame:
    """Adds ``stored_kwh``, ``released_kwh``, ``level_kwh`` and ``gain_sek`` per quarter.

    ``gain_sek`` is the quarter's income above selling its energy at once,
    negative while storing. ``battery_kwh`` must be the same on all rows of a day.
    """
    ordered = Window.partitionBy(*keys).orderBy("ts")
    hold = F.coalesce(F.greatest(F.lit(0.0), battery_kwh - F.col("_until_better")), F.lit(0.0))
    limit = F.when(_tradable(), hold - F.col("_made"))
    lowest = F.least(F.lit(0.0), F.min(limit).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    level = F.least(battery_kwh, F.greatest(F.lit(0.0), F.col("_made") + lowest))
    rows = outlook.withColumn("level_kwh", level)
    rows = rows.withColumn("_before", F.lag("level_kwh", 1, 0.0).over(ordered))
    stored = F.least(F.greatest(F.col("level_kwh") - F.col("_before"), F.lit(0.0)), F.col("_energy"))
    released = F.greatest(F.col("_before") - F.col("level_kwh"), F.lit(0.0))
    rows = rows.withColumn("stored_kwh", stored).withColumn("released_kwh", released)
    gain = F.when(_tradable(), (F.col("released_kwh") - F.col("stored_kwh")) * F.col("price_sek_kwh")).otherwise(0.0)
    return rows.withColumn("gain_sek", gain).drop("_before")


def day_plan(quarters: DataFrame, battery_kwh: float, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """One day's plan per series: when to store and release, and the income with and without the battery."""
    keys = list(keys)
    rows = with_battery_plan(with_sale_outlook(quarters, keys), keys, F.lit(float(battery_kwh)))
    day = Window.partitionBy(*keys)
    plain = F.coalesce(F.sum(F.col("energy_kwh") * F.col("price_sek_kwh")).over(day), F.lit(0.0))
    return rows.withColumn("plain_value_sek", plain).select(
        *keys, "ts", "energy_kwh", "price_sek_kwh", "stored_kwh", "released_kwh", "level_kwh",
        (F.col("plain_value_sek") + F.sum("gain_sek").over(day)).alias("plan_value_sek"), "plain_value_sek",
    )


def size_study(quarters: DataFrame, sizes: Sequence[float]) -> DataFrame:
    """Per site and battery size: the income of all days with the best plan for each day.

    ``quarters`` has site_id, day, ts, energy_kwh and price_sek_kwh. The prices
    ahead are looked up once for all sizes, and the sizes are planned side by
    side: quarters are neither repeated nor sorted again per size.
    """
    keys = ["site_id", "day"]
    planned = with_sale_outlook(quarters, keys)
    for i, size in enumerate(sizes):
        planned = with_battery_plan(planned, keys, F.lit(float(size))).withColumnRenamed("gain_sek", f"_gain_{i}")
        planned = planned.drop("stored_kwh", "released_kwh", "level_kwh")
    gains = [F.struct(F.lit(float(s)).alias("battery_kwh"), F.sum(f"_gain_{i}").alias("gain")) for i, s in enumerate(sizes)]
    days = planned.groupBy(*keys).agg(
        F.sum(F.col("energy_kwh") * F.col("price_sek_kwh")).alias("plain"), F.array(*gains).alias("_gains")
    )
    totals = days.select(*keys, "plain", F.inline("_gains")).groupBy("site_id", "battery_kwh").agg(
        F.count("*").alias("n_days"),
        F.coalesce(F.sum("plain"), F.lit(0.0)).alias("plain_value_sek"),
        F.greatest(F.sum("gain"), F.lit(0.0)).alias("gain_sek"),
    )
    return totals.select(
        "site_id", "battery_kwh", "n_days", "plain_value_sek",
        (F.col("plain_value_sek") + F.col("gain_sek")).alias("value_sek"), "gain_sek",
    )


def follow_plan(plan: DataFrame, battery_kwh: float, keys: Sequence[str]) -> DataFrame:
    """What a battery really stores and releases when a plan meets other energy than it was made for.

    ``plan`` has per quarter ``planned_store_kwh`` and ``planned_release_kwh``,
    the real ``energy_kwh``, and ``price_sek_kwh``. A quarter stores what the plan
    says as far as there is energy and room, and releases as far as there is
    content. Nothing happens in quarters without energy or price. Each level
    depends on the one before, so a day's at most 96 quarters are stepped through in order.
    """
    fields = ("ts", "energy_kwh", "price_sek_kwh", "planned_store_kwh", "planned_release_kwh")
    days = plan.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_quarters"))
    done = ", ".join(f"{c}: {'timestamp_ntz' if c == 'ts' else 'double'}" for c in (*fields, "stored_kwh", "released_kwh", "level_kwh"))
    start = F.struct(F.lit(0.0).alias("level"), F.array().cast(f"array<struct<{done}>>").alias("rows"))

    def step(state: Column, q: Column) -> Column:
        level, open_ = state["level"], q["energy_kwh"].isNotNull() & q["price_sek_kwh"].isNotNull()
        stored = F.when(open_, F.least(q["planned_store_kwh"], q["energy_kwh"], F.lit(float(battery_kwh)) - level)).otherwise(0.0)
        released = F.when(open_, F.least(q["planned_release_kwh"], level)).otherwise(0.0)
        after = level + stored - released
        row = F.struct(*[q[c].alias(c) for c in fields], stored.alias("stored_kwh"), released.alias("released_kwh"), after.alias("level_kwh"))
        return F.struct(after.alias("level"), F.concat(state["rows"], F.array(row)).alias("rows"))

    return days.select(*keys, F.inline(F.aggregate("_quarters", start, step, lambda state: state["rows"])))
