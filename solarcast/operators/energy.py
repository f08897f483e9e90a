"""Measured energy, value and quality analytics over site power and features.

Every total here is a grouped aggregate with map-side partial aggregation;
joins are against per-site or per-area tables. Quarter energy is
``max(power, 0) * 0.25 / 1000`` kWh with NULL power giving NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarcast.functions.solar import slot_energy_kwh, sum_or_zero
from solarcast.functions.text import area_or_unknown
from solarcast.functions.time import day_of, hour_start, midnight
from solarcast.operators.features import sun_positions
from solarcast.operators.quantiles import exact_median

QUANTILE_ACCURACY = 10_000  # rank error at most n / 10000


def site_areas(sites: DataFrame) -> DataFrame:
    """site_id -> cleaned bidding area, 'UNKNOWN' when NULL."""
    return sites.select("site_id", area_or_unknown("price_area").alias("price_area"))


def hourly_energy(power: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Energy per series and clock hour, with the number of quarters."""
    return power.groupBy(*keys, hour_start("ts").alias("hour_start")).agg(
        sum_or_zero(slot_energy_kwh("pv_power_w_avg")).alias("energy_kwh"),
        F.count("*").alias("n_quarters"),
    )


def daily_energy(power: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Energy per series and calendar day, with quarter and NULL counts."""
    return power.groupBy(*keys, day_of("ts").alias("day")).agg(
        sum_or_zero(slot_energy_kwh("pv_power_w_avg")).alias("energy_kwh"),
        F.count("*").alias("n_quarters"),
        F.count_if(F.col("pv_power_w_avg").isNull()).alias("n_null"),
    )


def area_daily_energy(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Per bidding area and day: sites with a row and their total energy."""
    return (
        daily.join(site_areas(sites), "site_id", "left")
        .withColumn("price_area", F.coalesce("price_area", F.lit("UNKNOWN")))
        .groupBy("price_area", "day")
        .agg(F.count("*").alias("n_sites"), F.sum("energy_kwh").alias("energy_kwh"))
    )


def capacity_factor(daily: DataFrame, sites: DataFrame, as_of) -> DataFrame:
    """Daily energy over what nameplate capacity could give in 24 hours."""
    cap = sites.select("site_id", "capacity_kw")
    rows = daily.filter(F.col("day") < F.lit(str(as_of)[:10]).cast("date")).join(cap, "site_id", "left")
    factor = F.when(F.col("capacity_kw") > 0, F.col("energy_kwh") / (F.col("capacity_kw") * 24))
    return rows.select("site_id", "day", "energy_kwh", "capacity_kw", factor.alias("capacity_factor"))


def peak_quarter(power: DataFrame, as_of) -> DataFrame:
    """Per site and day: the highest measured power and the earliest quarter holding it."""
    rows = power.filter((F.col("ts") < midnight(as_of)) & F.col("pv_power_w_avg").isNotNull())
    peak = rows.groupBy("site_id", day_of("ts").alias("day")).agg(
        F.min(F.struct((-F.col("pv_power_w_avg")).alias("neg"), F.col("ts"))).alias("_p")
    )
    return peak.select(
        "site_id", "day", F.col("_p.ts").alias("peak_ts"), (-F.col("_p.neg") + 0.0).alias("peak_w")
    )


def site_days(sites: DataFrame, first_day, as_of) -> DataFrame:
    """(site_id, day) from commissioning (or ``first_day``) to the day before ``as_of``."""
    start = F.greatest(F.col("commissioned_on"), F.lit(str(first_day)[:10]).cast("date"))
    end = F.date_sub(F.lit(str(as_of)[:10]).cast("date"), 1)
    span = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY")))
    return sites.select("site_id", F.explode(span).alias("day"))


def reading_gaps(power: DataFrame, sites: DataFrame, first_day, as_of, slots_per_day: int = 96) -> DataFrame:
    """Per site and day from commissioning (or ``first_day``) to the day before ``as_of``.

    Days are generated per site from the register, so a day with nothing
    present still gets a row.
    """
    days = site_days(sites, first_day, as_of)
    present = (
        power.filter(F.col("pv_power_w_avg").isNotNull())
        .groupBy("site_id", day_of("ts").alias("day"))
        .agg(F.count("*").alias("n_present"))
    )
    out = days.join(present, ["site_id", "day"], "left")
    n = F.coalesce("n_present", F.lit(0)).cast("long")
    return out.select("site_id", "day", n.alias("n_present"), (F.lit(slots_per_day) - n).alias("n_missing"))


def quarter_value(view: DataFrame) -> DataFrame:
    """Feature rows with quarter energy and its value at the spot price."""
    e = slot_energy_kwh("pv_power_w_avg")
    return view.withColumn("_e", e).withColumn("_v", F.col("_e") * F.col("price_sek_kwh"))


def actual_value(view: DataFrame, as_of) -> DataFrame:
    """Per site and past day: measured energy and its value at the quarter price."""
    rows = quarter_value(view.filter(F.col("ts") < midnight(as_of)))
    return rows.groupBy("site_id", day_of("ts").alias("day")).agg(
        sum_or_zero("_e").alias("energy_kwh"), sum_or_zero("_v").alias("value_sek")
    )


def negative_price_energy(view: DataFrame, sites: DataFrame, as_of) -> DataFrame:
    """Per bidding area and past day: energy produced while the price was negative."""
    rows = quarter_value(view.filter(F.col("ts") < midnight(as_of))).join(site_areas(sites), "site_id", "left")
    agg = rows.groupBy(
        F.coalesce("price_area", F.lit("UNKNOWN")).alias("price_area"), day_of("ts").alias("day")
    ).agg(
        sum_or_zero("_e").alias("energy_kwh"),
        sum_or_zero(F.when(F.col("price_sek_kwh") < 0, F.col("_e"))).alias("negative_kwh"),
    )
    return agg.withColumn(
        "share", F.when(F.col("energy_kwh") != 0, F.col("negative_kwh") / F.col("energy_kwh"))
    )


def capture_price(view: DataFrame, sites: DataFrame, as_of) -> DataFrame:
    """Per bidding area and past day: the energy-weighted price solar production captured."""
    rows = (
        quarter_value(view.filter(F.col("ts") < midnight(as_of)))
        .filter(F.col("_e").isNotNull() & F.col("price_sek_kwh").isNotNull())
        .join(site_areas(sites), "site_id", "left")
    )
    agg = rows.groupBy(
        F.coalesce("price_area", F.lit("UNKNOWN")).alias("price_area"), day_of("ts").alias("day")
    ).agg(
        F.sum("_e").alias("energy_kwh"),
        F.sum("_v").alias("value_sek"),
        F.avg("price_sek_kwh").alias("base_price"),
    )
    return agg.select(
        "price_area", "day", "energy_kwh", "value_sek",
        F.when(F.col("energy_kwh") != 0, F.col("value_sek") / F.col("energy_kwh")).alias("capture_price"),
        "base_price",
    )


def price_coverage(prices: DataFrame, first_day, last_day, slots_per_day: int = 96) -> DataFrame:
    """Per bidding area and day in ``[first_day, last_day]``: quarters with and without a price."""
    d0 = F.lit(str(first_day)[:10]).cast("date")
    d1 = F.lit(str(last_day)[:10]).cast("date")
    areas = prices.select("price_area").distinct()
    span = F.when(d0 <= d1, F.sequence(d0, d1, F.expr("INTERVAL 1 DAY")))
    days = areas.select("price_area", F.explode(span).alias("day"))
    priced = (
        prices.filter(F.col("price_sek_kwh").isNotNull())
        .select("price_area", day_of("ts").alias("day"), "ts")
        .distinct()
        .groupBy("price_area", "day")
        .agg(F.count("*").alias("n_priced"))
    )
    out = days.join(priced, ["price_area", "day"], "left")
    n = F.coalesce("n_priced", F.lit(0)).cast("long")
    return out.select("price_area", "day", n.alias("n_priced"), (F.lit(slots_per_day) - n).alias("n_missing"))


def inverter_underperformance(current: DataFrame, as_of, threshold: float = 0.8) -> DataFrame:
    """Inverter-days whose energy is below ``threshold`` times the site's median that day.

    The median over a site's inverters is exact and never gathers a site's
    inverters into one task (see ``quantiles.exact_median``), so a park with
    a large share of all inverters is handled like any other site.
    """
    rows = current.filter(F.col("ts") < midnight(as_of))
    inv = rows.groupBy("site_id", "inverter_id", day_of("ts").alias("day")).agg(
        sum_or_zero(slot_energy_kwh("pv_power_w_avg")).alias("energy_kwh")
    )
    medians = exact_median(inv, ["site_id", "day"], "energy_kwh", out="site_median_kwh")
    out = inv.join(medians.filter(F.col("n") >= 2), ["site_id", "day"])
    ratio = F.when(F.col("site_median_kwh") != 0, F.col("energy_kwh") / F.col("site_median_kwh"))
    return out.select(
        "inverter_id", "day", "site_id", "energy_kwh", "site_median_kwh",
        ratio.alias("ratio"), (ratio < threshold).alias("flagged"),
    )


def power_quantiles(power: DataFrame, as_of, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per site: median and 90th percentile of positive measured power before ``as_of``.

    ``percentile_approx`` keeps a bounded sketch per site (rank error at most
    n / accuracy), merged across partitions; the count is exact.
    """
    rows = power.filter((F.col("ts") < midnight(as_of)) & (F.col("pv_power_w_avg") > 0))
    q = rows.groupBy("site_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx("pv_power_w_avg", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("site_id", "n", F.col("_q")[0].alias("p50_w"), F.col("_q")[1].alias("p90_w"))


def area_energy_quantiles(daily: DataFrame, sites: DataFrame, as_of,
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per bidding area and past day: 10th, 50th and 90th percentile of site energy."""
    rows = daily.filter(F.col("day") < F.lit(str(as_of)[:10]).cast("date")).join(
        site_areas(sites), "site_id", "left"
    )
    q = rows.groupBy(F.coalesce("price_area", F.lit("UNKNOWN")).alias("price_area"), "day").agg(
        F.count("*").alias("n_sites"),
        F.percentile_approx("energy_kwh", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "price_area", "day", "n_sites",
        F.col("_q")[0].alias("p10_kwh"), F.col("_q")[1].alias("p50_kwh"), F.col("_q")[2].alias("p90_kwh"),
    )


def reporting_sites(accepted: DataFrame) -> DataFrame:
    """Per day: sites with at least one measurement (not a placeholder written ahead).

    Counted exactly in two aggregation steps: the distinct (day, site) pairs
    are a small table, so exactness costs no more than a sketch here.
    """
    measured = accepted.filter(
        F.col("pv_power_w_avg").isNotNull()
        & (F.col("recorded_at") >= F.col("ts") + F.expr("INTERVAL 15 MINUTES"))
    )
    pairs = measured.select(day_of("ts").alias("day"), "site_id").distinct()
    return pairs.groupBy("day").agg(F.count("*").alias("n_sites"))


def daylight_quarters(sun: DataFrame, first_day, as_of) -> DataFrame:
    """(site_id, day, q, ts) for every quarter whose hour has the sun above the horizon.

    ``q`` is the quarter's number within its day (0-95). An hour without a sun
    row is not known to be daylight, so its quarters are left out.
    """
    hours = sun_positions(sun).filter(
        (F.col("sun_elevation_deg") > 0)
        & (F.col("hour_ts") >= midnight(first_day))
        & (F.col("hour_ts") < midnight(as_of))
    )
    quarter = F.explode(F.sequence(F.lit(0), F.lit(3))).alias("k")
    rows = hours.select("site_id", "hour_ts", quarter)
    ts = F.col("hour_ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("k") * 15)
    return rows.select(
        "site_id",
        day_of("hour_ts").alias("day"),
        (F.hour("hour_ts") * 4 + F.col("k")).alias("q"),
        ts.alias("ts"),
    )


def inverter_gap_alerts(current: DataFrame, sun: DataFrame, sites: DataFrame, first_day, as_of,
                        min_quarters: int = 8, inverters: DataFrame | None = None) -> DataFrame:
    """Runs of at least ``min_quarters`` consecutive daylight quarters in which an
    inverter has no measured reading, on the days before ``as_of``.

    A quarter counts as measured when the slot's current value is not NULL and
    was written after the slot ended (a value written ahead is a placeholder).
    Inverters are those seen in the readings, over their site's days since
    commissioning; pass ``inverters`` (site_id, inverter_id) to take them from
    the raw log without a second latest-write merge. Runs stay within one
    calendar day, so every window partition holds at most 96 rows however long
    the history or large the site.
    """
    measured = current.filter(
        F.col("pv_power_w_avg").isNotNull()
        & (F.col("recorded_at") >= F.col("ts") + F.expr("INTERVAL 15 MINUTES"))
        & (F.col("ts") >= midnight(first_day))
        & (F.col("ts") < midnight(as_of))
    ).select("inverter_id", "ts")
    if inverters is None:
        inverters = current.select("site_id", "inverter_id").distinct()
    grid = (
        inverters.join(site_days(sites, first_day, as_of), "site_id")
        .join(daylight_quarters(sun, first_day, as_of), ["site_id", "day"])
    )
    missing = grid.join(measured, ["inverter_id", "ts"], "left_anti")
    run = F.col("q") - F.row_number().over(Window.partitionBy("inverter_id", "day").orderBy("q"))
    runs = missing.withColumn("_run", run).groupBy("site_id", "inverter_id", "day", "_run").agg(
        F.min("ts").alias("gap_start"),
        F.max("ts").alias("_last"),
        F.count("*").alias("n_quarters"),
    )
    return runs.filter(F.col("n_quarters") >= min_quarters).select(
        "site_id", "inverter_id", "day", "gap_start",
        (F.col("_last") + F.expr("INTERVAL 15 MINUTES")).alias("gap_end"),
        "n_quarters",
    )
