"""Measured-energy, value and monitoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.constants import SNAPSHOT_DATE, SPAN_END, SPAN_START
from solarcast.functions.solar import slot_energy_kwh
from solarcast.functions.time import day_of, midnight
from solarcast.operators import battery
from solarcast.operators import energy as en
from solarcast.operators import neighbours as nb
from solarcast.plans.inputs import accepted_readings, current_readings, feature_view, site_power, table


def actual_hourly_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured energy per site and clock hour."""
    return en.hourly_energy(site_power(spark, tables_dir))


def actual_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured energy per site and calendar day."""
    return en.daily_energy(site_power(spark, tables_dir))


def area_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured energy per bidding area and day."""
    return en.area_daily_energy(actual_daily_energy(spark, tables_dir), table(spark, tables_dir, "sites"))


def capacity_factor(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Daily measured energy over nameplate capacity times 24 hours."""
    return en.capacity_factor(actual_daily_energy(spark, tables_dir), table(spark, tables_dir, "sites"), as_of)


def site_vs_neighbours(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE, count: int = 5) -> DataFrame:
    """Sites whose daily yield falls well below that of the ``count`` nearest sites.

    Yield is compared as capacity factor, among sites with a known capacity.
    This also finds faults at sites with a single inverter.
    """
    sites = table(spark, tables_dir, "sites").filter(F.col("capacity_kw") > 0)
    factors = capacity_factor(spark, tables_dir, as_of).filter(F.col("capacity_factor").isNotNull())
    return nb.compare_with_neighbours(factors, nb.nearest_sites(sites, count))


def peak_quarter(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Per site and past day: the quarter-hour of highest measured power."""
    return en.peak_quarter(site_power(spark, tables_dir), as_of)


def reading_gaps(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE,
                 first_day: str = SPAN_START) -> DataFrame:
    """Per site and day since commissioning: quarters without a measured value."""
    return en.reading_gaps(site_power(spark, tables_dir), table(spark, tables_dir, "sites"), first_day, as_of)


def inverter_gap_alerts(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE,
                        first_day: str | None = None, min_hours: int = 2) -> DataFrame:
    """Inverters that went at least ``min_hours`` of daylight without a measured reading.

    The per-inverter view of reading_gaps: a site can report every quarter
    while one of its inverters is silent, which only shows at inverter level.
    Covers the days from ``first_day``, by default the first day of the log.
    """
    log = accepted_readings(spark, tables_dir)
    register = log.select("site_id", "inverter_id").distinct()
    first_day = first_day or log.agg(F.min("ts").cast("date")).first()[0] or as_of
    return en.inverter_gap_alerts(
        current_readings(spark, tables_dir), table(spark, tables_dir, "sun_hourly"),
        table(spark, tables_dir, "sites"), first_day, as_of, min_quarters=4 * min_hours,
        inverters=register,
    )


def actual_value_sek(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Per site and past day: measured energy valued at the quarter-hour spot price."""
    return en.actual_value(feature_view(spark, tables_dir), as_of)


def battery_size_study(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE,
                       sizes: tuple[float, ...] = (5, 10, 15, 20)) -> DataFrame:
    """Per site: what its past production would have earned with batteries of several sizes."""
    past = feature_view(spark, tables_dir).filter(F.col("ts") < midnight(as_of))
    quarters = past.select(
        "site_id", day_of("ts").alias("day"), "ts", slot_energy_kwh("pv_power_w_avg").alias("energy_kwh"), "price_sek_kwh"
    )
    return battery.size_study(quarters, sizes)


def negative_price_energy(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Per area and past day: energy produced while the spot price was negative."""
    return en.negative_price_energy(feature_view(spark, tables_dir), table(spark, tables_dir, "sites"), as_of)


def capture_price(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Per area and past day: the energy-weighted spot price solar production captured."""
    return en.capture_price(feature_view(spark, tables_dir), table(spark, tables_dir, "sites"), as_of)


def price_coverage(spark: SparkSession, tables_dir: str, first_day: str = SPAN_START,
                   last_day: str = SPAN_END) -> DataFrame:
    """Per area and day: quarter-hours with and without a spot price."""
    return en.price_coverage(table(spark, tables_dir, "spot_prices"), first_day, last_day)


def inverter_underperformance(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Inverter-days well below the median inverter of their site that day."""
    return en.inverter_underperformance(current_readings(spark, tables_dir), as_of)


def approx_power_quantiles(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Per site: approximate median and 90th percentile of positive measured power."""
    return en.power_quantiles(site_power(spark, tables_dir), as_of)


def approx_area_energy_quantiles(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Per area and past day: approximate 10th, 50th and 90th percentile of site energy."""
    return en.area_energy_quantiles(actual_daily_energy(spark, tables_dir), table(spark, tables_dir, "sites"), as_of)


def site_daily_summary(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """One monitoring row per site and past day: energy, value, peak, capacity factor, gaps."""
    keys = ["site_id", "day"]
    gaps = reading_gaps(spark, tables_dir, as_of).select(*keys, "n_missing")
    value = actual_value_sek(spark, tables_dir, as_of)
    peak = peak_quarter(spark, tables_dir, as_of)
    cf = capacity_factor(spark, tables_dir, as_of).select(*keys, "capacity_factor")
    out = gaps.join(value, keys, "left").join(peak, keys, "left").join(cf, keys, "left")
    return out.select(
        "site_id", "day", "energy_kwh", "value_sek", "peak_w", "peak_ts", "capacity_factor", "n_missing"
    )
