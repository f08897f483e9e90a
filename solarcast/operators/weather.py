"""Hourly weather forecasts: hour parsing, condition codes and issue selection.

Each forecast hour may be issued more than once (a day-ahead issue and a
morning reissue). The weather a run uses for an hour is its latest issue; ties
on the issue time go to the larger cloud cover, NULL lowest. As with readings,
that is a maximum over an ordering: a top-1 per site and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarcast.functions.text import symbol_key
from solarcast.functions.time import day_of, parse_hour_text, ts_lit
from solarcast.operators.versions import versions

MEASURES = (
    "weather_cloud_pct",
    "weather_temperature",
    "weather_precip_mm",
    "weather_pressure_hpa",
)


def with_parsed_hour(weather: DataFrame, out: str = "parsed_hour") -> DataFrame:
    """Add the forecast hour as a timestamp; malformed text gives NULL."""
    return weather.withColumn(out, parse_hour_text("hour_ts"))


def with_condition_code(rows: DataFrame, codes: DataFrame, out: str = "weather_condition_text") -> DataFrame:
    """Add the numeric condition code of ``weather_symbol``.

    The symbol is trimmed and lower-cased before the lookup; unknown or NULL
    symbols give NULL and the row is kept. The lookup is keyed on a unique
    symbol, so the left join neither drops nor repeats rows. Spark broadcasts
    the lookup when its measured size allows and shuffles otherwise.
    """
    lookup = codes.select(F.col("symbol").alias("_sym"), F.col("code").alias(out))
    keyed = rows.withColumn("_sym", symbol_key("weather_symbol"))
    return keyed.join(lookup, "_sym", "left").drop("_sym")


def _latest_issue_first():
    # Latest issue first; ties to the larger cloud cover (NULL lowest), then a
    # fixed order on the remaining fields so the choice is deterministic.
    return [
        F.col("issued_at").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in MEASURES],
        F.col("weather_symbol").desc_nulls_last(),
    ]


def latest_issue(weather: DataFrame, codes: DataFrame) -> DataFrame:
    """One weather row per (site_id, hour): the latest issue, code decoded.

    Rows whose hour text does not parse are dropped. The selection is a
    per-(site, hour) top-1; rows are sorted only once they are together.
    """
    parsed = with_parsed_hour(weather).filter(F.col("parsed_hour").isNotNull())
    newest = Window.partitionBy("site_id", "parsed_hour").orderBy(*_latest_issue_first())
    picked = parsed.repartition("site_id", "parsed_hour").withColumn("_rank", F.row_number().over(newest)).filter(F.col("_rank") == 1)
    flat = picked.select(
        "site_id",
        F.col("parsed_hour").alias("hour_ts"),
        "issued_at",
        *MEASURES,
        "weather_symbol",
    )
    return with_condition_code(flat, codes)


def issue_as_of(weather: DataFrame, codes: DataFrame, cutoff) -> DataFrame:
    """The latest issue per site and hour among those issued by ``cutoff``."""
    return latest_issue(weather.filter(F.col("issued_at") <= ts_lit(cutoff)), codes)


def issue_versions(weather: DataFrame, codes: DataFrame) -> DataFrame:
    """Per site and hour its forecast issues, ``issues``, each with the time span in which it was the latest.

    An hour is issued a few times at most, so the lists stay short.
    """
    parsed = with_parsed_hour(weather).filter(F.col("parsed_hour").isNotNull())
    dated = with_condition_code(versions(parsed, ["site_id", "parsed_hour"], "issued_at", _latest_issue_first()), codes)
    issue = F.struct("known_from", "known_until", *MEASURES, "weather_condition_text")
    return dated.groupBy("site_id", F.col("parsed_hour").alias("hour_ts")).agg(F.collect_list(issue).alias("issues"))


def revision_spread(weather: DataFrame) -> DataFrame:
    """Per site and day: how much reissues changed cloud cover from the first issue.

    For hours issued at two or more distinct times, change is the last issue's
    cloud cover minus the first issue's. The first issue is the earliest, ties
    to the larger cloud cover (NULL lowest).
    """
    parsed = with_parsed_hour(weather).filter(F.col("parsed_hour").isNotNull())
    cloud = F.col("weather_cloud_pct")
    # Ascending order that puts the larger cloud cover first and NULL last.
    first_rank = F.coalesce(-cloud, F.lit(float("inf")))
    hours = parsed.groupBy("site_id", "parsed_hour").agg(
        F.min("issued_at").alias("_first_at"),
        F.max("issued_at").alias("_last_at"),
        F.max(F.struct("issued_at", cloud.alias("c"))).alias("_last"),
        F.min(F.struct("issued_at", first_rank.alias("r"), cloud.alias("c"))).alias("_first"),
    )
    revised = hours.filter(F.col("_first_at") < F.col("_last_at")).withColumn(
        "_change", F.col("_last.c") - F.col("_first.c")
    )
    return revised.groupBy("site_id", day_of("parsed_hour").alias("day")).agg(
        F.count("*").alias("n_revised"),
        F.avg(F.abs("_change")).alias("mean_abs_change"),
    )


def unknown_symbols(weather: DataFrame, codes: DataFrame) -> DataFrame:
    """Normalised symbols the lookup cannot translate, with row and site counts."""
    keyed = weather.select("site_id", symbol_key("weather_symbol").alias("symbol")).filter(
        F.col("symbol").isNotNull()
    )
    unknown = keyed.join(codes.select("symbol"), "symbol", "left_anti")
    per_site = unknown.groupBy("symbol", "site_id").agg(F.count("*").alias("n"))
    return per_site.groupBy("symbol").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count("*").alias("n_sites")
    )
