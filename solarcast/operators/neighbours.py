"""Nearest sites on the globe, and comparison with them.

Places are points on a unit sphere, kept in cubic cells of several sizes, each
three times as wide as the one before. A site searches at the first size whose
3 x 3 x 3 cells around it surely hold its nearest others: one step above the
smallest cell of its own that holds enough sites. In space there is no seam at
the date line and no pole. Dense areas are so searched in small cells, and
sparse ones in large cells, without comparing all sites with each other.
The smaller cell also tells how far away the nearest others can be at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
# Edges of the cells in units of the radius: from about a kilometre to more than the whole sphere.
CELL_EDGES = [1.6e-4 * 3**i for i in range(10)]
# Metres within which a search at each size finds enough sites: the diagonal of the next smaller cell, rounded up. The last
# size is also searched when no cell holds enough sites, so it has no limit.
REACH_M = [0, *[math.ceil(2 * EARTH_RADIUS_M * math.asin(min(1.0, e * math.sqrt(3) / 2))) + 1 for e in CELL_EDGES[:-2]], 2**31 - 1]


def distance_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in whole metres between points given in degrees (haversine formula)."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    half = lambda x: F.pow(F.sin(x / 2), 2)
    chord = half(lat2 - lat1) + F.cos(lat1) * F.cos(lat2) * half(lon2 - lon1)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))).cast("long")


def _cells(sites: DataFrame) -> DataFrame:
    """``sites`` once per cell size, with the cell's ``size`` and place ``x``, ``y``, ``z``."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    sizes = F.array(*[F.struct(F.lit(i).alias("size"), *[F.floor(p / e).alias(c) for c, p in point.items()]) for i, e in enumerate(CELL_EDGES)])
    return sites.select("*", F.inline(sizes))


def near_pairs(sites: DataFrame, count: int = 5) -> DataFrame:
    """Pairs of sites that hold the ``count`` nearest others of each site, and few more: ``site_id``, ``neighbour_id`` and ``distance_m``."""
    cell = ["size", "x", "y", "z"]
    place = Window.partitionBy("latitude", "longitude").orderBy("site_id")
    ranked = sites.select("site_id", "latitude", "longitude").withColumn("_at", F.row_number().over(place))
    found = _cells(ranked.filter(F.col("_at") <= count + 1).drop("_at"))
    filled = found.groupBy(*cell).agg(F.count("*").alias("_n")).filter(F.col("_n") > count)
    # The distance within a cell is at most the edge times the root of three, less than the next size's edge.
    last = len(CELL_EDGES) - 1
    level = F.least(F.coalesce(F.min(F.when(F.col("_n").isNotNull(), F.col("size"))) + 1, F.lit(last)), F.lit(last))
    searched = _cells(ranked.drop("_at")).join(filled, cell, "left").groupBy("site_id").agg(level.alias("level"))
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = _cells(ranked.drop("_at")).join(searched, "site_id").filter(F.col("size") == F.col("level"))
    for axis in "xyz":
        around = around.withColumn("_step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    # Comparing is the work, not moving the few sites: deal it out over all partitions.
    around = around.repartition(int(sites.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cell)
    others = found.select(*cell, F.col("site_id").alias("neighbour_id"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    pairs = around.join(others, cell).filter(F.col("site_id") != F.col("neighbour_id")).select(
        "site_id", "neighbour_id", "size", distance_m("latitude", "longitude", "_lat", "_lon").alias("distance_m"))
    reach = F.array(*[F.lit(m) for m in REACH_M])[F.col("size")]
    return pairs.filter(F.col("distance_m") <= reach).drop("size")


def nearest_sites(sites: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest other sites of each site: ``site_id``, ``neighbour_id`` and ``distance_m``.

    Ties in whole metres go to the smaller site_id. ``sites`` has unique ids
    with latitude and longitude. At one place only the first ``count + 1`` ids
    can be anyone's neighbours, so places shared by very many sites cost no more than others.
    """
    nearest = Window.partitionBy("site_id").orderBy("distance_m", "neighbour_id")
    return near_pairs(sites, count).withColumn("_rank", F.row_number().over(nearest)).filter(F.col("_rank") <= count).drop("_rank")


def compare_with_neighbours(factors: DataFrame, neighbours: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per site and day: its capacity factor against the median of its neighbours'.

    ``factors`` has a row per (site_id, day). Only days on which a neighbour has
    a row are returned. ``ratio`` is NULL where the median is 0; ``flagged`` marks ratios below ``threshold``.
    """
    theirs = factors.select(F.col("site_id").alias("neighbour_id"), "day", F.col("capacity_factor").alias("_theirs"))
    medians = neighbours.join(theirs, "neighbour_id").groupBy("site_id", "day").agg(
        F.count("*").alias("n_neighbours"), F.median("_theirs").alias("neighbour_median"))
    ratio = F.when(F.col("neighbour_median") != 0, F.col("capacity_factor") / F.col("neighbour_median"))
    rows = factors.join(medians, ["site_id", "day"]).withColumn("ratio", ratio)
    return rows.select(
        "site_id", "day", "capacity_factor", "n_neighbours", "neighbour_median", "ratio",
        F.coalesce(F.col("ratio") < threshold, F.lit(False)).alias("flagged"))
