"""Positional operators against a pandas statement of the same rules, on random series.

Series are made up for the test: random lengths, random gaps in the grid and
random NULL targets, spread over random partitions.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from solarcast.operators import timeseries as tsr

T0 = dt.datetime(2024, 1, 1)

series = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 2000), st.booleans()),
    min_size=1,
    max_size=400,
    unique_by=lambda r: (r[0], r[1]),
)


def expected_split(rows, drop_last=96):
    df = pd.DataFrame(rows, columns=["site_id", "slot", "null_target"])
    df = df[~df.null_target].sort_values(["site_id", "slot"])
    out = []
    for site, g in df.groupby("site_id"):
        n_all = len(g)
        n = n_all - drop_last
        for pos, slot in enumerate(g.slot):
            if pos >= n:
                break
            label = "train" if pos < math.floor(0.8 * n) else "validation" if pos < math.floor(0.9 * n) else "test"
            out.append((site, T0 + dt.timedelta(minutes=15 * slot), pos, n, label))
    return sorted(out)


@settings(max_examples=12, deadline=None)
@given(rows=series, parts=st.integers(1, 5), drop_last=st.sampled_from([0, 5, 96]))
def test_split_matches_pandas(spark, rows, parts, drop_last):
    data = [
        (s, T0 + dt.timedelta(minutes=15 * q), None if null else float(q), 1.0, 1, 0.0, 1.0, 5.0, 1)
        for s, q, null in rows
    ]
    df = spark.createDataFrame(data, (
        "site_id long, ts timestamp_ntz, pv_power_w_avg double, weather_cloud_pct double, "
        "weather_condition_text int, sun_azimuth_sin double, sun_azimuth_cos double, "
        "sun_elevation_deg double, is_daylight int"
    )).repartition(parts)
    split = tsr.split_rows(df, "2030-01-01", ["site_id"], drop_last=drop_last)
    got = sorted(tuple(r) for r in split.select("site_id", "ts", "pos", "n", "split").collect())
    assert got == expected_split(rows, drop_last)
    # Fold test blocks follow the expanding-window rule for every series.
    folds = tsr.expanding_folds(split, ["site_id"]).filter(F.col("role") == "test")
    for r in folds.groupBy("site_id", "fold").agg(F.min("pos").alias("lo"), F.count("*").alias("c")).collect():
        m = next(x[3] for x in got if x[0] == r.site_id)
        m = math.floor(0.8 * m)
        t = m // 6
        assert (r.lo, r.c) == (m - (5 - r.fold) * t, t)
