"""Several runs trained on one shared history."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from solarcast.operators import tuning
from solarcast.operators.timeseries import split_rows, split_runs
from solarcast.plans import features
from solarcast.plans.run import Run
from solarcast.plans.training import train, train_runs

from .conftest import data_dir


def test_runs_on_a_shared_history_equal_runs_of_their_own(spark):
    view = features.materialized_view(spark, data_dir("sf0.001"), Run(spark, "shared"))
    days = [dt.date(2025, 6, 12), dt.date(2025, 6, 20), dt.date(2025, 6, 27)]
    together = {(r.as_of, r.site_id): r for r in train_runs(view, days).models.collect()}
    labelled = split_runs(view, days).groupBy("as_of", "site_id", "split", "block").count()
    n = 0
    for day in days:
        for r in train(view, day).models.collect():
            mine, n = together[day, r.site_id], n + 1
            assert (mine.alpha, mine.n_train) == (r.alpha, r.n_train) and mine.coef == pytest.approx(r.coef, rel=1e-9)
        own = split_rows(view, day).groupBy("site_id", "split", "block").count()
        assert set(map(tuple, own.collect())) == set(map(tuple, labelled.filter(F.col("as_of") == day).drop("as_of").collect()))
    assert n == len(together) > 0


def test_series_cut_by_batches_are_put_together(monkeypatch):
    monkeypatch.setattr(tuning, "ROWS_AT_ONCE", 4)
    sites = [None, None, 1, 1, 1, 1, 1, 1, 2, 3, 3, 3]
    batches = pa.table({"site_id": sites, "n": range(12)}).to_batches(max_chunksize=3)
    found = [(rows["site_id"].to_pylist(), starts) for rows, starts in tuning._whole_series(iter(batches), ["site_id"])]
    assert [site for rows, _ in found for site in rows] == sites
    series = [rows[a:b] for rows, starts in found for a, b in zip(starts, starts[1:])]
    assert series == [[None] * 2, [1] * 6, [2], [3] * 3]
