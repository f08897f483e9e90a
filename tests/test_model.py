"""The Lasso fits against hand-computed cases, an independent solver and optimality.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from solarcast.constants import FEATURES, TARGET
from solarcast.operators import lasso
from solarcast.operators.lasso import solve_lasso
from solarcast.operators import timeseries as tsr
from solarcast.plans import modeling

from .conftest import data_dir


def brute_force_lasso(X, y, alpha, sweeps=200_000):
    """Plain cyclic coordinate descent on the raw, standardised rows."""
    mu, sd = X.mean(axis=0), X.std(axis=0)
    sd = np.where(sd == 0, 1.0, sd)
    Z = (X - mu) / sd
    r = y - y.mean()
    m, p = Z.shape
    w = np.zeros(p)
    col_sq = (Z * Z).sum(axis=0) / m
    for _ in range(sweeps):
        biggest = 0.0
        for j in range(p):
            if col_sq[j] == 0:
                continue
            rho = Z[:, j] @ (r + Z[:, j] * w[j]) / m
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / col_sq[j]
            r += Z[:, j] * (w[j] - new)
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest < 1e-14:
            break
    return y.mean(), mu, sd, w


@pytest.mark.parametrize("alpha,coef", [(0.1, (2.9, 0.4)), (1.0, (2.0, 0.0)), (10.0, (0.0, 0.0))])
def test_hand_computed_case(spark, alpha, coef):
    rows = [(1, -1.0, -1.0, 6.5), (1, -1.0, 1.0, 7.5), (1, 1.0, -1.0, 12.5), (1, 1.0, 1.0, 13.5)]
    df = spark.createDataFrame(rows, "g long, x1 double, x2 double, y double")
    fit = lasso.lasso_fit(df, ["g"], alpha, features=("x1", "x2"), target="y").first()
    assert fit.intercept == pytest.approx(10.0)
    assert fit.coef == pytest.approx(list(coef), abs=1e-12)
    assert fit.n_train == 4 and fit.features == ["x1", "x2"]


def test_matches_independent_solver_per_key(spark):
    rng = np.random.default_rng(7)
    rows, data = [], {}
    for g in range(4):
        m = 300 + 50 * g
        X = rng.normal(size=(m, 4)) * [1, 5, 0.1, 2] + [0, 50, 1, -3]
        X[:, 3] = X[:, 0] * 0.9 + rng.normal(size=m) * 0.1  # strongly correlated pair
        if g == 3:
            X[:, 2] = 7.0  # a constant feature
        y = X @ [3, -0.2, 4, 1] + rng.normal(size=m)
        data[g] = (X, y)
        rows += [(g, *map(float, x), float(t)) for x, t in zip(X, y)]
    df = spark.createDataFrame(rows, "g long, a double, b double, c double, d double, y double").repartition(5)
    for alpha in (0.001, 0.1, 1.0):
        fits = {r.g: r for r in lasso.lasso_fit(df, ["g"], alpha, ("a", "b", "c", "d"), "y").collect()}
        for g, (X, y) in data.items():
            b, mu, sd, w = brute_force_lasso(X, y, alpha)
            assert fits[g].intercept == pytest.approx(b, rel=1e-10)
            assert fits[g].mean == pytest.approx(list(mu), rel=1e-9, abs=1e-12)
            assert fits[g].scale == pytest.approx(list(sd), rel=1e-9)
            assert fits[g].coef == pytest.approx(list(w), rel=1e-6, abs=1e-7)
    # A series' fit does not depend on the others or on row order.
    alone = lasso.lasso_fit(df.filter("g = 1").orderBy(F.rand(3)), ["g"], 0.1, ("a", "b", "c", "d"), "y").first()
    together = lasso.lasso_fit(df, ["g"], 0.1, ("a", "b", "c", "d"), "y").filter("g = 1").first()
    assert alone.coef == pytest.approx(together.coef, rel=1e-9, abs=1e-12)


def test_solver_meets_optimality_conditions():
    rng = np.random.default_rng(1)
    B, p = 200, 6
    X = rng.normal(size=(B, 400, p))
    X[:, :, 5] = X[:, :, 4] + 0.001 * rng.normal(size=(B, 400))
    y = X @ rng.normal(size=p) + rng.normal(size=(B, 400))
    G = np.einsum("bni,bnj->bij", X, X) / 400
    c = np.einsum("bni,bn->bi", X, y) / 400
    for a in (0.001, 0.01, 1.0, 10.0):
        alpha = np.full(B, a)
        w = solve_lasso(G, c, alpha)
        grad = np.einsum("bjk,bk->bj", G, w) - c
        active = w != 0
        assert np.all(np.abs(np.where(active, grad + a * np.sign(w), 0)) < 1e-9)
        assert np.all(np.where(active, 0, np.abs(grad)) <= a + 1e-9)


def test_null_feature_rows_are_dropped_before_fitting(spark):
    rows = [(1, f"2024-01-01 {h:02d}:{q:02d}:00", float(h * 10 + q), float(q), 1, 0.1 * h, 0.5, 10.0 + h, 1)
            for h in range(6) for q in (0, 15, 30, 45)]
    schema = ("site_id long, t string, pv_power_w_avg double, weather_cloud_pct double, "
              "weather_condition_text int, sun_azimuth_sin double, sun_azimuth_cos double, "
              "sun_elevation_deg double, is_daylight int")
    base = spark.createDataFrame(rows, schema).withColumn("ts", F.col("t").cast("timestamp_ntz")).drop("t")
    with_null = base.withColumn(
        "weather_cloud_pct", F.when(F.col("ts") == F.lit("2024-01-01 02:15:00").cast("timestamp_ntz"), None)
        .otherwise(F.col("weather_cloud_pct")))
    without = base.filter(F.col("ts") != F.lit("2024-01-01 02:15:00").cast("timestamp_ntz"))
    fit_a = lasso.lasso_fit(tsr.split_rows(with_null, "2030-01-01", ["site_id"], drop_last=0), ["site_id"], 1.0).first()
    fit_b = lasso.lasso_fit(tsr.split_rows(without, "2030-01-01", ["site_id"], drop_last=0), ["site_id"], 1.0).first()
    assert fit_a.n_train == fit_b.n_train and fit_a.coef == pytest.approx(fit_b.coef)


def test_site_models_are_optimal_on_their_training_rows(spark):
    folder = data_dir("sf0.01")
    models = {r.site_id: r for r in modeling.site_models(spark, folder).collect()}
    split = modeling._split(spark, folder, "2025-06-29").filter(F.col("split") == "train")
    pdf = split.select("site_id", *FEATURES, TARGET).toPandas()
    assert len(models) > 0
    for site, rows in pdf.groupby("site_id"):
        model = models[site]
        X = rows[list(FEATURES)].to_numpy(dtype=float)
        y = rows[TARGET].to_numpy(dtype=float)
        assert model.n_train == len(y)
        Z = (X - np.array(model.mean)) / np.array(model.scale)
        w = np.array(model.coef)
        grad = Z.T @ (y - model.intercept - Z @ w) / len(y)
        active = w != 0
        tol = 1e-6 * (1 + np.abs(Z.T @ (y - y.mean()) / len(y)).max())
        assert np.all(np.abs(grad[active] - model.alpha * np.sign(w[active])) < tol)
        assert np.all(np.abs(grad[~active]) <= model.alpha + tol)
        assert model.intercept == pytest.approx(y.mean())


def test_holdout_predictions_reproduce_reported_accuracy(spark):
    folder = data_dir("sf0.01")
    preds = modeling.holdout_predictions(spark, folder)
    got = preds.groupBy("site_id", "split").agg(
        F.avg(F.abs("error")).alias("mae"), F.avg(F.col("error") * F.col("error")).alias("mse")
    ).collect()
    metrics = {(r.site_id, r.split): r for r in modeling.train_and_validate(spark, folder).collect()}
    label = {"validation": "Validation", "test": "Test"}
    assert len(got) == len(metrics) > 0
    for r in got:
        m = metrics[(r.site_id, label[r.split])]
        assert r.mae == pytest.approx(m.mae, rel=1e-9) and r.mse == pytest.approx(m.mse, rel=1e-9)


def test_global_fit_pools_all_sites(spark):
    folder = data_dir("sf0.01")
    fit = modeling.global_lasso_fit(spark, folder).first()
    pdf = modeling._split(spark, folder, "2025-06-29").filter(F.col("split") == "train").select(
        *FEATURES, TARGET).toPandas()
    b, mu, sd, w = brute_force_lasso(pdf[list(FEATURES)].to_numpy(float), pdf[TARGET].to_numpy(float), 1.0)
    assert fit.n_train == len(pdf)
    assert fit.intercept == pytest.approx(b, rel=1e-9)
    assert fit.coef == pytest.approx(list(w), rel=1e-6, abs=1e-6)
