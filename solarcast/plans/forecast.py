"""Day-ahead forecasting: score tomorrow's feature rows and total the energy."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarcast.constants import FEATURES, SITE_KEYS, TARGET
from solarcast.functions.solar import slot_energy_kwh
from solarcast.functions.time import hour_start, on_day_rows, to_date_value
from solarcast.plans.training import holdout_metrics, score, train


def forecast_day(as_of):
    """The day a run on ``as_of`` forecasts: the next day (a date, or a DATE column)."""
    if isinstance(as_of, Column):
        return F.date_add(as_of, 1)
    return to_date_value(as_of) + _dt.timedelta(days=1)


def forecast_rows(view: DataFrame, models: DataFrame, day, keys: Sequence[str] = SITE_KEYS,
                  features: Sequence[str] = FEATURES, target: str = TARGET) -> DataFrame:
    """Forecast power and energy for every feature row on ``day`` of a series with a model.

    Power is the model's prediction, 0 where the sun is at or below the
    horizon, NULL when a feature is NULL; negative values stay. Energy clips
    power at 0. ``day_energy_kwh`` is the series' daily total (0.0 when every
    quarter is NULL), repeated on its rows; the window holds one day of one
    series, so its size is fixed by the grid.
    """
    keys = list(keys)
    rows = on_day_rows(view, "ts", day)
    scored = score(rows, models, keys, features, out="_pred")
    energy = slot_energy_kwh("_pred")
    series_day = Window.partitionBy(*keys)
    return scored.select(
        *keys,
        "ts",
        F.col("_pred").alias(target),
        energy.alias("energy_kwh"),
    ).withColumn(
        "day_energy_kwh", F.coalesce(F.sum("energy_kwh").over(series_day), F.lit(0.0))
    )


def forecast_hourly_energy(forecast: DataFrame, keys: Sequence[str] = SITE_KEYS) -> DataFrame:
    """Forecast energy per series and clock hour; hours add up to the day's total."""
    return forecast.groupBy(*keys, hour_start("ts").alias("hour_start")).agg(
        F.coalesce(F.sum("energy_kwh"), F.lit(0.0)).alias("energy_kwh"),
        F.count("*").alias("n_quarters"),
    )


def fixture_summary(view: DataFrame, as_of, keys: Sequence[str] = SITE_KEYS) -> DataFrame:
    """Train, tune and forecast on a feature series; one summary row per series.

    Chosen alpha, refit intercept and coefficients, validation and test
    accuracy, and the forecast day's energy.
    """
    keys = list(keys)
    training = train(view, as_of, keys)
    metrics = holdout_metrics(training)
    wide = metrics.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("split") == label, F.col(m))).alias(f"{prefix}_{m}")
            for label, prefix in (("Validation", "val"), ("Test", "test"))
            for m in ("mae", "mse", "r2")
        ]
    )
    energy = (
        forecast_rows(view, training.models, forecast_day(as_of), keys)
        .groupBy(*keys)
        .agg(F.max("day_energy_kwh").alias("forecast_kwh"))
    )
    return (
        training.models.select(*keys, "alpha", "intercept", "coef")
        .join(wide, keys, "left")
        .join(energy, keys, "left")
        .select(
            *keys, "alpha", "intercept", "coef",
            "val_mae", "val_mse", "val_r2", "test_mae", "test_mse", "test_r2", "forecast_kwh",
        )
    )


def report_from_forecast(forecast: DataFrame, view: DataFrame, day=None, keys: Sequence[str] = SITE_KEYS) -> DataFrame:
    """Forecast rows with the report columns of the feature table, power replaced.

    With ``day``, the one day that ``forecast`` covers, only that day of the
    feature table is read.
    """
    keys = list(keys)
    context = (view if day is None else on_day_rows(view, "ts", day)).drop(TARGET)
    return forecast.select(*keys, "ts", TARGET).join(context, [*keys, "ts"])
