"""Declared schemas of the input tables and of the published results.

Readers apply these instead of inferring types, so a file written with a
narrower integer or a missing column still yields the same DataFrame shape.
"""

from pyspark.sql import types as T

_L, _D, _I, _S = T.LongType(), T.DoubleType(), T.IntegerType(), T.StringType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PV_QUARTERS = _schema(
    ("site_id", _L),
    ("inverter_id", _L),
    ("ts", _TS),
    ("pv_power_w_avg", _D),
    ("is_daylight", _I),
    ("recorded_at", _TS),
)

WEATHER_HOURLY = _schema(
    ("site_id", _L),
    ("hour_ts", _S),
    ("issued_at", _TS),
    ("weather_cloud_pct", _D),
    ("weather_temperature", _D),
    ("weather_precip_mm", _D),
    ("weather_pressure_hpa", _D),
    ("weather_symbol", _S),
)

SUN_HOURLY = _schema(
    ("site_id", _L),
    ("hour_ts", _TS),
    ("sun_azimuth_deg", _D),
    ("sun_elevation_deg", _D),
)

SITES = _schema(
    ("site_id", _L),
    ("site_name", _S),
    ("price_area", _S),
    ("capacity_kw", _D),
    ("latitude", _D),
    ("longitude", _D),
    ("panel_azimuth_deg", _D),
    ("panel_tilt_deg", _D),
    ("commissioned_on", _DATE),
    ("notes", _S),
)

CONDITION_CODES = _schema(("symbol", _S), ("code", _I))

SPOT_PRICES = _schema(
    ("price_area", _S),
    ("ts", _TS),
    ("price_sek_kwh", _D),
    ("published_at", _TS),
)

# The per-site quarter-hour feature table.
FEATURE_VIEW = _schema(
    ("site_id", _L),
    ("ts", _TS),
    ("pv_power_w_avg", _D),
    ("is_daylight", _I),
    ("weather_cloud_pct", _D),
    ("weather_temperature", _D),
    ("weather_precip_mm", _D),
    ("weather_pressure_hpa", _D),
    ("weather_condition_text", _I),
    ("sun_azimuth_deg", _D),
    ("sun_elevation_deg", _D),
    ("sun_azimuth_sin", _D),
    ("sun_azimuth_cos", _D),
    ("price_sek_kwh", _D),
)

TABLE_SCHEMAS = {
    "pv_quarters": PV_QUARTERS,
    "weather_hourly": WEATHER_HOURLY,
    "sun_hourly": SUN_HOURLY,
    "sites": SITES,
    "condition_codes": CONDITION_CODES,
    "spot_prices": SPOT_PRICES,
}
