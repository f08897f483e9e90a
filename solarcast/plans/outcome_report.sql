-- Measured rows of 2025-06-29 with clock time in [00:00, 23:59), report columns.
SELECT site_id, ts, pv_power_w_avg, weather_temperature, weather_cloud_pct, weather_precip_mm,
       weather_pressure_hpa, weather_condition_text, sun_azimuth_sin, sun_azimuth_cos, sun_elevation_deg, is_daylight
FROM @include(feature_view)@ AS v
WHERE ts >= TIMESTAMP '2025-06-29 00:00:00' AND ts < TIMESTAMP '2025-06-30 00:00:00'
  AND hour(ts) * 3600 + minute(ts) * 60 + second(ts) < 23 * 3600 + 59 * 60
