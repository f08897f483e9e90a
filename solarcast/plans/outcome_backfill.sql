-- Outcome rows of every day from 2025-06-01 to 2025-06-29, dated by their own day.
SELECT CAST(ts AS DATE) AS report_date, site_id, ts, pv_power_w_avg, weather_cloud_pct, sun_elevation_deg, is_daylight
FROM @include(feature_view)@ AS v
WHERE ts >= TIMESTAMP '2025-06-01 00:00:00' AND ts < TIMESTAMP '2025-06-30 00:00:00'
  AND hour(ts) * 3600 + minute(ts) * 60 + second(ts) < 23 * 3600 + 59 * 60
