WITH c AS (
  SELECT site_id, count(*) AS n_loaded,
         count(*) FILTER (WHERE ts >= TIMESTAMP '2025-06-30 00:00:00' AND ts < TIMESTAMP '2025-07-01 00:00:00') AS n_tomorrow,
         count(*) FILTER (WHERE ts < TIMESTAMP '2025-06-29 00:00:00') AS n_history,
         count(*) FILTER (WHERE ts < TIMESTAMP '2025-06-29 00:00:00' AND (pv_power_w_avg IS NULL
            OR weather_cloud_pct IS NULL OR weather_condition_text IS NULL OR sun_azimuth_sin IS NULL
            OR sun_azimuth_cos IS NULL OR sun_elevation_deg IS NULL OR is_daylight IS NULL)) AS n_null_dropped
  FROM @include(feature_view)@ AS v GROUP BY site_id
)
SELECT site_id, n_loaded, n_tomorrow, n_history, n_null_dropped,
       CAST(greatest(n_history - n_null_dropped - 96, 0) AS BIGINT) AS n_split
FROM c
