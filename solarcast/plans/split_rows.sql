-- History before 2025-06-29 with complete features, last 96 rows dropped, labelled by position.
WITH h AS (
  SELECT site_id, ts, row_number() OVER (PARTITION BY site_id ORDER BY ts) - 1 AS pos,
         count(*) OVER (PARTITION BY site_id) AS n_all
  FROM @include(feature_view)@ AS v
  WHERE ts < TIMESTAMP '2025-06-29 00:00:00' AND pv_power_w_avg IS NOT NULL
    AND weather_cloud_pct IS NOT NULL AND weather_condition_text IS NOT NULL
    AND sun_azimuth_sin IS NOT NULL AND sun_azimuth_cos IS NOT NULL
    AND sun_elevation_deg IS NOT NULL AND is_daylight IS NOT NULL
)
SELECT site_id, ts, pos, n_all - 96 AS n,
       CASE WHEN pos < floor(0.8 * (n_all - 96)) THEN 'train'
            WHEN pos < floor(0.9 * (n_all - 96)) THEN 'validation' ELSE 'test' END AS split
FROM h
WHERE pos < n_all - 96
