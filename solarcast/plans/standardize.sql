-- Training-row mean and population deviation (1 where 0) per site and feature.
WITH t AS (
  SELECT v.* FROM @include(feature_view)@ AS v JOIN @include(split_rows)@ AS s USING (site_id, ts) WHERE s.split = 'train'
), long AS (
  SELECT site_id, 'weather_cloud_pct' AS feature, CAST(weather_cloud_pct AS DOUBLE) AS x FROM t
  UNION ALL SELECT site_id, 'weather_condition_text', CAST(weather_condition_text AS DOUBLE) FROM t
  UNION ALL SELECT site_id, 'sun_azimuth_sin', sun_azimuth_sin FROM t
  UNION ALL SELECT site_id, 'sun_azimuth_cos', sun_azimuth_cos FROM t
  UNION ALL SELECT site_id, 'sun_elevation_deg', sun_elevation_deg FROM t
  UNION ALL SELECT site_id, 'is_daylight', CAST(is_daylight AS DOUBLE) FROM t
)
SELECT site_id, feature, count(*) AS n, avg(x) AS mean,
       CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM long GROUP BY 1, 2
