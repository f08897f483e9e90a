WITH c AS (
  SELECT site_id,
         count(*) FILTER (WHERE is_daylight IS NOT NULL AND sun_elevation_deg IS NOT NULL) AS n_rows,
         count(*) FILTER (WHERE (is_daylight = 1 AND sun_elevation_deg <= 0) OR (is_daylight = 0 AND sun_elevation_deg > 0)) AS n_disagree
  FROM @include(feature_view)@ AS v GROUP BY site_id
)
SELECT site_id, n_rows, n_disagree, CASE WHEN n_rows > 0 THEN n_disagree / n_rows END AS share FROM c
