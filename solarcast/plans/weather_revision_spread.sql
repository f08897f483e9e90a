WITH p AS (SELECT DISTINCT * FROM @include(parsed_weather)@ AS x WHERE parsed_hour IS NOT NULL),
h AS (
  SELECT site_id, parsed_hour,
         count(DISTINCT issued_at) AS n_issues
  FROM p GROUP BY 1, 2
), f AS (
  SELECT site_id, parsed_hour, weather_cloud_pct AS first_cloud FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, parsed_hour ORDER BY issued_at, weather_cloud_pct DESC NULLS LAST) AS rn FROM p
  ) q WHERE rn = 1
), l AS (
  SELECT site_id, parsed_hour, weather_cloud_pct AS last_c FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, parsed_hour ORDER BY issued_at DESC, weather_cloud_pct DESC NULLS LAST) AS rn FROM p
  ) q WHERE rn = 1
)
SELECT h.site_id, CAST(h.parsed_hour AS DATE) AS day, count(*) AS n_revised, avg(abs(l.last_c - f.first_cloud)) AS mean_abs_change
FROM h JOIN f USING (site_id, parsed_hour) JOIN l USING (site_id, parsed_hour)
WHERE h.n_issues >= 2
GROUP BY 1, 2
