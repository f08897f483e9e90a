WITH days AS (
  SELECT site_id, CAST(unnest(generate_series(greatest(commissioned_on, DATE '2025-06-01'), DATE '2025-06-28', INTERVAL 1 DAY)) AS DATE) AS day
  FROM sites WHERE greatest(commissioned_on, DATE '2025-06-01') <= DATE '2025-06-28'
), present AS (
  SELECT site_id, CAST(ts AS DATE) AS day, count(*) AS n FROM @include(site_power)@ AS q
  WHERE pv_power_w_avg IS NOT NULL GROUP BY 1, 2
)
SELECT d.site_id, d.day, CAST(coalesce(p.n, 0) AS BIGINT) AS n_present, CAST(96 - coalesce(p.n, 0) AS BIGINT) AS n_missing
FROM days d LEFT JOIN present p USING (site_id, day)
