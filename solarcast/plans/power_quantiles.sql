-- Exact nearest-rank quantiles (rank ceil(q * n)) of positive power before 2025-06-29.
WITH v AS (
  SELECT site_id, pv_power_w_avg AS p,
         row_number() OVER (PARTITION BY site_id ORDER BY pv_power_w_avg) AS r,
         count(*) OVER (PARTITION BY site_id) AS n
  FROM @include(site_power)@ AS q
  WHERE ts < TIMESTAMP '2025-06-29 00:00:00' AND pv_power_w_avg > 0
)
SELECT site_id, max(n) AS n,
       max(p) FILTER (WHERE r = ceil(0.5 * n)) AS p50_w,
       max(p) FILTER (WHERE r = ceil(0.9 * n)) AS p90_w
FROM v GROUP BY site_id
