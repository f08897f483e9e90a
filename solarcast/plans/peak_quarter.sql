SELECT site_id, day, ts AS peak_ts, pv_power_w_avg AS peak_w FROM (
  SELECT site_id, CAST(ts AS DATE) AS day, ts, pv_power_w_avg,
         row_number() OVER (PARTITION BY site_id, CAST(ts AS DATE) ORDER BY pv_power_w_avg DESC, ts) AS rn
  FROM @include(site_power)@ AS q
  WHERE ts < TIMESTAMP '2025-06-29 00:00:00' AND pv_power_w_avg IS NOT NULL
) AS r WHERE rn = 1
