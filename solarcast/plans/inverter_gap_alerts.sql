-- Runs of at least 8 consecutive daylight quarters (two hours) with no measured reading, per inverter and day.
WITH measured AS (
  SELECT inverter_id, ts FROM @include(current_readings)@ AS c
  WHERE pv_power_w_avg IS NOT NULL AND recorded_at >= ts + INTERVAL 15 MINUTE
    AND ts >= TIMESTAMP '2025-06-01 00:00:00' AND ts < TIMESTAMP '2025-06-29 00:00:00'
), inverters AS (
  SELECT DISTINCT site_id, inverter_id FROM @include(current_readings)@ AS c
), days AS (
  SELECT site_id, CAST(unnest(generate_series(greatest(commissioned_on, DATE '2025-06-01'), DATE '2025-06-28', INTERVAL 1 DAY)) AS DATE) AS day
  FROM sites WHERE greatest(commissioned_on, DATE '2025-06-01') <= DATE '2025-06-28'
), light AS (
  SELECT site_id, hour_ts FROM sun_hourly
  WHERE hour_ts >= TIMESTAMP '2025-06-01 00:00:00' AND hour_ts < TIMESTAMP '2025-06-29 00:00:00'
  GROUP BY site_id, hour_ts HAVING max(sun_elevation_deg) > 0
), quarters AS (
  SELECT site_id, CAST(hour_ts AS DATE) AS day, hour(hour_ts) * 4 + k AS q, hour_ts + k * INTERVAL 15 MINUTE AS ts
  FROM light, (SELECT unnest(range(4)) AS k) AS ks
), missing AS (
  SELECT i.site_id, i.inverter_id, d.day, q.q, q.ts
  FROM inverters i JOIN days d USING (site_id) JOIN quarters q ON q.site_id = d.site_id AND q.day = d.day
  WHERE NOT EXISTS (SELECT 1 FROM measured m WHERE m.inverter_id = i.inverter_id AND m.ts = q.ts)
), runs AS (
  SELECT site_id, inverter_id, day, ts,
         q - row_number() OVER (PARTITION BY inverter_id, day ORDER BY q) AS run
  FROM missing
)
SELECT site_id, inverter_id, day, min(ts) AS gap_start, max(ts) + INTERVAL 15 MINUTE AS gap_end, count(*) AS n_quarters
FROM runs GROUP BY site_id, inverter_id, day, run
HAVING count(*) >= 8
