-- Hourly energy from the current readings of accepted rows written at most 6 hours after their slot ended.
WITH c AS (
  SELECT site_id, inverter_id, ts, pv_power_w_avg FROM (
    SELECT *, row_number() OVER (
      PARTITION BY inverter_id, ts
      ORDER BY recorded_at DESC, pv_power_w_avg DESC NULLS LAST, is_daylight DESC NULLS LAST, site_id DESC NULLS LAST
    ) AS rn
    FROM @include(accepted_readings)@ AS a
    WHERE recorded_at <= ts + INTERVAL 15 MINUTE + INTERVAL 6 HOUR
  ) r WHERE rn = 1
), q AS (
  SELECT site_id, ts, sum(pv_power_w_avg) AS pv_power_w_avg FROM c GROUP BY 1, 2
)
SELECT site_id, date_trunc('hour', ts) AS hour_start,
       coalesce(sum(CASE WHEN pv_power_w_avg < 0 THEN 0.0 ELSE pv_power_w_avg END * 0.25 / 1000), 0.0) AS energy_kwh,
       count(*) AS n_quarters
FROM q GROUP BY 1, 2
