-- The latest write per (inverter_id, ts): latest recorded_at, then larger power (NULL lowest).
SELECT site_id, inverter_id, ts, pv_power_w_avg, is_daylight, recorded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY inverter_id, ts
    ORDER BY recorded_at DESC, pv_power_w_avg DESC NULLS LAST, is_daylight DESC NULLS LAST, site_id DESC NULLS LAST
  ) AS rn
  FROM @include(accepted_readings)@ AS a
) AS r
WHERE rn = 1
