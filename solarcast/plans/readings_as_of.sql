-- Current readings from the accepted rows recorded by 2025-06-20 00:00:00.
SELECT site_id, inverter_id, ts, pv_power_w_avg, is_daylight, recorded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY inverter_id, ts
    ORDER BY recorded_at DESC, pv_power_w_avg DESC NULLS LAST, is_daylight DESC NULLS LAST, site_id DESC NULLS LAST
  ) AS rn
  FROM @include(accepted_readings)@ AS a
  WHERE recorded_at <= TIMESTAMP '2025-06-20 00:00:00'
) AS r
WHERE rn = 1
