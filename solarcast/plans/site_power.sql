-- Site power per quarter-hour from the current readings.
SELECT site_id, ts, sum(pv_power_w_avg) AS pv_power_w_avg, max(is_daylight) AS is_daylight,
       count(*) AS n_inverters, max(recorded_at) AS last_recorded_at
FROM @include(current_readings)@ AS c
GROUP BY site_id, ts
