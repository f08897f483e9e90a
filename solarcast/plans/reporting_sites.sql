-- Distinct sites per day with a measured (not placeholder) reading.
SELECT CAST(ts AS DATE) AS day, count(DISTINCT site_id) AS n_sites
FROM @include(accepted_readings)@ AS a
WHERE pv_power_w_avg IS NOT NULL AND recorded_at >= ts + INTERVAL 15 MINUTE
GROUP BY 1
