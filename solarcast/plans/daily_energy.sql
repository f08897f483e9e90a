-- Measured energy per site and day from site power.
SELECT site_id, CAST(ts AS DATE) AS day,
       coalesce(sum(CASE WHEN pv_power_w_avg < 0 THEN 0.0 ELSE pv_power_w_avg END * 0.25 / 1000), 0.0) AS energy_kwh,
       count(*) AS n_quarters, count(*) FILTER (WHERE pv_power_w_avg IS NULL) AS n_null
FROM @include(site_power)@ AS q
GROUP BY 1, 2
