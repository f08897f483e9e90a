SELECT site_id, date_trunc('hour', ts) AS hour_start,
       coalesce(sum(CASE WHEN pv_power_w_avg < 0 THEN 0.0 ELSE pv_power_w_avg END * 0.25 / 1000), 0.0) AS energy_kwh,
       count(*) AS n_quarters
FROM @include(site_power)@ AS q
GROUP BY 1, 2
