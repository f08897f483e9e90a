SELECT site_id, CAST(ts AS DATE) AS day,
       coalesce(sum(CASE WHEN pv_power_w_avg < 0 THEN 0.0 ELSE pv_power_w_avg END * 0.25 / 1000), 0.0) AS energy_kwh,
       coalesce(sum(CASE WHEN pv_power_w_avg < 0 THEN 0.0 ELSE pv_power_w_avg END * 0.25 / 1000 * price_sek_kwh), 0.0) AS value_sek
FROM @include(feature_view)@ AS v WHERE ts < TIMESTAMP '2025-06-29 00:00:00' GROUP BY 1, 2
