WITH e AS (
  SELECT coalesce(a.price_area, 'UNKNOWN') AS price_area, CAST(v.ts AS DATE) AS day,
         CASE WHEN v.pv_power_w_avg < 0 THEN 0.0 ELSE v.pv_power_w_avg END * 0.25 / 1000 AS e, v.price_sek_kwh AS p
  FROM @include(feature_view)@ AS v LEFT JOIN @include(site_areas)@ AS a USING (site_id)
  WHERE v.ts < TIMESTAMP '2025-06-29 00:00:00' AND v.pv_power_w_avg IS NOT NULL AND v.price_sek_kwh IS NOT NULL
), g AS (
  SELECT price_area, day, sum(e) AS energy_kwh, sum(e * p) AS value_sek, avg(p) AS base_price FROM e GROUP BY 1, 2
)
SELECT price_area, day, energy_kwh, value_sek, CASE WHEN energy_kwh <> 0 THEN value_sek / energy_kwh END AS capture_price, base_price FROM g
