WITH e AS (
  SELECT coalesce(a.price_area, 'UNKNOWN') AS price_area, CAST(v.ts AS DATE) AS day,
         CASE WHEN v.pv_power_w_avg < 0 THEN 0.0 ELSE v.pv_power_w_avg END * 0.25 / 1000 AS e, v.price_sek_kwh
  FROM @include(feature_view)@ AS v LEFT JOIN @include(site_areas)@ AS a USING (site_id)
  WHERE v.ts < TIMESTAMP '2025-06-29 00:00:00'
), g AS (
  SELECT price_area, day, coalesce(sum(e), 0.0) AS energy_kwh,
         coalesce(sum(e) FILTER (WHERE price_sek_kwh < 0), 0.0) AS negative_kwh
  FROM e GROUP BY 1, 2
)
SELECT price_area, day, energy_kwh, negative_kwh, CASE WHEN energy_kwh <> 0 THEN negative_kwh / energy_kwh END AS share FROM g
