WITH v AS (
  SELECT coalesce(a.price_area, 'UNKNOWN') AS price_area, d.day, d.energy_kwh AS e,
         row_number() OVER (PARTITION BY coalesce(a.price_area, 'UNKNOWN'), d.day ORDER BY d.energy_kwh) AS r,
         count(*) OVER (PARTITION BY coalesce(a.price_area, 'UNKNOWN'), d.day) AS n
  FROM @include(daily_energy)@ AS d LEFT JOIN @include(site_areas)@ AS a USING (site_id)
  WHERE d.day < DATE '2025-06-29'
)
SELECT price_area, day, max(n) AS n_sites,
       max(e) FILTER (WHERE r = ceil(0.1 * n)) AS p10_kwh,
       max(e) FILTER (WHERE r = ceil(0.5 * n)) AS p50_kwh,
       max(e) FILTER (WHERE r = ceil(0.9 * n)) AS p90_kwh
FROM v GROUP BY 1, 2
