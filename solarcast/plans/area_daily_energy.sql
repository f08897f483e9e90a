SELECT coalesce(a.price_area, 'UNKNOWN') AS price_area, d.day, count(*) AS n_sites, sum(d.energy_kwh) AS energy_kwh
FROM @include(daily_energy)@ AS d LEFT JOIN @include(site_areas)@ AS a USING (site_id)
GROUP BY 1, 2
