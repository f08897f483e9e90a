SELECT d.site_id, d.day, d.energy_kwh, s.capacity_kw,
       CASE WHEN s.capacity_kw > 0 THEN d.energy_kwh / (s.capacity_kw * 24) END AS capacity_factor
FROM @include(daily_energy)@ AS d LEFT JOIN sites s USING (site_id)
WHERE d.day < DATE '2025-06-29'
