SELECT g.site_id, g.day, v.energy_kwh, v.value_sek, p.peak_w, p.peak_ts, c.capacity_factor, g.n_missing
FROM @include(reading_gaps)@ AS g
LEFT JOIN @include(actual_value_sek)@ AS v USING (site_id, day)
LEFT JOIN @include(peak_quarter)@ AS p USING (site_id, day)
LEFT JOIN @include(capacity_factor)@ AS c USING (site_id, day)
