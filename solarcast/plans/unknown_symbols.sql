SELECT symbol, count(*) AS n_rows, count(DISTINCT site_id) AS n_sites FROM (
  SELECT site_id, lower(regexp_replace(weather_symbol, '^\s+|\s+$', '', 'g')) AS symbol FROM weather_hourly
) w
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM condition_codes)
GROUP BY symbol
