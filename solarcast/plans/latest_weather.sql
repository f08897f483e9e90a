-- One weather row per (site_id, hour): the latest issue, ties to the larger cloud cover.
SELECT r.site_id, r.parsed_hour AS hour_ts, r.issued_at, r.weather_cloud_pct, r.weather_temperature,
       r.weather_precip_mm, r.weather_pressure_hpa, r.weather_symbol, c.code AS weather_condition_text
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY site_id, parsed_hour
    ORDER BY issued_at DESC, weather_cloud_pct DESC NULLS LAST, weather_temperature DESC NULLS LAST,
             weather_precip_mm DESC NULLS LAST, weather_pressure_hpa DESC NULLS LAST,
             weather_symbol DESC NULLS LAST
  ) AS rn
  FROM @include(parsed_weather)@ AS p
  WHERE parsed_hour IS NOT NULL
) AS r
LEFT JOIN condition_codes c ON lower(regexp_replace(r.weather_symbol, '^\s+|\s+$', '', 'g')) = c.symbol
WHERE rn = 1
