-- Every weather row with the code of its trimmed, lower-cased symbol.
SELECT w.site_id, w.hour_ts, w.issued_at, w.weather_symbol, c.code AS weather_condition_text
FROM weather_hourly w
LEFT JOIN condition_codes c ON lower(regexp_replace(w.weather_symbol, '^\s+|\s+$', '', 'g')) = c.symbol
