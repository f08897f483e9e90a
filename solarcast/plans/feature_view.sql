-- The per-site quarter-hour feature table.
SELECT q.site_id, q.ts, q.pv_power_w_avg, q.is_daylight,
       w.weather_cloud_pct, w.weather_temperature, w.weather_precip_mm, w.weather_pressure_hpa,
       w.weather_condition_text, s.sun_azimuth_deg, s.sun_elevation_deg,
       sin(radians(s.sun_azimuth_deg)) AS sun_azimuth_sin, cos(radians(s.sun_azimuth_deg)) AS sun_azimuth_cos,
       p.price_sek_kwh
FROM @include(site_power)@ AS q
LEFT JOIN (SELECT site_id, upper(regexp_replace(price_area, '^\s+|\s+$', '', 'g')) AS area FROM sites) AS a
  ON a.site_id = q.site_id
LEFT JOIN (SELECT DISTINCT upper(regexp_replace(price_area, '^\s+|\s+$', '', 'g')) AS area, ts, price_sek_kwh
           FROM spot_prices) AS p
  ON p.area = a.area AND p.ts = q.ts
LEFT JOIN @include(latest_weather)@ AS w
  ON w.site_id = q.site_id AND w.hour_ts = date_trunc('hour', q.ts)
LEFT JOIN (SELECT DISTINCT site_id, hour_ts, sun_azimuth_deg, sun_elevation_deg FROM sun_hourly) AS s
  ON s.site_id = q.site_id AND s.hour_ts = date_trunc('hour', q.ts)
