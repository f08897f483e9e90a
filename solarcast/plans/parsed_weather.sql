-- Weather rows with the hour text parsed strictly; malformed or impossible text gives NULL.
SELECT site_id, hour_ts, issued_at, weather_cloud_pct, weather_temperature, weather_precip_mm,
       weather_pressure_hpa, weather_symbol,
       CASE WHEN regexp_full_match(hour_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(hour_ts, '%Y-%m-%d %H:%M:%S') END AS parsed_hour
FROM weather_hourly
