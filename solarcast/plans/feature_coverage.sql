SELECT site_id, CAST(ts AS DATE) AS day, count(*) AS n_quarters,
       count(*) FILTER (WHERE weather_cloud_pct IS NULL OR weather_condition_text IS NULL) AS n_no_weather,
       count(*) FILTER (WHERE sun_elevation_deg IS NULL OR sun_azimuth_deg IS NULL) AS n_no_sun,
       count(*) FILTER (WHERE weather_cloud_pct IS NOT NULL AND weather_condition_text IS NOT NULL
          AND sun_azimuth_sin IS NOT NULL AND sun_azimuth_cos IS NOT NULL
          AND sun_elevation_deg IS NOT NULL AND is_daylight IS NOT NULL) AS n_usable
FROM @include(feature_view)@ AS v GROUP BY 1, 2
