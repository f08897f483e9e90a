SELECT site_id, hour_ts, issued_at, parsed_hour FROM @include(parsed_weather)@ AS p
