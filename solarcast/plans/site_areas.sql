SELECT site_id, coalesce(upper(regexp_replace(price_area, '^\s+|\s+$', '', 'g')), 'UNKNOWN') AS price_area FROM sites
