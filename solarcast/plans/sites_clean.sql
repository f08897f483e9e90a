SELECT site_id, regexp_replace(site_name, '^\s+|\s+$', '', 'g') AS site_name,
       lower(regexp_replace(site_name, '^\s+|\s+$', '', 'g')) AS name_key,
       upper(regexp_replace(price_area, '^\s+|\s+$', '', 'g')) AS price_area, capacity_kw, commissioned_on
FROM sites
