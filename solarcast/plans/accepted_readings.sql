-- Reading-log rows on the quarter-hour grid (ts not NULL, minute 0/15/30/45, no seconds).
SELECT site_id, inverter_id, ts, pv_power_w_avg, is_daylight, recorded_at
FROM pv_quarters
WHERE ts IS NOT NULL AND minute(ts) % 15 = 0 AND date_trunc('minute', ts) = ts
