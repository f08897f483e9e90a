WITH a AS (SELECT * FROM @include(accepted_readings)@ AS x),
r AS (SELECT site_id, inverter_id, ts, pv_power_w_avg, is_daylight, recorded_at, count(*) AS copies FROM a GROUP BY ALL),
s AS (
  SELECT site_id, inverter_id, ts, sum(copies) AS n_rows, count(*) AS n_distinct,
         count(*) FILTER (WHERE recorded_at = mx) AS n_at_latest
  FROM (SELECT *, max(recorded_at) OVER (PARTITION BY inverter_id, ts) AS mx FROM r) q GROUP BY 1, 2, 3
)
SELECT site_id, CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(n_rows) - sum(n_distinct) AS BIGINT) AS n_exact_copies,
       count(*) AS n_slots, CAST(sum(n_distinct) - count(*) AS BIGINT) AS n_superseded,
       count(*) FILTER (WHERE n_at_latest >= 2) AS n_conflicts
FROM s GROUP BY site_id
