-- Per registered site: rows on 2025-06-30, rows before 2025-06-29 and readiness.
WITH c AS (
  SELECT site_id,
         count(*) FILTER (WHERE ts >= TIMESTAMP '2025-06-30 00:00:00' AND ts < TIMESTAMP '2025-07-01 00:00:00') AS n_rows,
         count(*) FILTER (WHERE ts < TIMESTAMP '2025-06-29 00:00:00') AS n_history
  FROM @include(feature_view)@ AS v GROUP BY site_id
)
SELECT s.site_id, CAST(coalesce(c.n_rows, 0) AS BIGINT) AS n_rows, CAST(coalesce(c.n_history, 0) AS BIGINT) AS n_history,
       coalesce(c.n_rows, 0) > 0 AS ready
FROM (SELECT DISTINCT site_id FROM sites) s LEFT JOIN c USING (site_id)
