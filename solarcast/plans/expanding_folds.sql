-- Training rows in five expanding-window folds: test block [s, s + t), s = m - (5 - f) t.
WITH t AS (
  SELECT site_id, ts, pos, CAST(floor(0.8 * n) AS BIGINT) AS m FROM @include(split_rows)@ AS s WHERE split = 'train'
), f AS (
  SELECT site_id, ts, pos, m, m // 6 AS t, unnest(range(5)) AS fold FROM t WHERE m >= 6
)
SELECT site_id, CAST(fold AS INTEGER) AS fold, ts, CAST(pos AS BIGINT) AS pos,
       CASE WHEN pos < m - (5 - fold) * t THEN 'train' ELSE 'test' END AS role
FROM f
WHERE pos < m - (5 - fold) * t + t
