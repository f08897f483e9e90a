WITH days AS (
  SELECT price_area, CAST(unnest(generate_series(DATE '2025-06-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT DISTINCT price_area FROM spot_prices) a
), priced AS (
  SELECT price_area, CAST(ts AS DATE) AS day, count(DISTINCT ts) AS n FROM spot_prices
  WHERE price_sek_kwh IS NOT NULL GROUP BY 1, 2
)
SELECT d.price_area, d.day, CAST(coalesce(p.n, 0) AS BIGINT) AS n_priced, CAST(96 - coalesce(p.n, 0) AS BIGINT) AS n_missing
FROM days d LEFT JOIN priced p USING (price_area, day)
