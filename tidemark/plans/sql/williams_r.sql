WITH {{_series}},
r AS (
  SELECT *, min(low) OVER w AS lo, max(high) OVER w AS hi FROM series
  WINDOW w AS (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, interval, timezone('UTC', ts) AS ts,
  CASE WHEN i < 13 THEN NULL WHEN hi = lo THEN 0 ELSE -100 * (hi - close) / (hi - lo) END AS willr
FROM r
