WITH {{_series}},
r AS (
  SELECT *, min(low) OVER w AS lo, max(high) OVER w AS hi FROM series
  WINDOW w AS (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
k AS (
  SELECT *, CASE WHEN i >= 13 AND hi <> lo THEN 100 * (close - lo) / (hi - lo) END AS fast_k FROM r
)
SELECT symbol, interval, timezone('UTC', ts) AS ts, fast_k,
  CASE WHEN count(fast_k) OVER w3 = 3 THEN avg(fast_k) OVER w3 END AS fast_d
FROM k
WINDOW w3 AS (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
