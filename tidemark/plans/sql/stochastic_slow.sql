WITH {{_series}},
r AS (
  SELECT *, min(low) OVER w5 AS lo, max(high) OVER w5 AS hi FROM series
  WINDOW w5 AS (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
k AS (
  SELECT *, avg(CASE WHEN hi = lo THEN 0 ELSE 100 * (close - lo) / (hi - lo) END) OVER (
    PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS k3
  FROM r
)
SELECT symbol, interval, timezone('UTC', ts) AS ts,
  CASE WHEN i >= 8 THEN k3 END AS stoch_k,
  CASE WHEN i >= 8 THEN avg(k3) OVER (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS stoch_d
FROM k
