WITH {{_series}}
SELECT symbol, interval, timezone('UTC', ts) AS ts,
  CASE WHEN i >= 4 THEN avg(close) OVER (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS sma_5,
  CASE WHEN i >= 9 THEN avg(close) OVER (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS sma_10,
  CASE WHEN i >= 19 THEN avg(close) OVER (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma_20,
  CASE WHEN i >= 29 THEN avg(close) OVER (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS sma_30,
  CASE WHEN i >= 49 THEN avg(close) OVER (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50,
  CASE WHEN i >= 199 THEN avg(close) OVER (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS sma_200
FROM series
