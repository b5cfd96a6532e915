WITH {{_series}}
SELECT symbol, interval, timezone('UTC', ts) AS ts,
  CASE WHEN i >= 19 AND count(volume) OVER w = 20 THEN avg(volume) OVER w END AS volume_sma
FROM series
WINDOW w AS (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
