WITH {{_series}}
SELECT symbol, interval, timezone('UTC', ts) AS ts,
  (close / lag(close, 10) OVER w - 1) * 100 AS roc,
  close - lag(close, 10) OVER w AS mom,
  (close / lag(close, 4) OVER w - 1) * 100 AS short_mom
FROM series
WINDOW w AS (PARTITION BY symbol, interval ORDER BY ts)
