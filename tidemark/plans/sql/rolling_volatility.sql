WITH {{_series}},
r AS (
  SELECT *, close / lag(close) OVER (PARTITION BY symbol, interval ORDER BY ts) - 1 AS ret FROM series
)
SELECT symbol, interval, timezone('UTC', ts) AS ts,
       CASE WHEN i >= 20 THEN stddev_samp(ret) OVER (
         PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS volatility
FROM r
