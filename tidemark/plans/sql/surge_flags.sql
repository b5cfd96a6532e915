WITH {{_series}},
m AS (
  SELECT *,
    (close / lag(close, 4) OVER (PARTITION BY symbol, interval ORDER BY ts) - 1) * 100 AS short_mom,
    CASE WHEN i >= 19 AND count(volume) OVER w = 20 THEN avg(volume) OVER w END AS volume_sma
  FROM series
  WINDOW w AS (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, interval, timezone('UTC', ts) AS ts,
  coalesce(short_mom > 50, false) AS high_momentum,
  coalesce(volume > 5 * volume_sma, false) AS volume_spike
FROM m
