WITH {{_series}},
s AS (
  SELECT *, CASE WHEN i = 0 THEN coalesce(volume, 0)
                 ELSE sign(close - lag(close) OVER (PARTITION BY symbol, interval ORDER BY ts)) * coalesce(volume, 0)
            END AS step
  FROM series
)
SELECT symbol, interval, timezone('UTC', ts) AS ts,
  CAST(sum(step) OVER (PARTITION BY symbol, interval ORDER BY ts ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS obv
FROM s
