WITH {{_series}}
SELECT symbol, interval, timezone('UTC', ts) AS ts,
       close / lag(close) OVER w - 1 AS ret,
       ln(close / lag(close) OVER w) AS log_ret
FROM series
WINDOW w AS (PARTITION BY symbol, interval ORDER BY ts)
