WITH {{_curated_bars}},
w AS (
  SELECT symbol, ts, close, volume,
         close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS ret
  FROM curated
  WHERE interval = '1d'
    AND ts > TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 2 YEAR
    AND ts <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
)
SELECT symbol, count(*) AS bars, stddev_samp(ret) * sqrt(252) AS annual_volatility,
       avg(volume) AS avg_volume
FROM w GROUP BY symbol
