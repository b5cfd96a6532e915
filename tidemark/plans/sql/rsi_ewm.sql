WITH RECURSIVE {{_series}},
d AS (
  SELECT *, coalesce(close - lag(close) OVER (PARTITION BY symbol, interval ORDER BY ts), 0) AS chg FROM series
),
r AS (
  SELECT symbol, interval, i, ts, 0.0::DOUBLE AS g, 0.0::DOUBLE AS l FROM d WHERE i = 0
  UNION ALL
  SELECT d.symbol, d.interval, d.i, d.ts,
         (13 * r.g + greatest(d.chg, 0)) / 14, (13 * r.l + greatest(-d.chg, 0)) / 14
  FROM r JOIN d ON d.symbol = r.symbol AND d.interval = r.interval AND d.i = r.i + 1
)
SELECT symbol, interval, timezone('UTC', ts) AS ts,
       CASE WHEN i < 13 THEN NULL WHEN l = 0 THEN 100 ELSE 100 * g / (g + l) END AS rsi
FROM r
