WITH RECURSIVE {{_series}},
r AS (
  SELECT symbol, interval, i, ts, close AS y10, close AS y30, close AS y50 FROM series WHERE i = 0
  UNION ALL
  SELECT s.symbol, s.interval, s.i, s.ts,
         (1 - 2.0 / 11) * r.y10 + 2.0 / 11 * s.close,
         (1 - 2.0 / 31) * r.y30 + 2.0 / 31 * s.close,
         (1 - 2.0 / 51) * r.y50 + 2.0 / 51 * s.close
  FROM r JOIN series s ON s.symbol = r.symbol AND s.interval = r.interval AND s.i = r.i + 1
)
SELECT symbol, interval, timezone('UTC', ts) AS ts, y10 AS ema_10, y30 AS ema_30,
       CASE WHEN i >= 49 THEN y50 END AS ema_50
FROM r
