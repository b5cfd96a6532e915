WITH RECURSIVE {{_series}},
d AS (
  SELECT *, close - lag(close) OVER (PARTITION BY symbol, interval ORDER BY ts) AS chg FROM series
),
seed AS (
  SELECT symbol, interval, avg(greatest(chg, 0)) AS g, avg(greatest(-chg, 0)) AS l
  FROM d WHERE i BETWEEN 1 AND 14 GROUP BY symbol, interval HAVING count(*) = 14
),
r AS (
  SELECT d.symbol, d.interval, d.i, d.ts, seed.g, seed.l
  FROM d JOIN seed ON d.symbol = seed.symbol AND d.interval = seed.interval WHERE d.i = 14
  UNION ALL
  SELECT d.symbol, d.interval, d.i, d.ts,
         (13 * r.g + greatest(d.chg, 0)) / 14, (13 * r.l + greatest(-d.chg, 0)) / 14
  FROM r JOIN d ON d.symbol = r.symbol AND d.interval = r.interval AND d.i = r.i + 1
)
SELECT s.symbol, s.interval, timezone('UTC', s.ts) AS ts,
       CASE WHEN r.i IS NULL THEN NULL WHEN r.g + r.l = 0 THEN 0 ELSE 100 * r.g / (r.g + r.l) END AS rsi
FROM series s LEFT JOIN r ON s.symbol = r.symbol AND s.interval = r.interval AND s.i = r.i
