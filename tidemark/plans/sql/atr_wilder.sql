WITH RECURSIVE {{_true_range}},
seed AS (
  SELECT symbol, interval, avg(tr) AS a FROM tr WHERE i BETWEEN 1 AND 14
  GROUP BY symbol, interval HAVING count(*) = 14
),
r AS (
  SELECT tr.symbol, tr.interval, tr.i, seed.a
  FROM tr JOIN seed ON tr.symbol = seed.symbol AND tr.interval = seed.interval WHERE tr.i = 14
  UNION ALL
  SELECT tr.symbol, tr.interval, tr.i, (13 * r.a + tr.tr) / 14
  FROM r JOIN tr ON tr.symbol = r.symbol AND tr.interval = r.interval AND tr.i = r.i + 1
)
SELECT s.symbol, s.interval, timezone('UTC', s.ts) AS ts, r.a AS atr
FROM series s LEFT JOIN r ON s.symbol = r.symbol AND s.interval = r.interval AND s.i = r.i
