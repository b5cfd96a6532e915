WITH RECURSIVE {{_true_range}},
seed AS (
  SELECT symbol, interval, avg(tr) AS a FROM tr WHERE i BETWEEN 0 AND 13
  GROUP BY symbol, interval HAVING count(*) = 14
),
r AS (
  SELECT tr.symbol, tr.interval, tr.i, seed.a
  FROM tr JOIN seed ON tr.symbol = seed.symbol AND tr.interval = seed.interval WHERE tr.i = 13
  UNION ALL
  SELECT tr.symbol, tr.interval, tr.i, (13 * r.a + tr.tr) / 14
  FROM r JOIN tr ON tr.symbol = r.symbol AND tr.interval = r.interval AND tr.i = r.i + 1
),
s AS (
  SELECT s.symbol, s.interval, s.ts, s.close, coalesce(r.a, 0) AS atr
  FROM series s LEFT JOIN r ON s.symbol = r.symbol AND s.interval = r.interval AND s.i = r.i
)
SELECT symbol, interval, timezone('UTC', ts) AS ts, close, atr,
  0.01 * (1 + atr / close) AS risk_factor,
  CASE WHEN atr <> 0 THEN CAST(floor(100000 * 0.01 * (1 + atr / close) / (2 * atr)) AS DOUBLE) END AS size_uncapped,
  CASE WHEN atr <> 0 THEN least(CAST(floor(25000 * 0.01 * (1 + atr / close) / (2 * atr)) AS DOUBLE),
                                0.1 * 25000 / close) END AS size_capped
FROM s
