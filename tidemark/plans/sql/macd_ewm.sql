WITH RECURSIVE {{_series}},
r AS (
  SELECT symbol, interval, i, ts, close AS f, close AS s, NULL::DOUBLE AS e FROM series WHERE i = 0
  UNION ALL
  SELECT x.symbol, x.interval, x.i, x.ts,
         (1 - 2.0 / 13) * r.f + 2.0 / 13 * x.close,
         (1 - 2.0 / 27) * r.s + 2.0 / 27 * x.close,
         CASE WHEN x.i < 25 THEN NULL
              WHEN x.i = 25 THEN ((1 - 2.0 / 13) * r.f + 2.0 / 13 * x.close) - ((1 - 2.0 / 27) * r.s + 2.0 / 27 * x.close)
              ELSE 0.8 * r.e + 0.2 * (((1 - 2.0 / 13) * r.f + 2.0 / 13 * x.close) - ((1 - 2.0 / 27) * r.s + 2.0 / 27 * x.close))
         END
  FROM r JOIN series x ON x.symbol = r.symbol AND x.interval = r.interval AND x.i = r.i + 1
)
SELECT symbol, interval, timezone('UTC', ts) AS ts,
       CASE WHEN i >= 25 THEN f - s END AS macd,
       CASE WHEN i >= 33 THEN e END AS macd_signal
FROM r
