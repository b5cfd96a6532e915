WITH {{_series}},
t AS (SELECT symbol, interval, ts, i, (high + low + close) / 3 AS tp FROM series),
m AS (
  SELECT *, avg(tp) OVER w AS mean_tp, max(tp) OVER w = min(tp) OVER w AS flat
  FROM t
  WINDOW w AS (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
d AS (
  SELECT a.symbol, a.interval, a.ts, a.i, a.tp, a.mean_tp, a.flat, avg(abs(b.tp - a.mean_tp)) AS mad
  FROM m a JOIN t b ON a.symbol = b.symbol AND a.interval = b.interval AND b.i BETWEEN a.i - 13 AND a.i
  GROUP BY a.symbol, a.interval, a.ts, a.i, a.tp, a.mean_tp, a.flat
)
SELECT symbol, interval, timezone('UTC', ts) AS ts,
  CASE WHEN i < 13 THEN NULL WHEN flat THEN 0 ELSE (tp - mean_tp) / (0.015 * mad) END AS cci
FROM d
