WITH {{_series}},
b AS (
  SELECT *, avg(close) OVER w AS m, stddev_pop(close) OVER w AS s
  FROM series
  WINDOW w AS (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, interval, timezone('UTC', ts) AS ts,
  CASE WHEN i >= 19 THEN m + 2 * s END AS bb_upper,
  CASE WHEN i >= 19 THEN m END AS bb_middle,
  CASE WHEN i >= 19 THEN m - 2 * s END AS bb_lower,
  CASE WHEN i >= 19 THEN (4 * s) / m END AS bb_width
FROM b
