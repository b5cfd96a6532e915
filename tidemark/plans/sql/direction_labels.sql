WITH {{_series}}
SELECT symbol, interval, timezone('UTC', ts) AS ts,
  CASE WHEN lead(close, 1) OVER w > close THEN 1 ELSE 0 END AS label_1,
  CASE WHEN lead(close, 5) OVER w > close THEN 1 ELSE 0 END AS label_5,
  CASE WHEN lead(close, 20) OVER w > close THEN 1 ELSE 0 END AS label_20,
  lead(close, 1) OVER w IS NOT NULL AS known_1,
  lead(close, 5) OVER w IS NOT NULL AS known_5,
  lead(close, 20) OVER w IS NOT NULL AS known_20
FROM series
WINDOW w AS (PARTITION BY symbol, interval ORDER BY ts)
