{{_curated_bars}},
hourly AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, interval ORDER BY ts) - 1 AS i
  FROM curated WHERE interval = '1h'
),
htr AS (
  SELECT *, CASE WHEN i = 0 THEN high - low ELSE greatest(
           high - low,
           abs(high - lag(close) OVER (PARTITION BY symbol, interval ORDER BY ts)),
           abs(low - lag(close) OVER (PARTITION BY symbol, interval ORDER BY ts))) END AS tr
  FROM hourly
)
