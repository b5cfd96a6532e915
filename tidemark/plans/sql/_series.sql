{{_curated_bars}},
series AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, interval ORDER BY ts) - 1 AS i
  FROM curated WHERE interval = '1d'
)
